"""Readers for the web database, which stores complaint forms in one table per day."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from caredesk.feeds import WEB_FORMS
from caredesk.session import run_concurrently, create_local_df
from caredesk.sources.entries import ENTRY_SCHEMA, LANDED, REJECTED
from caredesk.sources.tables import read_table
from caredesk.storage.scratch import scratch_table
from caredesk.storage.table import Draft, Table

log = logging.getLogger(__name__)

# This is a LIKE pattern, so each underscore matches any single character.
WEB_FORM_TABLE_PATTERN = "web_form_request_%"
DEFAULT_CATALOG_QUERY = "SELECT table_schema, table_name FROM information_schema.tables"


class Database(ABC):
    """A source of web-form tables."""

    @abstractmethod
    def catalog(self) -> DataFrame:
        """Return `(table_schema, table_name)` for every table."""

    @abstractmethod
    def read_tables(self, tables: DataFrame) -> DataFrame:
        """Read the given catalog tables into entries. Empty tables count as landed with no rows."""

    def read_web_forms(self, schema: str) -> DataFrame:
        """Read all web-form tables in `schema` into entries."""
        return self.read_tables(self.web_form_tables(schema))

    def web_form_tables(self, schema: str) -> DataFrame:
        """Return the catalog rows for the web-form tables currently in `schema`."""
        is_web_form = (col("table_schema") == schema) & col("table_name").like(
            WEB_FORM_TABLE_PATTERN
        )
        return self.catalog().where(is_web_form).distinct()


class ExportedDatabase(Database):
    """A database dump consisting of the catalog and the union of all tables' rows."""

    def __init__(self, tables: DataFrame, rows: DataFrame):
        self._tables = tables
        self.rows = rows

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "ExportedDatabase":
        return cls(
            *(read_table(spark, data_dir, t) for t in ("web_db_tables", "web_db_rows"))
        )

    def catalog(self) -> DataFrame:
        return self._tables.select("table_schema", "table_name")

    def read_tables(self, tables: DataFrame) -> DataFrame:
        records = self.rows.join(tables, tables.columns, "left_semi").select(
            "table_name", _as_record(WEB_FORMS.source_keys).alias("record")
        )
        status_rows = tables.select("table_name")
        return records.unionByName(status_rows, allowMissingColumns=True).select(
            _landed_entry_columns(col("table_name"), col("record"))
        )


class JdbcDatabase(Database):
    """A live database read over JDBC. The JDBC driver must be on Spark's classpath.

    Args:
        options: Spark's JDBC options, such as `user` and `password`.
        catalog_query: Query returning each table's schema and name, in that order.
        split_column: Numeric, date or timestamp partition column for parallel reads. If None,
            each table is read over a single connection.
        num_partitions: Number of JDBC partitions per table when `split_column` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        catalog_query: str = DEFAULT_CATALOG_QUERY,
        split_column: str | None = None,
        num_partitions: int = 8,
    ):
        self._spark = spark
        self._options = {"url": url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        self._options.update(options or {})
        self._catalog_query = catalog_query
        self._split_column = split_column
        self._connections = num_partitions

    def catalog(self) -> DataFrame:
        return (
            self._reader(query=self._catalog_query)
            .load()
            .toDF("table_schema", "table_name")
        )

    def read_tables(self, tables: DataFrame) -> DataFrame:
        """Read tables into entries, staging each separately so failures leave no partial rows."""
        names = tables.select("table_schema", "table_name").collect()
        staging = scratch_table(self._spark, "database", ENTRY_SCHEMA)
        results = run_concurrently(
            self._spark, lambda name: self._copy(staging, *name), names
        )
        drafts = [result for result in results.values() if isinstance(result, Draft)]
        status_rows = [
            (
                (name, LANDED, None, None)
                if result in drafts
                else (name, REJECTED, result, None)
            )
            for (_, name), result in results.items()
        ]
        return staging.read_writes(drafts).union(
            create_local_df(self._spark, status_rows, ENTRY_SCHEMA)
        )

    def _copy(self, staging: Table, schema: str, name: str) -> Draft | str:
        """Stage one table and return the uncommitted write, or the error message on failure."""
        try:
            rows = self._read(f"{_quote_identifier(schema)}.{_quote_identifier(name)}")
            keys = {f"column_{index}": key for index, key in enumerate(rows.columns)}
            entries = rows.toDF(*keys).select(
                _landed_entry_columns(lit(name), _as_record(keys))
            )
            return staging.draft(entries)
        except (PySparkException, Py4JJavaError) as error:
            log.exception("Table %s.%s could not be read", schema, name)
            cause = error.java_exception if isinstance(error, Py4JJavaError) else error
            return str(cause).splitlines()[0]

    def _read(self, table: str) -> DataFrame:
        reader = self._reader(dbtable=table)
        if self._split_column is None:
            return reader.load()
        column = _quote_identifier(self._split_column)
        bounds_query = (
            f"SELECT min({column}) AS low, max({column}) AS high FROM {table}"
        )
        lower_bound, upper_bound = self._reader(query=bounds_query).load().first()
        if lower_bound is None:
            return reader.load()
        return reader.options(
            partitionColumn=self._split_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=self._connections,
        ).load()

    def _reader(self, **source_options: str) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(
            **self._options, **source_options
        )


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _as_record(source_keys: Mapping[str, str]) -> Column:
    """Build a map of source key to string value, given a column-to-source-key mapping."""
    values = ", ".join(f"CAST({column} AS STRING)" for column in source_keys)
    return map_from_arrays(lit(list(source_keys.values())), expr(f"array({values})"))


def _landed_entry_columns(table_name: Column, record: Column) -> list[Column]:
    return [
        table_name.alias("source_object"),
        lit(LANDED).alias("outcome"),
        expr("CAST(NULL AS STRING) AS reason"),
        record.alias("record"),
    ]
