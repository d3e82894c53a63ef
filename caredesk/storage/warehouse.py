"""The warehouse: tables organized by layer under one root and registered in Spark's catalog."""

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from caredesk.storage.files import Location
from caredesk.storage.scratch import scratch_folder
from caredesk.storage.table import Draft, KeyedTable, Mode, Table

_CATALOG_LOCK = threading.Lock()


class Warehouse:
    """Tables stored at `<root>/<layer>/<name>` and registered in Spark SQL as `<layer>.<name>`.

    A catalog entry that points to another warehouse's data is never overwritten. Use
    `namespace_prefix` to avoid name collisions between warehouses that share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = ""):
        self.spark = spark
        self.root = Location(spark, root).qualified()
        self._namespace_prefix = namespace_prefix
        self._tables: dict[str, Table] = {}

    @staticmethod
    def at(spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at `root`, or a new `ScratchWarehouse` if no root is given."""
        return Warehouse(spark, root) if root else ScratchWarehouse(spark)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str, schema: str | None = None) -> Table:
        path = self.path(layer, name)
        if schema:
            return Table(self.spark, path, schema)
        return self._tables.setdefault(path, Table(self.spark, path))

    def keyed_table(
        self, layer: str, name: str, keys: Sequence[str], schema: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(layer, name), keys, schema)

    def catalog_name(self, layer: str, name: str) -> str:
        return f"`{self._namespace_prefix}{layer}`.`{name}`"

    def replace(
        self, layer: str, name: str, rows: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Overwrite a table, register it in the catalog and return its stored rows."""
        return self.publish(
            layer, name, self.table(layer, name).draft(rows, partition=partition)
        )

    def publish(
        self,
        layer: str,
        name: str,
        draft: Draft,
        mode: Mode = "replace",
        label: str = "",
    ) -> DataFrame:
        """Publish a draft, register the table in the catalog and return all its stored rows."""
        table = self.table(layer, name)
        table.publish(draft, mode, label)
        table_df = table.read_writes([draft]) if mode == "replace" else table.read()
        self._name(layer, name, table_df)
        return table_df

    def define_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a view over the registered tables and return its catalog name."""
        view = self.catalog_name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view

    def attach(self, layer: str) -> list[str]:
        """Register a layer's tables that have a replace commit, and return their names."""
        attached = []
        for name in Location(self.spark, f"{self.root}/{layer}").child_names():
            table = self.table(layer, name)
            if any(commit.mode == "replace" for commit in table.commits()):
                self._name(layer, name, table.read())
                attached.append(name)
        return attached

    def preview(self, layer: str, name: str, limit: int = 10) -> DataFrame:
        """Return up to `limit` arbitrary rows from a table in any layer."""
        return self.table(layer, name).read().limit(limit)

    def _name(self, layer: str, name: str, table_df: DataFrame) -> None:
        """Create or update a table's catalog entry to point to its live folders."""
        spark = self.spark
        catalog_name = self.catalog_name(layer, name)
        location = sql_string_literal(self.table(layer, name).location())
        with _CATALOG_LOCK:
            if spark.catalog.tableExists(catalog_name):
                if self._own_columns(layer, name) == table_df.dtypes:
                    spark.sql(f"ALTER TABLE {catalog_name} SET LOCATION {location}")
                    return
                # Dropping an external table removes its catalog entry but keeps its data files.
                spark.sql(f"DROP TABLE {catalog_name}")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self._namespace_prefix}{layer}` "
                f"LOCATION {sql_string_literal(f'{self.root}/{layer}')}"
            )
            spark.sql(
                f"CREATE TABLE {catalog_name} ({table_df.schema.toDDL()}) "
                f"USING parquet LOCATION {location}"
            )

    def _own_columns(self, layer: str, name: str) -> list[tuple[str, str]]:
        """Return a catalog entry's columns and types. Raise if this warehouse may not modify it."""
        catalog_name = self.catalog_name(layer, name)
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {catalog_name}"
        ).collect()
        entries = [(row.col_name, row.data_type) for row in describe_rows]
        columns_end = entries.index(("", ""))
        metadata = dict(entries[columns_end:])
        owner_root = metadata.get("Location", "").rpartition(f"/{layer}/{name}/")[0]
        if metadata["Type"] == "EXTERNAL" and owner_root:
            root = Location(self.spark, owner_root)
            if root.qualified() == self.root or not root.exists():
                return entries[:columns_end]
        raise ValueError(f"{catalog_name} is taken; choose a namespace prefix.")


class ScratchWarehouse(Warehouse):
    """A temporary warehouse in the shared folder that is deleted when the application exits.

    Its tables are registered only as uniquely named temporary views, so the catalog is not
    modified. Pass the `root` of an existing scratch warehouse to reopen it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        if root is None:
            root = scratch_folder(spark, "warehouse")
            Location(spark, root).make_temporary_folder()
        super().__init__(spark, root, f"scratch_{uuid.uuid4().hex[:12]}_")

    def catalog_name(self, layer: str, name: str) -> str:
        return f"`{self._namespace_prefix}{layer}_{name}`"

    def define_view(self, layer: str, name: str, query: str) -> str:
        view = self.catalog_name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
        return view

    def _name(self, layer: str, name: str, table_df: DataFrame) -> None:
        table_df.createOrReplaceTempView(self.catalog_name(layer, name))


def sql_string_literal(value: str) -> str:
    """Quote a value as a SQL string literal, for statements that Spark cannot parameterize."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
