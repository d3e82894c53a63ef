"""The curated layer: one typed row for every loaded row.

Type conversion is either lenient or strict. Unparseable values become null in both cases, but a
single one in a strict column prevents the new table from being published.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from caredesk.feeds import AGENTS, CALLS, CUSTOMERS, SOCIAL, WEB_FORMS, Feed
from caredesk.functions.parsing import (
    ColumnParser,
    read_date,
    read_number,
    read_stamp,
    read_time,
)
from caredesk.functions.text import proper_case
from caredesk.functions.times import epoch_micros
from caredesk.sources.tables import FeedRows, read_feed
from caredesk.storage.table import Mode
from caredesk.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYER = "curated"


@dataclass(frozen=True)
class Field:
    """A column definition for a curated table.

    Attributes:
        read: Parser applied when the source column is a string.
        strict: Whether a parse failure prevents the table from being published.
        tidy: Transformation applied after parsing.
        source: Source column name, if different from `name`.
    """

    name: str
    read: ColumnParser | None = None
    strict: bool = False
    tidy: ColumnParser | None = None
    source: str | None = None

    @property
    def column(self) -> str:
        return self.source or self.name

    def is_parsed_in(self, rows: DataFrame) -> bool:
        return self.read is not None and (self.column, "string") in rows.dtypes

    def value_in(self, rows: DataFrame) -> Column:
        """Return the typed column, parsing strings if needed, or null if the column is missing."""
        if self.is_parsed_in(rows):
            return self.read(self.column)
        return expr(
            self.column if self.column in rows.columns else "CAST(NULL AS STRING)"
        )


@dataclass(frozen=True)
class CuratedModel:
    """A curated table definition and its source feed."""

    table: str
    feed: Feed
    fields: tuple[Field, ...]

    def field(self, column: str) -> Field:
        """Return the field mapped to the given source column."""
        return next(field for field in self.fields if field.column == column)

    @property
    def strict_source_fields(self) -> list[Field]:
        """The strict fields populated by the source, excluding ingestion timestamps."""
        return [
            f for f in self.fields if f.strict and f.column in self.feed.source_keys
        ]


MODELS = (
    CuratedModel(
        "agents",
        AGENTS,
        (
            Field("id", read_number, strict=True),
            Field("experience"),
            Field("state"),
            Field("ingestion_timestamp", read_stamp, strict=True),
            Field("load_timestamp", read_stamp, strict=True),
            Field("name", tidy=proper_case),
        ),
    ),
    CuratedModel(
        "customers",
        CUSTOMERS,
        (
            Field("customer_id"),
            Field("name"),
            Field("email"),
            Field("gender"),
            Field("date_of_birth", read_date, strict=True),
            Field("signup_date", read_date, strict=True),
            Field("address"),
            Field("source_file"),
            Field("ingestion_timestamp", read_stamp, strict=True, tidy=epoch_micros),
            Field("load_timestamp", read_stamp, strict=True),
        ),
    ),
    CuratedModel(
        "call_center_logs",
        CALLS,
        (
            Field("complaint_category"),
            Field("record_id", read_number, strict=True),
            Field("agent_id", read_number, strict=True),
            Field("call_id"),
            Field(
                "call_logs_generation_date",
                read_date,
                strict=True,
                source="generation_date",
            ),
            Field("call_end_time", read_stamp, strict=True),
            Field("call_start_time", read_stamp, strict=True),
            Field("customer_id"),
            Field("resolution_status"),
            Field("source_file"),
            Field("ingestion_timestamp", read_stamp, strict=True),
            Field("load_timestamp", read_stamp, strict=True),
        ),
    ),
    CuratedModel(
        "social_media",
        SOCIAL,
        (
            Field("complaint_id"),
            Field("customer_id"),
            Field("agent_id", read_number, strict=True),
            Field("media_channel"),
            Field("resolution_status"),
            Field("source_file"),
            Field("complaint_category", tidy=proper_case),
            Field("request_date", read_time),
            Field("resolution_date", read_time),
            Field("complaint_generation_date", read_date, source="generation_date"),
            Field("ingestion_timestamp", read_stamp),
            Field("load_timestamp", read_stamp),
        ),
    ),
    CuratedModel(
        "website_complaint_forms",
        WEB_FORMS,
        (
            Field("request_id"),
            Field("customer_id"),
            Field("agent_id", read_number, strict=True),
            Field("resolution_status"),
            # Always null: this feed records its lineage in `source_table` instead.
            Field("source_file"),
            Field("complaint_category", tidy=proper_case),
            Field("request_date", read_time),
            Field("resolution_date", read_time),
            Field("webform_generation_date", read_date, source="generation_date"),
            Field("ingestion_timestamp", read_stamp),
            Field("load_timestamp", read_stamp),
        ),
    ),
)
MODEL_BY_FEED = {model.feed: model for model in MODELS}


@dataclass(frozen=True)
class BuildResult:
    """The result of a curated table build. `rows` is available even if it was not published."""

    rows: DataFrame
    row_count: int
    unreadable_rows: int

    @property
    def published(self) -> bool:
        return self.unreadable_rows == 0


def convert_fields(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a converted `typed_<name>` column for each field, keeping the raw column.

    Also adds `unreadable`: the name of the first strict column that failed to parse, or null.
    """
    failure_exprs = [
        f"IF({field.column} IS NOT NULL AND typed_{field.name} IS NULL, '{field.column}', NULL)"
        for field in fields
        if field.strict and field.is_parsed_in(rows)
    ]
    first_invalid_col = expr(
        f"coalesce({', '.join([*failure_exprs, 'CAST(NULL AS STRING)'])})"
    )
    typed_df = rows.withColumns(
        {f"typed_{field.name}": field.value_in(rows) for field in fields}
    )
    return typed_df.withColumn("unreadable", first_invalid_col)


def curate(rows: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's rows to its curated schema."""
    return _curate_and_flag(rows, MODEL_BY_FEED[feed]).drop("unreadable")


def curate_all(feeds: FeedRows) -> FeedRows:
    return {feed: curate(rows, feed) for feed, rows in feeds.items()}


def build_curated(
    warehouse: Warehouse,
    feed: Feed,
    rows: DataFrame,
    mode: Mode = "replace",
    label: str = "",
    based_on: int | None = None,
) -> BuildResult:
    """Replace or append to a feed's curated table, unless a strict column fails to parse.

    Parse failures are counted during the write, so the feed is scanned only once.
    """
    model = MODEL_BY_FEED[feed]
    table = warehouse.table(LAYER, model.table)
    staged = table.draft(
        _curate_and_flag(rows, model),
        hidden=["unreadable"],
        based_on=based_on,
        unreadable_rows=expr("count(unreadable)"),
        column=expr("min(unreadable)"),
    )
    invalid_count = staged.measures["unreadable_rows"]
    if invalid_count == 0:
        return BuildResult(
            warehouse.publish(LAYER, model.table, staged, mode, label),
            staged.row_count,
            0,
        )
    log.error(
        "%s was left as it is: %d rows hold unreadable values, for example in %s",
        model.table,
        invalid_count,
        staged.measures["column"],
    )
    return BuildResult(table.read_writes([staged]), staged.row_count, invalid_count)


def curated_agents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed agent table from the loaded roster, with names in proper case."""
    return _build_from_folder(spark, data_dir, warehouse_dir, AGENTS)


def curated_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed customer table, parsing birth and signup dates strictly."""
    return _build_from_folder(spark, data_dir, warehouse_dir, CUSTOMERS)


def curated_call_logs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed call table, parsing timestamps strictly and preserving category case."""
    return _build_from_folder(spark, data_dir, warehouse_dir, CALLS)


def curated_social_media(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed social media table, with lenient date parsing and proper-case categories."""
    return _build_from_folder(spark, data_dir, warehouse_dir, SOCIAL)


def curated_web_forms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed web form table, with lenient date parsing and proper-case categories."""
    return _build_from_folder(spark, data_dir, warehouse_dir, WEB_FORMS)


def _curate_and_flag(rows: DataFrame, model: CuratedModel) -> DataFrame:
    exprs = [(field.tidy or expr)(f"typed_{field.name}") for field in model.fields]
    names = [field.name for field in model.fields]
    return (
        convert_fields(rows, model.fields)
        .select(*exprs, "unreadable")
        .toDF(*names, "unreadable")
    )


def _build_from_folder(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, feed: Feed
) -> DataFrame:
    rows = read_feed(spark, data_dir, feed)
    return build_curated(Warehouse.at(spark, warehouse_dir), feed, rows).rows
