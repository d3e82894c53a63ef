"""The current version of every complaint, customer and agent.

Loads are append-only, so rows with the same id are versions of one record, and the most recently
loaded one is current. Ties go to the greater raw values, compared column by column from left to
right, so the result never depends on row order. Rows with a null id are excluded.
"""

import functools
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from caredesk.feeds import AGENTS, CHANNELS, COMPLAINT_FEEDS, CUSTOMERS, Feed
from caredesk.functions.parsing import read_date
from caredesk.functions.segments import segment_columns
from caredesk.functions.text import normalize_text, proper_case
from caredesk.functions.times import count_hour_boundaries
from caredesk.models.curated import MODEL_BY_FEED
from caredesk.operators.versions import max_per_key
from caredesk.sources.tables import FeedRows, read_feed, read_feeds

COMPLAINT_KEY = ("complaint_id", "channel")
COMPLAINT_VALUES = (
    "customer_id",
    "agent_id",
    "complaint_category",
    "request_date",
    "resolution_date",
    "resolution_status",
)

# One bit per channel. `bit_count(bit_or(...))` counts distinct channels without a second shuffle.
CHANNEL_BIT = "CASE channel {} END".format(
    " ".join(f"WHEN '{channel}' THEN {1 << i}" for i, channel in enumerate(CHANNELS))
)

# Columns that rank complaint versions, in priority order, and the raw column for each timestamp.
_COMPLAINT_RANKING = (
    "loaded_at",
    "record_id",
    "customer_id",
    "complaint_category",
    "agent_id",
    "request_text",
    "resolution_text",
    "resolution_status",
)
_TEXT_COLUMN_BY_DATE = {
    "request_date": "request_text",
    "resolution_date": "resolution_text",
}


def load_time(df: DataFrame, feed: Feed) -> Column:
    """Return each row's load timestamp, or null if it cannot be parsed."""
    return _typed_column(df, feed, "load_timestamp")


def union_deliveries(feeds: FeedRows) -> DataFrame:
    """Union all loaded complaint rows into a common schema, for batch or streaming feeds.

    The columns are `channel`, `complaint_id`, `record_id`, the `COMPLAINT_VALUES`, the raw
    `request_text` and `resolution_text`, the `source` file or table, and `loaded_at`.
    """
    channel_dfs = (
        _standardize_channel(feed, df) for feed, df in feeds.items() if feed.channel
    )
    return functools.reduce(DataFrame.unionByName, channel_dfs)


def current_complaints(
    deliveries: DataFrame, *version_aggs: Column, through: str = "resolution_status"
) -> DataFrame:
    """Return the latest version of each complaint, plus any aggregates over all its versions.

    Adds the columns most reports need: normalized `category`, `resolved` and `resolution_hours`.

    Args:
        through: The last column needed: `request_date`, `resolution_date` or `resolution_status`.
            Later ranking columns cannot affect earlier ones, so they are pruned before the shuffle.
    """
    ranking_cols = _COMPLAINT_RANKING[
        : _COMPLAINT_RANKING.index(_TEXT_COLUMN_BY_DATE.get(through, through)) + 1
    ]
    date_cols = [
        date_col
        for date_col, text_col in _TEXT_COLUMN_BY_DATE.items()
        if text_col in ranking_cols
    ]
    keyed_df = deliveries.where("complaint_id IS NOT NULL")
    current_df = max_per_key(
        keyed_df, COMPLAINT_KEY, [*ranking_cols, *date_cols], *version_aggs
    )
    derived_cols = {"category": normalize_text("complaint_category")}
    if "resolution_date" in date_cols:
        derived_cols["resolved"] = expr("resolution_date IS NOT NULL")
        derived_cols["resolution_hours"] = count_hour_boundaries(
            "request_date", "resolution_date"
        )
    return current_df.withColumns(derived_cols)


def get_current_rows(
    df: DataFrame, feed: Feed, through: str | None = None
) -> DataFrame:
    """Return the latest row per id, with raw source columns up to and including `through`.

    Later columns cannot affect the values chosen for earlier ones, so they are not read.
    """
    key, *columns = feed.source_keys
    if through:
        columns = columns[: columns.index(through) + 1]
    typed_df = df.withColumns(
        {key: _typed_column(df, feed, key), "loaded_at": load_time(df, feed)}
    )
    keyed_df = typed_df.where(f"{key} IS NOT NULL")
    return max_per_key(keyed_df, [key], ["loaded_at", *columns]).drop("loaded_at")


def with_customer_dates(customers: DataFrame) -> DataFrame:
    """Parse the raw birth and signup dates. Invalid values become null."""
    return customers.withColumns(
        {col: read_date(col) for col in ("date_of_birth", "signup_date")}
    )


def get_segmented_customers(raw_customers: DataFrame, as_of: date) -> DataFrame:
    """Return the current customers with their age, tenure and segments as of a date."""
    customers = with_customer_dates(
        get_current_rows(raw_customers, CUSTOMERS, through="signup_date")
    )
    return customers.withColumns(
        segment_columns("date_of_birth", "signup_date", f"DATE'{as_of}'")
    )


def get_current_agents(raw_agents: DataFrame) -> DataFrame:
    """Return the current agents as `(agent_id, agent_name, experience, state)`."""
    return get_current_rows(raw_agents, AGENTS).select(
        expr("id AS agent_id"),
        proper_case("name").alias("agent_name"),
        "experience",
        "state",
    )


def read_deliveries(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = COMPLAINT_FEEDS
) -> DataFrame:
    return union_deliveries(read_feeds(spark, data_dir, feeds))


def read_complaints(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed] = COMPLAINT_FEEDS,
    through: str = "resolution_date",
) -> DataFrame:
    """Read the current complaints from a data directory."""
    return current_complaints(read_deliveries(spark, data_dir, feeds), through=through)


def read_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, CUSTOMERS)


def read_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current agents from a data directory."""
    return get_current_agents(read_feed(spark, data_dir, AGENTS))


def _standardize_channel(feed: Feed, df: DataFrame) -> DataFrame:
    request_col, resolution_col = feed.time_columns
    has_record_id = "record_id" in feed.source_keys
    columns = {
        "channel": lit(feed.channel),
        "complaint_id": feed.id_column,
        "record_id": (
            _typed_column(df, feed, "record_id")
            if has_record_id
            else expr("BIGINT(NULL)")
        ),
        "customer_id": "customer_id",
        "agent_id": _typed_column(df, feed, "agent_id"),
        "complaint_category": "complaint_category",
        "request_date": _typed_column(df, feed, request_col),
        "resolution_date": _typed_column(df, feed, resolution_col),
        "resolution_status": "resolution_status",
        "request_text": request_col,
        "resolution_text": resolution_col,
        "source": feed.lineage,
        "loaded_at": load_time(df, feed),
    }
    exprs = (
        expr(value) if isinstance(value, str) else value for value in columns.values()
    )
    return df.select(*exprs).toDF(*columns)


def _typed_column(df: DataFrame, feed: Feed, column: str) -> Column:
    return MODEL_BY_FEED[feed].field(column).value_in(df)
