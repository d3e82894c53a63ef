"""Stream staged files into the raw tables, as an alternative to the daily batch load."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from caredesk.feeds import ALL_FEEDS
from caredesk.plans.load import staged_to_raw
from caredesk.session import run_concurrently
from caredesk.sources.raw import raw_table
from caredesk.storage.warehouse import Warehouse
from caredesk.streaming.runner import start_stream


def start_raw_load(
    warehouse: Warehouse, staged_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each staged document to its feed's raw table, exactly once across restarts."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda feed: raw_table(warehouse, feed).append(
                staged_to_raw(batch_df, feed), label
            ),
            ALL_FEEDS,
        )

    return start_stream(warehouse, "stage_to_raw", staged_df, write_batch, every=every)


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the feed, row count and last row number of each file loaded into the raw tables."""
    raw_dfs = (
        raw_table(warehouse, feed).read().withColumn("feed", lit(feed.name))
        for feed in ALL_FEEDS
    )
    return (
        functools.reduce(DataFrame.unionByName, raw_dfs)
        .groupBy("stage_path", "feed")
        .agg(expr("count(1) AS rows_loaded"), expr("max(row_no) AS last_row_no"))
    )
