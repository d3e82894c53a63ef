"""The staging area: `(stage_path, row_no, data)` rows from landed files that are pending load."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from caredesk.feeds import ALL_FEEDS, Feed
from caredesk.functions.documents import parse_document


def is_feed_path(feeds: Iterable[Feed]) -> Column:
    """Return a predicate matching `<feed>/<anything>/<anything>.parquet` for any of the feeds.

    The filter on the feed's folder is pushed down to the Parquet scan.
    """
    prefix_filter = " OR ".join(
        f"startswith(stage_path, '{feed.name}/')" for feed in feeds
    )
    return expr(f"""
        ({prefix_filter})
        AND endswith(stage_path, '.parquet')
        AND substring_index(stage_path, '/', 2) <> stage_path""")


def filter_feed_documents(
    stage: DataFrame, feeds: Iterable[Feed] = ALL_FEEDS
) -> DataFrame:
    """Keep the rows that belong to the given feeds and add the feed name as `feed`."""
    feed_name = expr("substring_index(stage_path, '/', 1)")
    return stage.where(is_feed_path(feeds)).withColumn("feed", feed_name)


def extract_staged_columns(stage: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's staged rows, adding one string column per source key and metadata field."""
    parsed = stage.where(is_feed_path([feed])).withColumn(
        "fields", parse_document("data")
    )
    values = (
        f"fields['{key}'] AS {column}" for column, key in feed.document_keys.items()
    )
    return parsed.selectExpr("stage_path", "row_no", "data", *values)
