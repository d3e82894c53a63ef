"""Audits of loaded feeds: unparseable dates, status conflicts, spelling variants, missing data."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caredesk.feeds import CUSTOMERS, TEXT_COMPLAINT_FEEDS, Feed
from caredesk.functions.text import normalize_text
from caredesk.models.curated import MODEL_BY_FEED, convert_fields
from caredesk.models.current import (
    CHANNEL_BIT,
    read_complaints,
    read_customer_rows,
    read_deliveries,
)
from caredesk.session import create_local_df
from caredesk.sources.tables import FeedRows, read_feeds


def find_unparseable_dates(feeds: FeedRows) -> DataFrame:
    """Count rows and sources for each non-empty value that a lenient conversion turns into null."""

    def unpivot_failures(feed: Feed) -> DataFrame:
        lenient = [
            field
            for field in MODEL_BY_FEED[feed].fields
            if field.read and not field.strict
        ]
        stack_args = ", ".join(
            f"'{field.column}', IF(typed_{field.name} IS NULL, {field.column}, NULL)"
            for field in lenient
        )
        return convert_fields(feeds[feed], lenient).selectExpr(
            f"'{feed.channel}' AS channel",
            f"{feed.lineage} AS source",
            f"stack({len(lenient)}, {stack_args}) AS (column_name, raw_value)",
        )

    return (
        functools.reduce(DataFrame.unionByName, map(unpivot_failures, feeds))
        .where("raw_value <> ''")
        .groupBy("channel", "column_name", "raw_value")
        .agg(expr("count(1) AS lost_rows"), expr("count(DISTINCT source) AS sources"))
    )


def find_status_conflicts(complaints: DataFrame) -> DataFrame:
    """Count complaints whose status contradicts their resolution date, by channel and status."""
    return (
        complaints.withColumn("status", normalize_text("resolution_status"))
        .groupBy("channel", "status")
        .agg(
            expr("count(1) AS complaints"),
            expr("count_if(resolved) AS with_resolution"),
            expr("count_if(resolved <> (status = 'resolved')) AS conflicts"),
            expr("count_if(resolution_date < request_date) AS resolved_before_request"),
        )
    )


def map_canonical_spellings(deliveries: DataFrame) -> DataFrame:
    """Map each category spelling to the most frequent spelling with the same normalized text."""
    spellings = (
        deliveries.groupBy(expr("complaint_category AS spelling"))
        .agg(
            expr("count(1) AS uses"),
            expr(f"BIGINT(bit_count(bit_or({CHANNEL_BIT}))) AS channels"),
        )
        .where("trim(spelling) <> ''")
        .withColumn("category", normalize_text("spelling"))
    )
    most_frequent = (
        "min_by(spelling, struct(-uses, spelling)) OVER (PARTITION BY category)"
    )
    return spellings.selectExpr(
        "spelling",
        "category",
        "uses",
        "channels",
        f"{most_frequent} AS preferred_spelling",
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: null, blank and distinct counts, maximum length and mode."""
    value_counts = (
        rows.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(expr("count(1) AS uses"))
    )
    zero_count_rows = [(name, None, 0) for name in columns]
    schema = "column_name string, value string, uses bigint"
    return (
        value_counts.union(create_local_df(rows.sparkSession, zero_count_rows, schema))
        .groupBy("column_name")
        .agg(
            expr("sum(uses) AS total_rows"),
            expr("sum(IF(value IS NULL, uses, 0)) AS null_rows"),
            expr("sum(IF(trim(value) = '', uses, 0)) AS blank_rows"),
            expr("count(value) AS distinct_values"),
            expr("BIGINT(max(length(value))) AS max_length"),
            expr(
                "min(IF(value IS NULL, NULL, struct(-uses, value))).value AS top_value"
            ),
            expr("max(IF(value IS NULL, 0, uses)) AS top_count"),
        )
    )


def lenient_date_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which date values of the written channels silently become null, and how often."""
    return find_unparseable_dates(read_feeds(spark, data_dir, TEXT_COMPLAINT_FEEDS))


def status_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the source status contradicts the resolution date that reports rely on."""
    return find_status_conflicts(
        read_complaints(spark, data_dir, through="resolution_status")
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a complaint category to its canonical spelling."""
    return map_canonical_spellings(read_deliveries(spark, data_dir))


def customer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer feed's columns to find missing, placeholder and oversized values."""
    return profile_columns(
        read_customer_rows(spark, data_dir), list(CUSTOMERS.source_keys)
    )
