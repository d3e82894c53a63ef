"""Data freshness audits: delivery gaps, reloaded files and late-arriving complaints."""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from caredesk.feeds import CHANNELS, Feed
from caredesk.models.current import current_complaints, load_time, read_deliveries
from caredesk.operators.calendar import fill_calendar
from caredesk.sources.tables import FeedRows, read_feeds


def count_rows_by_source(feeds: FeedRows) -> DataFrame:
    """Count the rows and distinct loads per raw table and source file or table."""

    def select_lineage(feed: Feed) -> DataFrame:
        return feeds[feed].select(
            lit(feed.raw_table).alias("table_name"),
            expr(f"STRING({feed.lineage or 'NULL'}) AS source"),
            load_time(feeds[feed], feed).alias("loaded_at"),
        )

    return (
        functools.reduce(DataFrame.unionByName, map(select_lineage, feeds))
        .groupBy("table_name", "source")
        .agg(
            expr("count(1) AS row_count"),
            expr("count(DISTINCT loaded_at) AS loads"),
            expr("max(loaded_at) AS last_loaded"),
        )
    )


def build_delivery_calendar(deliveries: DataFrame) -> DataFrame:
    """Return each channel's daily load volume and the number of days since its last load.

    Rows without a load time are excluded from the calendar.
    """
    first_day = F.min("load_day").over(Window.partitionBy("channel", "source"))
    daily_loads = (
        deliveries.groupBy("channel", "source", expr("DATE(loaded_at) AS load_day"))
        .agg(expr("count(1) AS rows_loaded"))
        .withColumn("first_day", first_day)
        .groupBy("channel", "load_day")
        .agg(
            expr("sum(rows_loaded) AS rows_loaded"),
            expr("count(source) AS sources"),
            expr(
                "count_if(load_day > first_day AND source IS NOT NULL) AS repeated_sources"
            ),
        )
    )
    running_window = Window.partitionBy("channel").orderBy("load_day")
    latest_load = F.max(expr("IF(rows_loaded > 0, load_day, NULL)")).over(
        running_window
    )
    calendar = fill_calendar(daily_loads, "load_day", "channel", CHANNELS)
    return calendar.withColumn(
        "days_silent", datediff("load_day", latest_load).cast("bigint")
    )


def compute_arrival_lags(deliveries: DataFrame) -> DataFrame:
    """Return the per-channel distribution of days from a complaint's request to its first load."""
    arrived_at = expr("min(loaded_at) AS arrived_at")
    lags = (
        current_complaints(deliveries, arrived_at, through="request_date")
        .groupBy(
            "channel", expr("BIGINT(datediff(arrived_at, request_date)) AS lag_days")
        )
        .agg(expr("count(1) AS complaints"))
        .where("lag_days IS NOT NULL")
    )
    window = Window.partitionBy("channel")
    complaint_sum = F.sum("complaints")
    cumulative_share = complaint_sum.over(
        window.orderBy("lag_days")
    ) / complaint_sum.over(window)
    return lags.withColumn("cumulative_share", cumulative_share)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded rows per raw table and source, for reconciliation against the exports."""
    return count_rows_by_source(read_feeds(spark, data_dir))


def feed_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each complaint feed's daily load volume, including days with no deliveries."""
    return build_delivery_calendar(read_deliveries(spark, data_dir))


def complaint_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure complaint arrival lag, which shows how long daily metrics remain incomplete."""
    return compute_arrival_lags(read_deliveries(spark, data_dir))
