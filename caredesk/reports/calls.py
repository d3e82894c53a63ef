"""Call center volume and concurrency reports for staffing."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from caredesk.feeds import CALLS
from caredesk.functions.times import elapsed_seconds
from caredesk.models.current import read_complaints
from caredesk.session import create_local_df


def aggregate_by_hour_of_week(calls: DataFrame) -> DataFrame:
    """Compute the count and mean duration of calls started in each of the week's 168 hours."""
    duration = elapsed_seconds("request_date", "resolution_date")
    hourly_stats = (
        calls.where("request_date IS NOT NULL")
        .withColumn("seconds", when(expr("resolution_date >= request_date"), duration))
        .groupBy(
            expr("weekday(request_date) + 1 AS day_of_week"),
            expr("hour(request_date) AS hour_of_day"),
        )
        .agg(
            expr("count(1) AS calls"),
            expr("count(seconds) AS timed_calls"),
            expr("avg(seconds) AS avg_seconds"),
        )
    )
    spine = create_local_df(
        calls.sparkSession,
        product(range(1, 8), range(24)),
        "day_of_week int, hour_of_day int",
    )
    return spine.join(hourly_stats, spine.columns, "left").fillna(
        0, ["calls", "timed_calls"]
    )


def compute_daily_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent calls, measured at call start times.

    Concurrency is a running sum of starts (+1) and ends (-1). It is computed within each hour, then
    across each day's hours and finally across days, so no window partition holds more than an hour
    of call events.
    """
    deltas = (
        calls.where("resolution_date > request_date")
        .selectExpr(
            "stack(2, request_date, 1, resolution_date, -1) AS (peak_at, change)"
        )
        .groupBy("peak_at")
        .agg(expr("sum(change) AS net"), expr("count_if(change > 0) AS calls_started"))
        .selectExpr(
            "*",
            "IF(calls_started > 0, net, NULL) AS peak_calls",
            "DATE(peak_at) AS call_day",
            "hour(peak_at) AS call_hour",
        )
    )
    hourly_peaks = _merge_periods(deltas, ["call_day", "call_hour"], order="peak_at")
    daily_peaks = _merge_periods(hourly_peaks, ["call_day"], order="call_hour")
    return (
        _add_carryover_to_peaks(daily_peaks, Window.orderBy("call_day"))
        .where("calls_started > 0")
        .select("call_day", "calls_started", "peak_calls", "peak_at")
    )


def call_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show call volume and mean call duration for each hour of the week."""
    return aggregate_by_hour_of_week(read_complaints(spark, data_dir, [CALLS]))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent calls and when it occurred."""
    return compute_daily_peak_concurrency(read_complaints(spark, data_dir, [CALLS]))


def _add_carryover_to_peaks(periods: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the calls still in progress from earlier periods to each period's peak."""
    carryover = F.sum("net").over(window) - col("net")
    return periods.withColumn("peak_calls", col("peak_calls") + carryover)


def _merge_periods(periods: DataFrame, group_cols: list[str], order: str) -> DataFrame:
    """Roll up consecutive periods, each with a net change and a peak relative to its start."""
    return (
        _add_carryover_to_peaks(periods, Window.partitionBy(*group_cols).orderBy(order))
        .groupBy(*group_cols)
        .agg(
            expr("sum(net) AS net"),
            expr("sum(calls_started) AS calls_started"),
            expr("max(peak_calls) AS peak_calls"),
            expr(
                "min(IF(calls_started > 0, struct(-peak_calls, peak_at), NULL)).peak_at"
            ).alias("peak_at"),
        )
    )
