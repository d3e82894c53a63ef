"""Complaint resolution time and backlog reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product

from caredesk.defaults import AS_OF, RESOLUTION_TARGET_HOURS
from caredesk.feeds import CHANNELS
from caredesk.functions.times import count_hour_boundaries
from caredesk.models.current import read_complaints
from caredesk.operators.calendar import fill_calendar

PERCENTILES = (50, 90, 99)
AGE_BUCKETS = {
    "days_1_7": "age <= 7",
    "days_8_30": "age BETWEEN 8 AND 30",
    "days_31_90": "age BETWEEN 31 AND 90",
    "days_over_90": "age > 90",
}


def compute_resolution_percentiles(complaints: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of resolution hours per channel and category.

    Hours are integers, so a histogram avoids sorting each group's complaints.
    """
    window = Window.partitionBy("channel", "category")
    histogram = (
        complaints.where("resolution_hours IS NOT NULL")
        .groupBy("channel", "category", expr("resolution_hours AS hours"))
        .agg(expr("count(1) AS complaints"))
        .withColumns(
            {
                "up_to_here": F.sum("complaints").over(window.orderBy("hours")),
                "total": F.sum("complaints").over(window),
            }
        )
    )
    within_target_count = f"sum(IF(hours <= {RESOLUTION_TARGET_HOURS}, complaints, 0))"
    return histogram.groupBy("channel", "category").agg(
        expr("sum(complaints) AS complaints"),
        *(
            expr(f"min(IF(100 * up_to_here >= {p} * total, hours, NULL)) AS p{p}_hours")
            for p in PERCENTILES
        ),
        expr("max(hours) AS max_hours"),
        expr(f"{within_target_count} / sum(complaints) AS share_within_24h"),
    )


def estimate_resolution_curve(complaints: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of each channel's share resolved by elapsed hours.

    Means and percentiles cover only resolved complaints, so they understate resolution time when
    there is a backlog. Here, complaints still open at the start of `as_of` are right-censored at
    that time. Returns one row per channel and duration with at least one resolution.
    """
    cutoff = f"TIMESTAMP_NTZ'{as_of}'"
    window = Window.partitionBy("channel").orderBy("hours")
    return (
        complaints.where(f"request_date < {cutoff}")
        .where("NOT resolved OR resolution_date >= request_date")
        .withColumn(
            "hours",
            count_hour_boundaries("request_date", f"least(resolution_date, {cutoff})"),
        )
        .groupBy("channel", "hours")
        .agg(
            expr("count(1) AS leaving"),
            expr(f"count_if(resolution_date < {cutoff}) AS done"),
        )
        .withColumn("waiting", F.sum("leaving").over(window.orderBy(desc("hours"))))
        .withColumn("still_open", product(expr("1 - done / waiting")).over(window))
        .where("done > 0")
        .selectExpr(
            "channel", "hours", "waiting", "done AS resolved", "1 - still_open AS share"
        )
    )


def backlog(complaints: DataFrame) -> DataFrame:
    """Count the complaints opened, closed and still open at end of day, per channel and day.

    A complaint closes on its resolution day, but never before the day on which it opened.
    """
    closed_at = "IF(resolved, greatest(request_date, resolution_date), NULL)"
    daily_counts = (
        complaints.where("request_date IS NOT NULL")
        .selectExpr(
            "channel",
            f"stack(2, true, request_date, false, {closed_at}) AS (opens, at)",
        )
        .where("at IS NOT NULL")
        .groupBy("channel", expr("DATE(at) AS backlog_day"))
        .agg(expr("count_if(opens) AS opened"), expr("count_if(NOT opens) AS closed"))
    )
    window = Window.partitionBy("channel").orderBy("backlog_day")
    calendar = fill_calendar(daily_counts, "backlog_day", "channel", CHANNELS)
    return calendar.withColumn(
        "open_at_end", F.sum(expr("opened - closed")).over(window)
    )


def count_open_by_age(complaints: DataFrame, as_of: date) -> DataFrame:
    """Count each agent's open complaints by age at the start of `as_of`, and find the oldest."""
    cutoff = f"TIMESTAMP_NTZ'{as_of}'"
    return (
        complaints.where(
            f"request_date < {cutoff} AND (resolution_date < {cutoff}) IS NOT TRUE"
        )
        .withColumn("age", expr(f"datediff({cutoff}, request_date)"))
        .groupBy("agent_id")
        .agg(
            expr("count(1) AS open_complaints"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in AGE_BUCKETS.items()
            ),
            expr("""
                min(struct(
                    request_date AS oldest_request,
                    channel AS oldest_channel,
                    complaint_id AS oldest_complaint_id
                )) AS oldest"""),
        )
        .selectExpr("* EXCEPT (oldest)", "oldest.*")
    )


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact median and tail percentiles of resolution hours, which the mean hides."""
    return compute_resolution_percentiles(read_complaints(spark, data_dir))


def resolution_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the share resolved by elapsed hours, treating open complaints as right-censored."""
    return estimate_resolution_curve(read_complaints(spark, data_dir), as_of)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track per channel how many complaints were opened, closed and left open each day."""
    return backlog(read_complaints(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Show each agent's open complaints by age, with the oldest one to work on first."""
    return count_open_by_age(read_complaints(spark, data_dir), as_of)
