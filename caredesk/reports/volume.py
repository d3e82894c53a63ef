"""Complaint volume reports by time, category and platform."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, weekday

from caredesk.feeds import CHANNELS, SOCIAL
from caredesk.functions.text import normalize_text
from caredesk.functions.times import month_start
from caredesk.models.current import get_current_rows, read_complaints
from caredesk.operators.calendar import fill_calendar
from caredesk.sources.tables import read_feed
from caredesk.storage.scratch import checkpoint

BASELINE_WEEKS = 4
SPIKE_FACTOR = 2
MIN_SPIKE_COMPLAINTS = 5
STATUS_COLUMNS = {
    "resolved": "resolved",
    "in-progress": "in_progress",
    "backlog": "backlog",
    "blocked": "blocked",
}


def count_daily_complaints(complaints: DataFrame, group_column: str) -> DataFrame:
    """Count complaints by `group_column` and `request_day`, excluding null request dates."""
    return (
        complaints.where("request_date IS NOT NULL")
        .groupBy(group_column, expr("DATE(request_date) AS request_day"))
        .agg(expr("count(1) AS complaints"))
    )


def trend(complaints: DataFrame) -> DataFrame:
    """Compute gap-filled daily volume per channel.

    Includes a 7-day moving average, the week-over-week change and a running total.
    """
    daily = fill_calendar(
        count_daily_complaints(complaints, "channel"),
        "request_day",
        "channel",
        CHANNELS,
    )
    window = Window.partitionBy("channel").orderBy("request_day")
    return daily.withColumns(
        {
            "avg_7d": avg("complaints").over(window.rowsBetween(-6, 0)),
            "change_vs_last_week": col("complaints")
            - lag("complaints", 7).over(window),
            "running_total": F.sum("complaints").over(window),
        }
    )


def build_rollup(complaints: DataFrame) -> DataFrame:
    """Roll up metrics by month, channel and category. `depth` 0 is the grand total."""
    # An uncounted placeholder row ensures that empty input still produces a grand total.
    placeholder = complaints.sparkSession.sql("SELECT STRING(NULL) AS complaint_id")
    return (
        complaints.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("request_month", month_start("request_date"))
        .rollup("request_month", "channel", "category")
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            expr("count(complaint_id) AS complaints"),
            expr("count_if(resolved) AS resolved"),
            expr("count(DISTINCT customer_id) AS customers"),
            expr("avg(resolution_hours) AS avg_resolution_hours"),
        )
        .where("complaints > 0 OR depth = 0")
        .selectExpr("depth", "* EXCEPT (depth)")
    )


def detect_spikes(complaints: DataFrame) -> DataFrame:
    """Find days when a category's volume spikes above its trailing average for that weekday."""
    weekday_window = Window.partitionBy("category", weekday("request_day")).orderBy(
        "request_day"
    )
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    return (
        count_daily_complaints(
            complaints.where("trim(complaint_category) <> ''"), "category"
        )
        .withColumns(
            {
                "baseline": avg("complaints").over(baseline_window),
                "baseline_from": lag("request_day", BASELINE_WEEKS).over(
                    weekday_window
                ),
            }
        )
        .where(f"datediff(request_day, baseline_from) = {7 * BASELINE_WEEKS}")
        .where(
            f"complaints >= {MIN_SPIKE_COMPLAINTS} AND complaints > {SPIKE_FACTOR} * baseline"
        )
        .selectExpr("* EXCEPT (baseline_from)", "complaints / baseline AS ratio")
    )


def summarize_platform_status(social_rows: DataFrame) -> DataFrame:
    """Count current social complaints by platform and status, with each platform's share."""
    posts = get_current_rows(social_rows, SOCIAL, through="media_channel").select(
        normalize_text("media_channel").alias("platform"),
        normalize_text("resolution_status").alias("status"),
    )
    counts = checkpoint(
        posts.groupBy("platform").agg(
            expr("count(1) AS complaints"),
            *(
                expr(f"count_if(status = '{s}') AS {name}")
                for s, name in STATUS_COLUMNS.items()
            ),
        )
    )
    return counts.withColumns(
        {
            "other_status": expr(" - ".join(["complaints", *STATUS_COLUMNS.values()])),
            "share": col("complaints") / counts.agg(F.sum("complaints")).scalar(),
        }
    )


def daily_complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily complaint volume per channel, including days with no complaints."""
    return trend(read_complaints(spark, data_dir, through="request_date"))


def complaint_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics by month, channel and category for a drill-down dashboard."""
    return build_rollup(read_complaints(spark, data_dir))


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a category's volume spikes above its baseline for that weekday."""
    return detect_spikes(read_complaints(spark, data_dir, through="request_date"))


def social_platform_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare social platforms by complaint volume and resolution status."""
    return summarize_platform_status(read_feed(spark, data_dir, SOCIAL))
