"""Customer journey reports: sequences of contacts across channels."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, expr, lag, lit

from caredesk.feeds import CALLS
from caredesk.functions.times import elapsed_seconds, time_bucket_index
from caredesk.models.current import CHANNEL_BIT, read_complaints
from caredesk.operators.timeline import CountBefore, FirstAfter, LastBefore, Timeline

INACTIVITY_GAP = timedelta(hours=72)

_HAS_CUSTOMER_AND_DATE = "customer_id IS NOT NULL AND request_date IS NOT NULL"


def sessionize_complaints(
    complaints: DataFrame, inactivity_gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Group each customer's complaints into episodes, split at gaps longer than `inactivity_gap`.

    Complaints in the same time bucket of width `inactivity_gap` always share an episode. They are
    pre-aggregated per bucket, so even the largest account adds only one row per bucket to the window.
    """
    buckets = (
        complaints.where(_HAS_CUSTOMER_AND_DATE)
        .groupBy(
            "customer_id",
            time_bucket_index("request_date", inactivity_gap).alias("slot"),
        )
        .agg(
            expr("min(struct(request_date AS at, channel)) AS first"),
            expr("max(struct(request_date AS at, channel)) AS last"),
            expr("count(1) AS complaints"),
            expr(f"bit_or({CHANNEL_BIT}) AS channel_bits"),
            expr("count_if(NOT resolved) AS unresolved"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("slot")
    exceeds_gap = col("first.at") - lag("last.at").over(window) > lit(inactivity_gap)
    return (
        buckets.withColumn("after_a_spell", exceeds_gap)
        .withColumn("episode_no", count_if("after_a_spell").over(window) + 1)
        .groupBy("customer_id", "episode_no")
        .agg(
            expr("min(first).at AS started_at"),
            expr("max(last).at AS ended_at"),
            expr("min(first).channel AS first_channel"),
            expr("max(last).channel AS last_channel"),
            expr("sum(complaints) AS complaints"),
            expr("BIGINT(bit_count(bit_or(channel_bits))) AS channels"),
            expr("sum(unresolved) AS unresolved"),
        )
    )


def transitions(complaints: DataFrame) -> DataFrame:
    """Count channel transitions between a customer's consecutive complaints, with the mean gap.

    `to_channel` is `none` for a customer's last complaint.
    """
    contacts = complaints.where(_HAS_CUSTOMER_AND_DATE).select(
        "customer_id", "request_date", "channel", "complaint_id"
    )
    timeline = Timeline(["customer_id"], "request_date", ["channel", "complaint_id"])
    transition_stats = (
        timeline.scan(contacts, next=FirstAfter("struct(channel, request_date)"))
        .select(
            "customer_id",
            expr("channel AS from_channel"),
            expr("coalesce(next.channel, 'none') AS to_channel"),
            elapsed_seconds("request_date", "next.request_date").alias("gap_seconds"),
        )
        .groupBy("from_channel", "to_channel")
        .agg(
            expr("count(1) AS transitions"),
            expr("count(DISTINCT customer_id) AS customers"),
            expr("avg(gap_seconds) / 3600 AS avg_gap_hours"),
        )
    )
    return transition_stats.selectExpr(
        "* EXCEPT (avg_gap_hours)",
        "transitions / sum(transitions) OVER (PARTITION BY from_channel) AS share",
        "avg_gap_hours",
    )


def count_calls_while_open(complaints: DataFrame) -> DataFrame:
    """For each written complaint, count the calls its customer started while it was open.

    To avoid a range join, calls and case open/close events go on one timeline. A case's call count
    is the running count when it closes minus the running count when it opens.
    """
    is_call = f"channel = '{CALLS.channel}'"
    case_keys = ("channel", "complaint_id", "customer_id")
    # An unresolved case has a null close time, which sorts after every call.
    event_array = f"""
        IF({is_call},
            array(struct(request_date AS at, 0 AS sign)),
            array(struct(request_date AS at, -1 AS sign), struct(resolution_date AS at, 1 AS sign)))
    """
    events = (
        complaints.where(_HAS_CUSTOMER_AND_DATE)
        .where(f"{is_call} OR NOT resolved OR resolution_date > request_date")
        .selectExpr(*case_keys, f"{is_call} AS is_call", f"inline({event_array})")
    )
    call_time = "IF(is_call, at, NULL)"
    with_call_counts = Timeline(
        ["customer_id"], "at", ["is_call", "complaint_id"]
    ).scan(
        events,
        previous_call=LastBefore(call_time),
        next_call=FirstAfter(call_time),
        calls_before=CountBefore(call_time),
    )
    return (
        with_call_counts.where("NOT is_call")
        .groupBy(*case_keys)
        .agg(
            expr("sum(sign * calls_before) AS calls"),
            expr("min(IF(sign < 0, next_call, NULL)) AS first_call"),
            expr("max(IF(sign > 0, previous_call, NULL)) AS last_call"),
        )
        .where("calls > 0")
    )


def complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's complaints into episodes separated by inactivity gaps."""
    return sessionize_complaints(read_complaints(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each channel, show which channel customers use next and how soon."""
    return transitions(read_complaints(spark, data_dir, through="request_date"))


def calls_during_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls that customers make while they have an open written complaint."""
    return count_calls_while_open(read_complaints(spark, data_dir))
