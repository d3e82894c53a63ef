"""Streaming queries over the call feed: enrichment, deduplication and surge alerts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from caredesk.defaults import AS_OF
from caredesk.feeds import CALLS
from caredesk.functions.text import normalize_text
from caredesk.functions.times import (
    count_hour_boundaries,
    time_bucket_index,
    time_bucket_start,
)
from caredesk.models.current import (
    union_deliveries,
    read_agents,
    read_customer_rows,
    get_segmented_customers,
)
from caredesk.operators.lookup import lookup_join
from caredesk.sources.tables import stream_table
from caredesk.storage.scratch import materialize
from caredesk.storage.table import Table
from caredesk.storage.warehouse import Warehouse
from caredesk.streaming.runner import LAYER, start_stream

SURGE_STEP = timedelta(minutes=15)
SURGE_STEPS_PER_WINDOW = 4
MIN_SURGE_CALLS = 3


def enriched_calls_table(warehouse: Warehouse) -> Table:
    schema = """
        call_id string, customer_id string, agent_id bigint, request_date timestamp_ntz,
        resolution_date timestamp_ntz, resolution_hours bigint, customer_segment string,
        agent_name string, agent_state string"""
    return warehouse.table(LAYER, "enriched_calls", schema)


def distinct_calls_table(warehouse: Warehouse) -> Table:
    schema = """
        call_id string, record_id bigint, customer_id string, complaint_category string,
        agent_id bigint, call_start_time string, call_end_time string, resolution_status string,
        generation_date string"""
    return warehouse.table(LAYER, "distinct_calls", schema)


def surge_alerts_table(warehouse: Warehouse) -> Table:
    schema = (
        "window_start timestamp_ntz, category string, calls bigint, window_calls bigint"
    )
    return warehouse.table(LAYER, "call_surges", schema)


def start_enriched_calls(
    warehouse: Warehouse,
    raw_calls: DataFrame,
    customers: DataFrame,
    agents: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends typed calls with the customer segment and agent name and state.

    The lookup tables, with one row per customer or agent, are materialized once at stream start.
    """
    segments = materialize(customers.select("customer_id", "customer_segment"))
    agent_lookup = materialize(
        agents.selectExpr("agent_id", "agent_name", "state AS agent_state")
    )
    calls = union_deliveries({CALLS: raw_calls}).select(
        expr("complaint_id AS call_id"),
        "customer_id",
        "agent_id",
        "request_date",
        "resolution_date",
        count_hour_boundaries("request_date", "resolution_date").alias(
            "resolution_hours"
        ),
    )
    table = enriched_calls_table(warehouse)

    def write_batch(batch: DataFrame, label: str) -> None:
        enriched = lookup_join(batch, segments, "customer_id", spread_by=["call_id"])
        table.append(
            lookup_join(enriched, agent_lookup, "agent_id", spread_by=["call_id"]),
            label,
        )

    return start_stream(warehouse, "enriched_calls", calls, write_batch, every=every)


def start_distinct_calls(
    warehouse: Warehouse, raw_calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates calls on their source values, however late they arrive.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A record is new if it was first seen in the current micro-batch.
    """
    distinct_calls = (
        raw_calls.withColumn("batch_time", current_timestamp())
        .groupBy(*CALLS.source_keys)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    table = distinct_calls_table(warehouse)
    new_calls = distinct_calls.where("is_new")
    return start_stream(
        warehouse, "distinct_calls", new_calls, table.append, "update", every
    )


def start_surge_alerts(
    warehouse: Warehouse, raw_calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that flags one-hour sliding windows where a category has over half the calls.

    State holds one count per 15-minute bucket and category, regardless of call volume. Alerts are
    recomputed from it on every micro-batch, so any alert invalidated by later calls is removed.
    """
    counts = (
        union_deliveries({CALLS: raw_calls})
        .groupBy(
            time_bucket_index("request_date", SURGE_STEP).alias("step"),
            normalize_text("complaint_category").alias("category"),
        )
        .count()
    )
    table = surge_alerts_table(warehouse)

    def write_batch(batch: DataFrame, label: str) -> None:
        table.replace_snapshot(_detect_surges(batch), label)

    return start_stream(
        warehouse, "call_surges", counts, write_batch, "complete", every
    )


def stream_enriched_calls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Enrich the available calls with customer and agent details, and return the full table."""
    target = Warehouse.at(spark, warehouse_dir)
    calls = stream_table(spark, data_dir, CALLS.raw_table)
    customers = get_segmented_customers(read_customer_rows(spark, data_dir), as_of)
    start_enriched_calls(
        target, calls, customers, read_agents(spark, data_dir)
    ).awaitTermination()
    return enriched_calls_table(target).read()


def stream_distinct_calls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the available calls, keeping corrections, and return the full table."""
    target = Warehouse.at(spark, warehouse_dir)
    start_distinct_calls(
        target, stream_table(spark, data_dir, CALLS.raw_table)
    ).awaitTermination()
    return distinct_calls_table(target).read()


def stream_call_surges(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh and return the surge alerts for one-hour windows dominated by a single category."""
    target = Warehouse.at(spark, warehouse_dir)
    start_surge_alerts(
        target, stream_table(spark, data_dir, CALLS.raw_table)
    ).awaitTermination()
    return surge_alerts_table(target).read()


def _detect_surges(counts: DataFrame) -> DataFrame:
    window_start_steps = f"sequence(step - {SURGE_STEPS_PER_WINDOW - 1}, step)"
    return (
        counts.selectExpr(
            f"explode({window_start_steps}) AS first_step", "category", "count"
        )
        .groupBy(
            time_bucket_start("first_step", SURGE_STEP).alias("window_start"),
            "category",
        )
        .agg(expr("sum(count) AS calls"))
        .withColumn(
            "window_calls", F.sum("calls").over(Window.partitionBy("window_start"))
        )
        .where(
            f"category IS NOT NULL AND calls >= {MIN_SURGE_CALLS} AND 2 * calls > window_calls"
        )
    )
