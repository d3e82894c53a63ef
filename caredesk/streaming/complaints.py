"""Streaming views over the complaint feeds: the daily report, open cases and escalations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from caredesk.feeds import CALLS, COMPLAINT_FEEDS, SOCIAL, TEXT_COMPLAINT_FEEDS
from caredesk.models import gold
from caredesk.models.current import COMPLAINT_KEY, current_complaints, union_deliveries
from caredesk.operators.timeline import FirstAfter, Timeline
from caredesk.sources.tables import stream_feeds
from caredesk.storage.table import KeyedTable, Table
from caredesk.storage.warehouse import Warehouse
from caredesk.streaming.runner import LAYER, start_stream


def daily_report_table(warehouse: Warehouse) -> Table:
    return warehouse.table(LAYER, "daily_complaints", gold.DAILY_REPORT_SCHEMA)


def open_cases_table(warehouse: Warehouse) -> KeyedTable:
    schema = """
        channel string, complaint_id string, customer_id string, agent_id bigint,
        resolution_status string, request_date timestamp_ntz, was_resolved boolean"""
    return warehouse.keyed_table(LAYER, "open_cases", COMPLAINT_KEY, schema)


def escalations_table(warehouse: Warehouse) -> KeyedTable:
    schema = """
        complaint_id string, customer_id string,
        posted_at timestamp_ntz, first_call_at timestamp_ntz"""
    keys = ["complaint_id", "customer_id", "posted_at"]
    return warehouse.keyed_table(LAYER, "escalations", keys, schema)


def start_daily_report(
    warehouse: Warehouse, deliveries_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the daily report stream over all deliveries. State is one row per day and channel."""
    report_df = gold.build_daily_report(gold.with_resolution_measures(deliveries_df))
    write_batch = daily_report_table(warehouse).replace_snapshot
    return start_stream(
        warehouse, "daily_complaints", report_df, write_batch, "complete", every
    )


def start_open_cases(
    warehouse: Warehouse, deliveries_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks complaints whose current version has no resolution time.

    The state store holds each complaint's current version, so a late-arriving older version does
    not overwrite it. Each micro-batch upserts only the updated complaints that have ever been open.
    """
    cases_df = current_complaints(
        deliveries_df,
        expr("bool_or(resolution_date IS NOT NULL) AS was_resolved"),
        expr("bool_or(resolution_date IS NULL) AS was_open"),
    ).where("was_open")
    table = open_cases_table(warehouse)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(batch_df, label, remove=col("resolved"))

    return start_stream(warehouse, "open_cases", cases_df, write_batch, "update", every)


def start_escalations(
    warehouse: Warehouse, deliveries_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that matches social complaints to the customer's first call within 24 hours.

    Posts and calls can arrive in any order and arbitrarily late, so all contacts are stored in a
    table. A stream-stream join would pair every post of a large account with every call. The table
    is partitioned by day, and each micro-batch reads only its own and the adjacent partitions.
    """
    is_call = f"channel = '{CALLS.channel}'"
    contacts_df = (
        deliveries_df.where(
            f"{is_call} OR (channel = '{SOCIAL.channel}' AND complaint_id IS NOT NULL)"
        )
        .selectExpr(
            "customer_id",
            "request_date AS at",
            f"IF({is_call}, NULL, complaint_id) AS post_id",
        )
        .dropna(subset=["customer_id", "at"])
    )
    contacts_table = warehouse.table(
        LAYER, "escalation_contacts", contacts_df.schema.toDDL()
    )
    target_table = escalations_table(warehouse)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if contacts_table.has_label(label):
            return
        dated_df = (
            batch_df.distinct()
            .withColumn("day", expr("DATE(at)"))
            .hint("rebalance", "day")
        )
        partition = expr("STRING(DATE(at))")
        draft = contacts_table.draft(
            dated_df, ["day"], partition, days=collect_set("day")
        )
        if draft.row_count:
            new_df = contacts_table.read_writes([draft])
            existing_df = _filter_nearby_contacts(
                contacts_table, new_df, draft.measures["days"]
            )
            target_table.upsert(
                _match_posts_to_next_call(new_df.unionByName(existing_df))
            )
            contacts_table.publish(draft, "append", label)

    return start_stream(warehouse, "escalations", contacts_df, write_batch, every=every)


def stream_daily_complaints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all available files and return the updated daily report."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    deliveries_df = union_deliveries(stream_feeds(spark, data_dir, COMPLAINT_FEEDS))
    start_daily_report(warehouse, deliveries_df).awaitTermination()
    return daily_report_table(warehouse).read()


def stream_open_cases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all available files and return the unresolved complaints from the text feeds."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    deliveries_df = union_deliveries(
        stream_feeds(spark, data_dir, TEXT_COMPLAINT_FEEDS)
    )
    start_open_cases(warehouse, deliveries_df).awaitTermination()
    return open_cases_table(warehouse).read()


def stream_call_after_post(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all available files and return the posts that escalated to a call."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    deliveries_df = union_deliveries(stream_feeds(spark, data_dir, [SOCIAL, CALLS]))
    start_escalations(warehouse, deliveries_df).awaitTermination()
    return escalations_table(warehouse).read()


def _filter_nearby_contacts(
    contacts_table: Table, new_df: DataFrame, batch_days: list[date]
) -> DataFrame:
    """Return stored contacts within one calendar day of a new contact from the same customer."""
    join_keys_df = new_df.selectExpr(
        "customer_id", "explode(sequence(DATE(at) - 1, DATE(at) + 1)) AS day"
    ).distinct()
    ordinals = {day.toordinal() + offset for day in batch_days for offset in (-1, 0, 1)}
    partitions = {
        str(date.fromordinal(n)) for n in ordinals if 0 < n <= date.max.toordinal()
    }
    existing_df = contacts_table.read(partitions).withColumn("day", expr("DATE(at)"))
    return existing_df.join(join_keys_df, join_keys_df.columns, "left_semi").drop("day")


def _match_posts_to_next_call(contacts_df: DataFrame) -> DataFrame:
    """Match each post to the customer's next call, if it occurs within 24 hours."""
    events_df = contacts_df.withColumn("is_call", isnull("post_id"))
    return (
        Timeline(["customer_id"], "at", ["is_call", "post_id"])
        .scan(events_df, first_call_at=FirstAfter("IF(is_call, at, NULL)"))
        .where("NOT is_call AND first_call_at <= at + INTERVAL 24 HOURS")
        .selectExpr(
            "post_id AS complaint_id", "customer_id", "at AS posted_at", "first_call_at"
        )
        .distinct()
    )
