"""Key audits for the loaded feeds: duplicate keys, orphaned foreign keys and inflated row counts."""

import functools
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from caredesk.feeds import AGENTS, CHANNELS, CUSTOMERS, Feed
from caredesk.functions.text import normalize_text
from caredesk.models.curated import MODEL_BY_FEED, curate_all
from caredesk.models.current import (
    CHANNEL_BIT,
    current_complaints,
    union_deliveries,
    load_time,
)
from caredesk.models.gold import with_fact_row_count
from caredesk.operators.lookup import find_hot_keys
from caredesk.quality.checks import CURATED_CHECKS
from caredesk.session import create_local_df
from caredesk.sources.tables import FeedRows, read_feeds

KEYS_PER_TASK = 250_000


def find_duplicate_keys(feeds: FeedRows) -> DataFrame:
    """Return each value that violates a uniqueness check, with a summary of the loads it came from.

    Most values occur once, so map-side aggregation saves little, and they use many times their
    shuffle size in task memory. They are therefore counted first and repartitioned to about
    `KEYS_PER_TASK` per task. Only hot keys, such as placeholders, are aggregated before the
    shuffle. Detecting those costs an extra scan of the key columns.
    """
    checks = [
        (f, column)
        for f in feeds
        for column in CURATED_CHECKS[MODEL_BY_FEED[f].table].unique
    ]

    def select_key_values(feed: Feed, column: str) -> DataFrame:
        rows = feeds[feed]
        return rows.select(
            lit(checks.index((feed, column))).alias("check_no"),
            MODEL_BY_FEED[feed]
            .field(column)
            .value_in(rows)
            .cast("string")
            .alias("key_value"),
            load_time(rows, feed).alias("loaded_at"),
        )

    def count_duplicates(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("check_no", "key_value", "loaded_at")
            .agg(expr("count(1) AS copies"))
            .groupBy("check_no", "key_value")
            .agg(
                expr("sum(copies) AS occurrences"),
                expr("count(loaded_at) AS loads"),
                expr("min(loaded_at) AS first_loaded"),
                expr("max(loaded_at) AS last_loaded"),
            )
            .where("occurrences > 1")
        )

    values = functools.reduce(DataFrame.unionByName, starmap(select_key_values, checks))
    num_partitions = (
        values.sparkSession.sparkContext.defaultParallelism
        + values.count() // KEYS_PER_TASK
    )
    keys = values.where("key_value IS NOT NULL")
    is_hot = col("key_value").isin(find_hot_keys(keys, "key_value"))
    repartitioned = keys.where(~is_hot).repartition(
        num_partitions, "check_no", "key_value"
    )
    duplicates = count_duplicates(repartitioned).unionByName(
        count_duplicates(keys.where(is_hot))
    )
    return duplicates.select(
        lit([feed.raw_table for feed, _ in checks])[col("check_no")].alias(
            "table_name"
        ),
        lit([column for _, column in checks])[col("check_no")].alias("column_name"),
        "*",
    ).drop("check_no")


def reconcile(feeds: FeedRows) -> DataFrame:
    """Reconcile raw and fact row counts per channel, showing null ids, duplicates and join fan-out."""
    counts = (
        with_fact_row_count(
            union_deliveries(feeds),
            curate_all({f: feeds[f] for f in (CUSTOMERS, AGENTS)}),
        )
        .groupBy("channel")
        .agg(
            expr("count(1) AS raw_rows"),
            expr("count_if(complaint_id IS NULL) AS null_id_rows"),
            expr("count(DISTINCT complaint_id) AS distinct_complaints"),
            expr("count(complaint_id) - count(DISTINCT complaint_id) AS repeated_rows"),
            expr("sum(fact_rows) AS fact_rows"),
            expr("sum(fact_rows) - count(1) AS added_by_joins"),
        )
    )
    channels = create_local_df(counts.sparkSession, zip(CHANNELS), "channel string")
    return channels.join(counts, "channel", "left").fillna(0)


def find_orphan_keys(feeds: FeedRows) -> DataFrame:
    """Return the customer and agent ids in current complaints that have no matching dimension row.

    `near_match` flags a customer id that differs from a known one only in case or padding.
    """
    agent_id = MODEL_BY_FEED[AGENTS].field("id").value_in(feeds[AGENTS]).cast("string")
    customers = feeds[CUSTOMERS].selectExpr(
        "'customer' AS reference_kind", "customer_id AS id"
    )
    dimension_keys = customers.union(
        feeds[AGENTS].select(lit("agent"), agent_id)
    ).distinct()
    normalized_ids = customers.select(
        "reference_kind", normalize_text("id").alias("spelling")
    ).distinct()
    orphan_keys = (
        current_complaints(union_deliveries(feeds), through="request_date")
        .selectExpr(
            "stack(2, 'customer', customer_id, 'agent', STRING(agent_id)) AS (reference_kind, id)",
            "channel",
            "request_date",
        )
        .where("id IS NOT NULL")
        .groupBy("reference_kind", "id")
        .agg(
            expr("count(1) AS complaints"),
            expr(f"BIGINT(bit_count(bit_or({CHANNEL_BIT}))) AS channels"),
            expr("min(request_date) AS first_request"),
            expr("max(request_date) AS last_request"),
        )
        .join(dimension_keys, ["reference_kind", "id"], "left_anti")
    )
    return (
        orphan_keys.withColumn("spelling", normalize_text("id"))
        .join(
            normalized_ids.withColumn("near_match", lit(True)),
            normalized_ids.columns,
            "left",
        )
        .selectExpr(*orphan_keys.columns, "near_match IS NOT NULL AS near_match")
        .withColumnRenamed("id", "missing_id")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that fail uniqueness checks, and the number of loads each appeared in."""
    return find_duplicate_keys(read_feeds(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate deliveries and duplicate dimension keys inflate the reports."""
    return reconcile(read_feeds(spark, data_dir))


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer and agent ids referenced by complaints but missing from the dimensions."""
    return find_orphan_keys(read_feeds(spark, data_dir))
