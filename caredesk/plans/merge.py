"""Upsert into the current complaints and customers tables, writing only what changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from caredesk.feeds import CUSTOMERS
from caredesk.functions.times import time_literal
from caredesk.models.current import (
    COMPLAINT_KEY,
    COMPLAINT_VALUES,
    current_complaints,
    get_current_rows,
    read_customer_rows,
    read_deliveries,
    with_customer_dates,
)
from caredesk.operators.versions import max_per_key
from caredesk.plans import quarantine
from caredesk.sources.tables import read_table
from caredesk.storage.scratch import materialize
from caredesk.storage.table import KeyedTable
from caredesk.storage.warehouse import Warehouse

LAYER = "current"
BATCH_STARTS = (datetime(2025, 9, 1), datetime(2025, 11, 1))
CUSTOMER_VALUES = tuple(CUSTOMERS.source_keys)[1:]


def complaints_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(LAYER, "complaints", COMPLAINT_KEY)


def customers_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(LAYER, "customers", ["customer_id"])


def merge_complaints(table: KeyedTable, batch_df: DataFrame, batch_no: int) -> int:
    """Merge a batch of deliveries into the table and return the number of complaints changed.

    Each complaint's current version in the batch is inserted, or fully replaces the existing row.
    `first_batch` is the batch that inserted it, `changes` counts later batches that updated it, and
    `last_batch` is the latest to write it. The merge is idempotent: a replayed batch writes nothing.
    """
    incoming_df = current_complaints(batch_df).selectExpr(
        "channel", "complaint_id", *COMPLAINT_VALUES, f"{batch_no:d} AS last_batch"
    )
    version = table.log.version()
    if version == 0:
        initial_df = incoming_df.selectExpr(
            "*", "last_batch AS first_batch", "0L AS changes"
        )
        return table.upsert(initial_df, based_on=version)
    incoming_df = materialize(incoming_df)
    values_struct = f"struct({', '.join(COMPLAINT_VALUES)})"
    existing_df = table.read(among=incoming_df).selectExpr(
        *COMPLAINT_KEY,
        f"{values_struct} AS old",
        "last_batch AS old_batch",
        "first_batch",
        "changes",
    )
    return table.upsert(
        incoming_df.join(existing_df, list(COMPLAINT_KEY), "left")
        .where(f"old IS NULL OR (old <> {values_struct} AND old_batch < last_batch)")
        .selectExpr(
            *incoming_df.columns,
            "coalesce(first_batch, last_batch) AS first_batch",
            "coalesce(changes + 1, 0) AS changes",
        ),
        based_on=version,
    )


def split_by_load_time(
    deliveries: DataFrame, batch_starts: Sequence[datetime]
) -> list[DataFrame]:
    """Split deliveries into batches at ascending load times. Null times go to the first batch."""
    batches = []
    for start in batch_starts:
        in_later_batch = col("loaded_at") >= time_literal(start)
        batches.append(deliveries.where(~coalesce(in_later_batch, lit(False))))
        deliveries = deliveries.where(in_later_batch)
    return [*batches, deliveries]


def upsert_customers(warehouse: Warehouse, stage: DataFrame) -> DataFrame:
    """Upsert staged customer documents into the customers table.

    Documents with a missing id or an unparseable date are quarantined. Each customer's latest valid
    document, by path and row number, replaces all attributes. Returns every customer with the
    `action` taken: `inserted`, `updated`, `unchanged`, or `kept` if there was no valid document.
    """
    validated_df = materialize(
        quarantine.validate_staged(stage, CUSTOMERS)
        .withColumn("reason", expr("IF(customer_id IS NULL, 'no customer_id', reason)"))
        .selectExpr(
            "stage_path",
            "row_no",
            "customer_id",
            *(f"typed_{name} AS {name}" for name in CUSTOMER_VALUES),
            "IF(reason IS NULL, NULL, data) AS data",
            "reason",
        )
    )
    rejected_df = validated_df.where("reason IS NOT NULL").select(
        "stage_path", "row_no", "data", "reason"
    )
    warehouse.replace(quarantine.LAYER, "staged_customers", rejected_df)

    table = customers_table(warehouse)
    version = table.log.version()
    values_struct = f"struct({', '.join(CUSTOMER_VALUES)})"
    order_by = ["stage_path", "row_no", *CUSTOMER_VALUES]
    latest_df = max_per_key(
        validated_df.where("reason IS NULL"), ["customer_id"], order_by
    )
    existing_df = table.read(among=validated_df).selectExpr(
        "customer_id", f"{values_struct} AS old"
    )
    classified_df = materialize(
        latest_df.join(existing_df, "customer_id", "left").selectExpr(
            "customer_id",
            *CUSTOMER_VALUES,
            f"""CASE WHEN old IS NULL THEN 'inserted'
                     WHEN old <=> {values_struct} THEN 'unchanged'
                     ELSE 'updated' END AS action""",
        )
    )
    table.upsert(
        classified_df.where("action <> 'unchanged'").drop("action"), based_on=version
    )
    actions = classified_df.select("customer_id", "action")
    return table.read().join(actions, "customer_id", "left").fillna("kept", ["action"])


def merge_complaint_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Build the current complaints table by merging the load history batch by batch.

    The last batch is then replayed to verify that the merge is idempotent.
    """
    table = complaints_table(Warehouse.at(spark, warehouse_dir))
    batches = split_by_load_time(read_deliveries(spark, data_dir), batch_starts)
    for batch_no, batch_df in enumerate(batches, start=1):
        merge_complaints(table, batch_df, batch_no)
    if changed_count := merge_complaints(table, batches[-1], len(batches)):
        raise RuntimeError(
            f"Merging the last batch again changed {changed_count} complaints"
        )
    return table.read().drop("last_batch")


def upsert_staged_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert staged customer documents into the customers table, initializing it if needed."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    table = customers_table(warehouse)
    if not table.exists():
        table.upsert(
            with_customer_dates(
                get_current_rows(read_customer_rows(spark, data_dir), CUSTOMERS)
            )
        )
    return upsert_customers(warehouse, read_table(spark, data_dir, "stage_rows"))
