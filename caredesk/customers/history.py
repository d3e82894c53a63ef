"""Customer history (SCD Type 2) and point-in-time customer lookups for complaints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caredesk.feeds import CUSTOMERS
from caredesk.functions.segments import segment_columns
from caredesk.models.current import (
    load_time,
    read_complaints,
    read_customer_rows,
    with_customer_dates,
)
from caredesk.operators.timeline import CountBefore, FirstAfter, LastBefore, Timeline
from caredesk.operators.versions import max_per_key
from caredesk.storage.warehouse import Warehouse


def get_customer_snapshots(customer_rows: DataFrame) -> DataFrame:
    """Deduplicate by customer and `loaded_at`, keeping the row whose values sort highest."""
    loaded_at = load_time(customer_rows, CUSTOMERS)
    rows = customer_rows.where("customer_id IS NOT NULL").withColumn(
        "loaded_at", loaded_at
    )
    key_column, *value_columns = CUSTOMERS.source_keys
    return max_per_key(rows, [key_column, "loaded_at"], value_columns)


def build_customer_versions(customer_rows: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with a new version whenever name, email or address changes.

    A version is valid from its first load up to, but not including, the next version's.
    """
    timeline = Timeline(["customer_id"], "loaded_at")
    snapshots = get_customer_snapshots(customer_rows).selectExpr(
        "customer_id", "loaded_at", "struct(name, email, address) AS details"
    )
    with_previous = timeline.scan(snapshots, before=LastBefore("details"))
    versions = timeline.scan(
        with_previous.where("NOT (before <=> details)").drop("before"),
        valid_to=FirstAfter("loaded_at"),
        earlier_versions=CountBefore("loaded_at"),
    )
    return versions.selectExpr(
        "customer_id",
        "earlier_versions + 1 AS version_no",
        "details.*",
        "loaded_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def join_customer_as_of(complaints: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Join each complaint to the latest customer snapshot loaded at or before its request time.

    The as-of join unions both inputs into one timeline, so the cost scales with the sum of their
    row counts rather than the product.
    """
    snapshots = with_customer_dates(get_customer_snapshots(customer_rows)).selectExpr(
        "customer_id",
        "loaded_at AS at",
        "struct(loaded_at AS known_since, email, address, date_of_birth, signup_date) AS state",
    )
    requests = complaints.selectExpr(
        "customer_id", "request_date AS at", "complaint_id", "channel"
    )
    # Snapshots have a null complaint_id, so they sort before complaints with the same timestamp.
    timeline = Timeline(["customer_id"], "at", ["complaint_id"])
    events = requests.unionByName(snapshots, allowMissingColumns=True)
    matched = (
        timeline.scan(events, known=LastBefore("state"))
        .where("complaint_id IS NOT NULL")
        .withColumn("known", expr("IF(at IS NULL, NULL, known)"))
    )
    segment = segment_columns("known.date_of_birth", "known.signup_date", "at")[
        "customer_segment"
    ]
    return matched.withColumn("segment", segment).selectExpr(
        "channel",
        "complaint_id",
        "customer_id",
        "at AS request_date",
        "known.known_since",
        "known.email",
        "known.address",
        "IF(known IS NULL, NULL, segment) AS segment_then",
    )


def customer_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's name, email and address."""
    history = build_customer_versions(read_customer_rows(spark, data_dir))
    return Warehouse.at(spark, warehouse_dir).replace(
        "gold", "customer_history", history
    )


def customer_as_of_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each complaint with the customer's details and segment as of its request time."""
    complaints = read_complaints(spark, data_dir, through="request_date")
    return join_customer_as_of(complaints, read_customer_rows(spark, data_dir))
