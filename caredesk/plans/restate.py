"""Incrementally update a stored daily summary with late-arriving and corrected deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caredesk.models.current import current_complaints, read_deliveries
from caredesk.operators.lookup import lookup_join
from caredesk.plans.merge import split_by_load_time
from caredesk.session import create_local_df
from caredesk.storage.scratch import checkpoint, materialize
from caredesk.storage.table import KeyedTable
from caredesk.storage.warehouse import Warehouse

LATE_LOADS_FROM = datetime(2025, 11, 24)

_GROUP_KEYS = ("request_day", "channel")
_CHANGE_SCHEMA = """
    request_day date, channel string, total_before bigint, total_after bigint,
    resolved_before bigint, resolved_after bigint"""


def summary_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("current", "daily_summary", _GROUP_KEYS)


def summarize(deliveries: DataFrame) -> DataFrame:
    """Count the `total` and `resolved` current complaints per request day and channel."""
    return (
        current_complaints(deliveries)
        .groupBy(expr("CAST(request_date AS DATE) AS request_day"), "channel")
        .agg(expr("count(1) AS total"), expr("count_if(resolved) AS resolved"))
    )


def restate(
    table: KeyedTable, processed_rows: DataFrame, new_rows: DataFrame, load_name: str
) -> DataFrame:
    """Apply `new_rows` to the summary of `processed_rows`, and return the counts that changed.

    Only complaints that appear in `new_rows` are recomputed: the counts for their old versions are
    subtracted and those for their new versions are added. Only changed groups are upserted, and a
    group that becomes empty is deleted. Idempotent: each `load_name` is applied only once.
    """
    if table.log.has_label(load_name):
        return create_local_df(new_rows.sparkSession, [], _CHANGE_SCHEMA)
    new_rows = materialize(new_rows)
    affected_ids = new_rows.select("complaint_id").distinct()
    prior_rows = materialize(
        lookup_join(
            processed_rows, affected_ids, "complaint_id", ["source"], "left_semi"
        )
    )

    def with_weights(summary: DataFrame, before: int, after: int) -> DataFrame:
        return summary.selectExpr("*", f"{before} AS in_before", f"{after} AS in_after")

    changes = checkpoint(
        with_weights(table.read(), before=1, after=1)
        .unionByName(with_weights(summarize(prior_rows), before=0, after=-1))
        .unionByName(
            with_weights(summarize(prior_rows.unionByName(new_rows)), before=0, after=1)
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr("sum(total * in_before) AS total_before"),
            expr("sum(total * in_after) AS total_after"),
            expr("sum(resolved * in_before) AS resolved_before"),
            expr("sum(resolved * in_after) AS resolved_after"),
        )
        .where("total_before <> total_after OR resolved_before <> resolved_after")
    )
    updates = changes.selectExpr(
        *_GROUP_KEYS, "total_after AS total", "resolved_after AS resolved"
    )
    table.upsert(updates, label=load_name, remove=expr("total = 0"))
    return changes


def restate_late_days(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    late_from: datetime = LATE_LOADS_FROM,
) -> DataFrame:
    """Create the summary as of `late_from` if missing, apply later loads, and return the changes."""
    table = summary_table(Warehouse.at(spark, warehouse_dir))
    processed_rows, new_rows = split_by_load_time(
        read_deliveries(spark, data_dir), [late_from]
    )
    if not table.exists():
        table.upsert(summarize(processed_rows))
    return restate(
        table, processed_rows, new_rows, load_name=f"from-{late_from:%Y%m%dT%H%M%S}"
    )
