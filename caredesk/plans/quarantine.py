"""Quarantine invalid rows with a rejection reason, so that valid rows can continue downstream."""

import functools
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from caredesk.defaults import AS_OF
from caredesk.feeds import COMPLAINT_FEEDS, Feed
from caredesk.models import curated
from caredesk.models.current import (
    COMPLAINT_VALUES,
    current_complaints,
    read_deliveries,
)
from caredesk.operators.contests import DeduplicationRule, label_duplicates
from caredesk.plans.rebuild import RunReport, rebuild
from caredesk.quality.checks import CURATED_CHECKS
from caredesk.session import run_concurrently, create_local_df
from caredesk.sources.stage import extract_staged_columns
from caredesk.sources.tables import FeedRows, read_feeds, read_table
from caredesk.storage.scratch import materialize, materialize_with_metrics
from caredesk.storage.warehouse import Warehouse

LAYER = "quarantine"
KEPT = "kept"
OUTCOMES = ("unreadable", "incomplete", "superseded", "clashing", KEPT)


def with_outcomes(rows: DataFrame, feed: Feed) -> DataFrame:
    """Label each loaded row with an `outcome`, such that the `kept` rows pass all curated checks.

    The first matching rule applies: a strict column cannot be parsed; a required column is null;
    the row is not the latest version of its id; it shares a unique key with a row with a lower id.
    """
    model = curated.MODEL_BY_FEED[feed]
    checks = CURATED_CHECKS[model.table]
    is_incomplete = " OR ".join(f"typed_{column} IS NULL" for column in checks.not_null)
    labeled_rows = curated.convert_fields(rows, model.fields).withColumn(
        "outcome",
        expr(f"""
            CASE WHEN unreadable IS NOT NULL THEN 'unreadable'
                 WHEN {is_incomplete} THEN 'incomplete' END"""),
    )
    id_column = f"typed_{feed.id_column}"
    newest_first = [desc(column) for column in ("typed_load_timestamp", *rows.columns)]
    secondary_keys = (f"typed_{key}" for key in checks.unique if key != feed.id_column)
    dedup_rules = [
        DeduplicationRule(id_column, newest_first, "superseded"),
        *(DeduplicationRule(key, [id_column], "clashing") for key in secondary_keys),
    ]
    return label_duplicates(labeled_rows, "outcome", dedup_rules).selectExpr(
        *rows.columns, f"coalesce(outcome, '{KEPT}') AS outcome"
    )


def clean_and_rebuild(
    warehouse: Warehouse, feeds: FeedRows, as_of: date
) -> tuple[DataFrame, RunReport]:
    """Quarantine rows that would fail the checks, then rebuild both layers from the valid rows.

    Returns the row counts per raw table and outcome, and the rebuild report.
    """

    def quarantine_invalid_rows(feed: Feed) -> tuple[DataFrame, tuple]:
        count_exprs = {name: expr(f"count_if(outcome = '{name}')") for name in OUTCOMES}
        labeled_rows, metrics = materialize_with_metrics(
            with_outcomes(feeds[feed], feed), **count_exprs
        )
        warehouse.replace(
            LAYER, feed.raw_table, labeled_rows.where(f"outcome <> '{KEPT}'")
        )
        counts = (feed.raw_table, *(metrics[name] for name in ("row_count", *OUTCOMES)))
        return labeled_rows.where(f"outcome = '{KEPT}'").drop("outcome"), counts

    results = run_concurrently(warehouse.spark, quarantine_invalid_rows, feeds)
    report = rebuild(
        warehouse,
        {feed: valid_rows for feed, (valid_rows, _) in results.items()},
        as_of,
    )
    schema = "table_name string, " + ", ".join(
        f"{n}_rows bigint" for n in ("raw", *OUTCOMES)
    )
    return (
        create_local_df(
            warehouse.spark, (counts for _, counts in results.values()), schema
        ),
        report,
    )


def validate_staged(stage: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's staged documents with `typed_` columns and a rejection `reason`, if any."""
    model = curated.MODEL_BY_FEED[feed]
    fields = [replace(f, strict=f in model.strict_source_fields) for f in model.fields]
    typed_rows = curated.convert_fields(extract_staged_columns(stage, feed), fields)
    return typed_rows.withColumn("reason", expr("concat('unreadable ', unreadable)"))


def rebuild_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Quarantine invalid rows, rebuild both layers, and return row counts per table and outcome."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    return clean_and_rebuild(warehouse, read_feeds(spark, data_dir), as_of)[0]


def deduplicate_complaints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each complaint, and quarantine rows with a null id."""
    deliveries = read_deliveries(spark, data_dir)
    current = current_complaints(deliveries, expr("count(1) AS deliveries")).selectExpr(
        "channel",
        "complaint_id",
        *COMPLAINT_VALUES,
        "deliveries",
        "loaded_at AS last_loaded",
    )
    null_id_rows = deliveries.where("complaint_id IS NULL").withColumn(
        "reason", lit("no id")
    )
    warehouse = Warehouse.at(spark, warehouse_dir)
    return _write_curated_and_quarantine(
        warehouse, "current_complaints", current, null_id_rows
    )


def curate_staged_complaints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast and write the staged complaints, and quarantine those that fail a strict conversion."""
    stage = read_table(spark, data_dir, "stage_rows")
    channel_dfs = (_validate_staged_complaints(stage, feed) for feed in COMPLAINT_FEEDS)
    validated = materialize(functools.reduce(DataFrame.unionByName, channel_dfs))
    valid_rows = validated.where("reason IS NULL").drop("data", "reason")
    rejected_rows = validated.where("reason IS NOT NULL").select(
        "stage_path", "row_no", "data", "reason"
    )
    return _write_curated_and_quarantine(
        Warehouse.at(spark, warehouse_dir),
        "staged_complaints",
        valid_rows,
        rejected_rows,
    )


def _validate_staged_complaints(stage: DataFrame, feed: Feed) -> DataFrame:
    request_column, resolution_column = feed.time_columns
    normalize = curated.MODEL_BY_FEED[feed].field("complaint_category").tidy or expr
    validated = validate_staged(stage, feed).withColumn(
        "category", normalize("complaint_category")
    )
    return validated.selectExpr(
        "stage_path",
        "row_no",
        f"'{feed.channel}' AS channel",
        f"{feed.id_column} AS complaint_id",
        "customer_id",
        "typed_agent_id AS agent_id",
        "category AS complaint_category",
        f"typed_{request_column} AS request_date",
        f"typed_{resolution_column} AS resolution_date",
        "resolution_status",
        "typed_load_timestamp AS load_timestamp",
        "IF(reason IS NULL, NULL, data) AS data",
        "reason",
    )


def _write_curated_and_quarantine(
    warehouse: Warehouse, name: str, good: DataFrame, bad: DataFrame
) -> DataFrame:
    """Overwrite table `name` in the curated and quarantine layers, and return the curated rows."""
    rows_by_layer = {curated.LAYER: good, LAYER: bad}
    stored_tables = run_concurrently(
        warehouse.spark,
        lambda layer: warehouse.replace(layer, name, rows_by_layer[layer]),
        rows_by_layer,
    )
    return stored_tables[curated.LAYER]
