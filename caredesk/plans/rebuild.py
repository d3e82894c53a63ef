"""Rebuild the curated and gold layers, with a quality gate that keeps invalid data out of gold."""

import functools
import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import astuple, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caredesk.defaults import AS_OF
from caredesk.feeds import AGENTS, CUSTOMERS
from caredesk.models import curated, gold
from caredesk.quality.checks import CheckReport, check_curated, check_gold
from caredesk.session import run_concurrently, create_local_df
from caredesk.sources.tables import FeedRows, read_feeds
from caredesk.storage.table import Draft
from caredesk.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"
BOTH_LAYERS = (curated.LAYER, gold.LAYER)
CURATED_TABLES = tuple(model.table for model in curated.MODELS)
GOLD_TABLES = (
    "dim_agents",
    "dim_customers",
    gold.FACT_TABLE,
    "agg_daily_complaints",
    "agg_agent_performance",
)


@dataclass(frozen=True)
class TableStatus:
    """The build status of one table. `failed_checks` is None if its layer was not checked."""

    layer: str
    table_name: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


@dataclass(frozen=True)
class RunReport:
    """The status of each table in a run, and the source objects that the run rejected."""

    tables: list[TableStatus]
    rejected_objects: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        return all(
            table.status == BUILT and not table.failed_checks for table in self.tables
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = """
            layer string, table_name string, status string,
            row_count bigint, failed_checks bigint"""
        return create_local_df(spark, map(astuple, self.tables), schema)


def skipped(layer: str, tables: Iterable[str]) -> list[TableStatus]:
    return [TableStatus(layer, table, SKIPPED) for table in tables]


def rebuild(
    warehouse: Warehouse,
    feeds: FeedRows | None,
    as_of: date,
    layers: Collection[str] = BOTH_LAYERS,
) -> RunReport:
    """Build and validate the selected layers. Check the report's `succeeded` for the outcome.

    Gold is built only from curated tables that have just passed their checks; otherwise its
    existing tables are left unchanged. A gold-only run reads the stored curated tables, so `feeds`
    may be None. Check results are stored in the `quality` layer.
    """
    if not layers or not set(layers) <= set(BOTH_LAYERS):
        raise ValueError(
            f"Choose one or both of the layers {BOTH_LAYERS}, not {layers!r}"
        )

    statuses = _build_curated(warehouse, feeds) if curated.LAYER in layers else []
    build_gold = functools.partial(_build_gold, warehouse, as_of=as_of)
    return RunReport(
        run_quality_gate(
            warehouse, statuses, build_gold if gold.LAYER in layers else None
        )
    )


def run_quality_gate(
    warehouse: Warehouse,
    statuses: list[TableStatus],
    build_gold: Callable[[FeedRows], list[TableStatus]] | None,
) -> list[TableStatus]:
    """Check the curated tables if all were built, and call `build_gold` on them if they pass."""
    passed = all(table.status == BUILT for table in statuses)
    if passed:
        tables = {
            m.feed: warehouse.table(curated.LAYER, m.table).read()
            for m in curated.MODELS
        }
        check_report = check_curated(tables)
        statuses = _record_checks(warehouse, curated.LAYER, check_report, statuses)
        passed = check_report.passed
    if build_gold is None:
        return statuses
    if passed:
        return statuses + build_gold(tables)
    log.error("Gold was left as it is, because the curated layer is not sound")
    return statuses + skipped(gold.LAYER, GOLD_TABLES)


def write_gold_drafts(warehouse: Warehouse, **models: DataFrame) -> dict[str, Draft]:
    """Write gold tables concurrently, without publishing them."""
    return run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(gold.LAYER, name).draft(models[name]),
        models,
    )


def finalize_gold(
    warehouse: Warehouse,
    stored_tables: dict[str, DataFrame],
    row_counts: dict[str, int],
) -> list[TableStatus]:
    """Rebuild both aggregate tables from the stored fact table, then run the gold checks."""
    report_drafts = write_gold_drafts(
        warehouse,
        agg_daily_complaints=gold.build_daily_report(stored_tables[gold.FACT_TABLE]),
        agg_agent_performance=gold.build_agent_report(stored_tables[gold.FACT_TABLE]),
    )
    for name, draft in report_drafts.items():
        warehouse.publish(gold.LAYER, name, draft)
    row_counts = row_counts | {
        name: draft.row_count for name, draft in report_drafts.items()
    }
    statuses = [
        TableStatus(gold.LAYER, name, BUILT, row_counts[name]) for name in GOLD_TABLES
    ]
    return _record_checks(warehouse, gold.LAYER, check_gold(stored_tables), statuses)


def rebuild_models_gated(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild both layers from the loaded feeds and return the status of all ten tables."""
    report = rebuild(
        Warehouse.at(spark, warehouse_dir), read_feeds(spark, data_dir), as_of
    )
    return report.to_frame(spark)


def _build_curated(warehouse: Warehouse, feeds: FeedRows) -> list[TableStatus]:
    def build_table(model: curated.CuratedModel) -> TableStatus:
        result = curated.build_curated(warehouse, model.feed, feeds[model.feed])
        if result.published:
            return TableStatus(curated.LAYER, model.table, BUILT, result.row_count)
        return TableStatus(curated.LAYER, model.table, FAILED)

    return list(run_concurrently(warehouse.spark, build_table, curated.MODELS).values())


def _build_gold(
    warehouse: Warehouse, tables: FeedRows, as_of: date
) -> list[TableStatus]:
    drafts = write_gold_drafts(
        warehouse,
        dim_agents=gold.build_agent_dimension(tables[AGENTS]),
        dim_customers=gold.build_customer_dimension(tables[CUSTOMERS], as_of),
    )
    stored_tables = {
        name: warehouse.publish(gold.LAYER, name, draft)
        for name, draft in drafts.items()
    }
    drafts[gold.FACT_TABLE] = warehouse.table(gold.LAYER, gold.FACT_TABLE).draft(
        gold.build_complaint_fact(tables, stored_tables["dim_customers"]),
        partition=gold.fact_partition(),
    )
    stored_tables[gold.FACT_TABLE] = warehouse.publish(
        gold.LAYER, gold.FACT_TABLE, drafts[gold.FACT_TABLE]
    )
    return finalize_gold(
        warehouse,
        stored_tables,
        {name: draft.row_count for name, draft in drafts.items()},
    )


def _record_checks(
    warehouse: Warehouse,
    layer: str,
    check_report: CheckReport,
    statuses: list[TableStatus],
) -> list[TableStatus]:
    warehouse.replace(
        "quality", f"{layer}_checks", check_report.to_frame(warehouse.spark).coalesce(1)
    )
    return [
        replace(s, failed_checks=check_report.failed_checks(s.table_name))
        for s in statuses
    ]
