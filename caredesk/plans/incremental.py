"""Daily incremental refresh, producing the same tables as a full rebuild.

Only unprocessed objects and tables are landed, loaded and curated, and only changed partitions of
the fact table are written. The quality checks and the two reports still scan a few columns of all
rows, so uniqueness holds across runs. Every step resumes from persisted state, so the next run
recovers from an interrupted or failed one.
"""

import functools
import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from caredesk.feeds import (
    AGENTS,
    ALL_FEEDS,
    COMPLAINT_FEEDS,
    CUSTOMERS,
    WEB_FORMS,
    Feed,
)
from caredesk.functions.times import as_utc
from caredesk.models import curated, gold
from caredesk.operators.lookup import lookup_join
from caredesk.plans import ingest, rebuild
from caredesk.plans.rebuild import BUILT, FAILED, RunReport, TableStatus
from caredesk.plans.refresh import Sources, load_feed, build_skipped_report
from caredesk.session import run_concurrently
from caredesk.sources import raw
from caredesk.sources.tables import FeedRows
from caredesk.storage.scratch import materialize_with_metrics
from caredesk.storage.table import Commit, Draft, Table
from caredesk.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each dimension's join key, and its date-dependent columns that the fact table does not use.
_DIMENSIONS = {
    "dim_agents": ("agent_id", ()),
    "dim_customers": ("customer_id", ("age", "days_since_signup")),
}


def refresh_incrementally(
    sources: Sources, warehouse: Warehouse, run_time: datetime
) -> RunReport:
    """Run the pipeline on new data and report on all fifteen tables, as `refresh` does."""
    spark = warehouse.spark

    def ingest_feed(feed: Feed) -> None:
        if feed is AGENTS:
            ingest.ingest_new_roster(warehouse, sources.bucket, run_time)
        elif feed is WEB_FORMS:
            ingest.ingest_new_tables(
                warehouse, sources.database, run_time, sources.schema
            )
        else:
            ingest.ingest_new_files(warehouse, sources.bucket, feed, run_time)

    try:
        run_concurrently(spark, ingest_feed, ALL_FEEDS)
    except ingest.RosterError as error:
        return build_skipped_report(error)
    raw_statuses = run_concurrently(
        spark, functools.partial(load_feed, warehouse), ALL_FEEDS
    )
    curated_statuses = run_concurrently(
        spark, functools.partial(_append_curated, warehouse), curated.MODELS
    )
    update_gold = functools.partial(
        _update_gold, warehouse, as_of=as_utc(run_time).date()
    )
    model_statuses = rebuild.run_quality_gate(
        warehouse, list(curated_statuses.values()), update_gold
    )
    rejected_dfs = (ingest.rejected_objects(warehouse, feed) for feed in ALL_FEEDS)
    return RunReport(
        [*raw_statuses.values(), *model_statuses],
        functools.reduce(DataFrame.union, rejected_dfs),
    )


def read_fact_with_landing_times(warehouse: Warehouse) -> DataFrame:
    """Read the fact table, if any, with each complaint's first ingestion time as `landed_at`."""
    fact = warehouse.table(gold.LAYER, gold.FACT_TABLE, gold.FACT_SCHEMA)
    if not fact.exists():
        return fact.read().selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS landed_at")
    feed_landing_times = (
        _curated_table(warehouse, feed)
        .read()
        .groupBy(
            lit(feed.channel).alias("channel"),
            col(feed.id_column).alias("complaint_id"),
        )
        .agg(expr("min(ingestion_timestamp) AS landed_at"))
        for feed in COMPLAINT_FEEDS
    )
    landing_times = functools.reduce(DataFrame.union, feed_landing_times)
    return fact.read().join(landing_times, ["channel", "complaint_id"], "left")


def _append_curated(warehouse: Warehouse, model: curated.CuratedModel) -> TableStatus:
    """Curate the raw commits after the checkpoint stored in the curated table's commit label."""
    source = raw.raw_table(warehouse, model.feed)
    target = _curated_table(warehouse, model.feed)
    history = target.commits()
    new_commits = _get_commits_after(source, history[-1].label) if history else None
    if new_commits != []:
        commits, mode = (
            (source.live_commits(), "replace")
            if new_commits is None
            else (new_commits, "append")
        )
        source_df = raw.extract_source_columns(source.read_writes(commits), model.feed)
        label = commits[-1].folder if commits else ""
        result = curated.build_curated(
            warehouse, model.feed, source_df, mode, label, len(history)
        )
        if not result.published:
            return TableStatus(curated.LAYER, model.table, FAILED)
    return TableStatus(curated.LAYER, model.table, BUILT, target.read().count())


def _get_commits_after(table: Table, *folders: str) -> list[Commit] | None:
    """Return the live commits after the first one in `folders`, or None if none matches."""
    commits = table.live_commits()
    return next(
        (
            commits[i + 1 :]
            for i, commit in enumerate(commits)
            if commit.folder in folders
        ),
        None,
    )


def _update_gold(
    warehouse: Warehouse, tables: FeedRows, as_of: date
) -> list[TableStatus]:
    """Update the gold tables, labelling the fact commit with its inputs so the next run can resume."""
    dimension_drafts = rebuild.write_gold_drafts(
        warehouse,
        dim_agents=gold.build_agent_dimension(tables[AGENTS]),
        dim_customers=gold.build_customer_dimension(tables[CUSTOMERS], as_of),
    )
    fact = warehouse.table(gold.LAYER, gold.FACT_TABLE)
    history = fact.commits()
    input_folders = history[-1].label.split("-") if history else []
    stale_partitions = _find_stale_partitions(
        warehouse, tables, dimension_drafts, input_folders
    )
    log.info(
        "Writing %s partitions of the fact",
        "all" if stale_partitions is None else len(stale_partitions),
    )

    customers = warehouse.table(gold.LAYER, "dim_customers")
    fact_df = gold.build_complaint_fact(
        tables,
        customers.read_writes([dimension_drafts["dim_customers"]]),
        stale_partitions,
    )
    fact_draft = fact.draft(
        fact_df, partition=gold.fact_partition(), based_on=len(history)
    )
    latest_commits = [
        _curated_table(warehouse, feed).commits()[-1] for feed in COMPLAINT_FEEDS
    ]
    label = "-".join(
        write.folder for write in (*dimension_drafts.values(), *latest_commits)
    )
    mode = "replace" if stale_partitions is None else "patch"
    published = {
        gold.FACT_TABLE: warehouse.publish(
            gold.LAYER, gold.FACT_TABLE, fact_draft, mode, label
        )
    }
    published |= {
        name: warehouse.publish(gold.LAYER, name, draft)
        for name, draft in dimension_drafts.items()
    }
    row_counts = {name: draft.row_count for name, draft in dimension_drafts.items()}
    row_counts[gold.FACT_TABLE] = published[gold.FACT_TABLE].count()
    return rebuild.finalize_gold(warehouse, published, row_counts)


def _find_stale_partitions(
    warehouse: Warehouse,
    tables: FeedRows,
    dimension_drafts: dict[str, Draft],
    input_folders: list[str],
) -> list[str] | None:
    """Return the fact partitions affected by new complaints or changed customers or agents.

    Returns None if another job has replaced the fact table's inputs, making all partitions stale.
    """
    new_rows_by_feed = {}
    for feed in COMPLAINT_FEEDS:
        table = _curated_table(warehouse, feed)
        if (new_commits := _get_commits_after(table, *input_folders)) is None:
            return None
        new_rows_by_feed[feed] = (
            table.read_writes(new_commits) if new_commits else tables[feed].limit(0)
        )

    affected_df = gold.union_curated_complaints(new_rows_by_feed)
    for name, (key, ignored_cols) in _DIMENSIONS.items():
        table = warehouse.table(gold.LAYER, name)
        if _get_commits_after(table, *input_folders) is None:
            return None
        combined_df = (
            table.read()
            .union(table.read_writes([dimension_drafts[name]]))
            .drop(*ignored_cols)
        )
        changed_keys, metrics = materialize_with_metrics(
            combined_df.groupBy(combined_df.columns)
            .count()
            .where("count = 1")
            .select(key)
        )
        if metrics["row_count"]:
            matched_df = lookup_join(
                gold.union_curated_complaints(tables),
                changed_keys,
                key,
                ["complaint_id"],
                "left_semi",
            )
            affected_df = affected_df.unionByName(matched_df)
    return [
        row[0] for row in affected_df.select(gold.fact_partition()).distinct().collect()
    ]


def _curated_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(curated.LAYER, curated.MODEL_BY_FEED[feed].table)
