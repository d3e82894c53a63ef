"""Ingestion: read each source, add lineage and audit columns, and land the records as Parquet.

A landing is the table `landing/<feed>/<run date>`. It combines the entries of all the feed's
objects, identified by their full key in `source_object`, so a million small exports do not
become a million small Parquet files. Rejected and empty objects are recorded as status rows, and a
malformed or unreadable file never blocks the others. `publish` exports a landing for other tools.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caredesk.defaults import RUN_TIME, WEB_FORM_SCHEMA
from caredesk.feeds import AGENTS, AUDIT_COLUMNS, CALLS, SOCIAL, WEB_FORMS, Feed
from caredesk.functions.text import base_name
from caredesk.functions.times import as_utc, time_literal
from caredesk.sources.bucket import Bucket
from caredesk.sources.database import Database, ExportedDatabase
from caredesk.sources.entries import EMPTY, LANDED, REJECTED, summarize_object_outcomes
from caredesk.sources.files import read_files
from caredesk.storage.files import Location
from caredesk.storage.scratch import materialize_with_metrics
from caredesk.storage.table import Draft, Mode, Table
from caredesk.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYER = "landing"
ROSTER_KEY = "agents/agents.csv"
RUN_LABEL_FORMAT = "%Y%m%dT%H%M%S%f"

# Calls and posts use the file's base name for lineage; other feeds use the full object key.
_TRACED_BY_BASE_NAME = (CALLS, SOCIAL)
_PROCESSED_OBJECTS_SCHEMA = """
    source_object string, outcome string, reason string, rows_landed bigint,
    attempted_at timestamp_ntz"""


class RosterError(RuntimeError):
    """The agent roster is missing or malformed."""


class IngestStats(NamedTuple):
    """Object counts by outcome, and total rows landed, for one run."""

    objects_landed: int = 0
    objects_empty: int = 0
    objects_rejected: int = 0
    rows_landed: int = 0


@dataclass(frozen=True)
class Landing:
    """The entries that one run ingested for one feed."""

    feed: Feed
    entries: DataFrame

    def rows(self) -> DataFrame:
        """Return the landed records with the feed's column names, plus lineage and audit columns."""
        column_exprs = (
            f"record['{key}'] AS {name}" for name, key in self.feed.source_keys.items()
        )
        return self.entries.where("record IS NOT NULL").selectExpr(
            *column_exprs, *self.feed.stamps
        )

    def outcomes(self) -> DataFrame:
        """Return each object's outcome (landed, empty or rejected) and row count."""
        return summarize_object_outcomes(self.entries)

    def tally(self) -> IngestStats:
        return IngestStats(
            *self.outcomes().agg(*_ingest_stats_aggregates().values()).first()
        )

    def rejected(self) -> DataFrame:
        """Return `(feed, source_object, reason)` for each object rejected as malformed."""
        return self.entries.where(f"outcome = '{REJECTED}'").selectExpr(
            f"'{self.feed.name}' AS feed", "source_object", "reason"
        )


def format_run_label(run_time: datetime) -> str:
    return as_utc(run_time).strftime(RUN_LABEL_FORMAT)


def landing_table(warehouse: Warehouse, feed: Feed, run_time: datetime) -> Table:
    return warehouse.table(LAYER, f"{feed.name}/{as_utc(run_time).date()}")


def landing_tables(warehouse: Warehouse, feed: Feed) -> dict[str, Table]:
    """Return a feed's landing tables by date, oldest first."""
    days = Location(warehouse.spark, warehouse.path(LAYER, feed.name)).child_names()
    return {day: warehouse.table(LAYER, f"{feed.name}/{day}") for day in days}


def find_existing_landing(
    warehouse: Warehouse, feed: Feed, run_time: datetime
) -> Landing | None:
    """Return the landing from a previous attempt with exactly this run time, if any."""
    table = landing_table(warehouse, feed, run_time)
    return (
        Landing(feed, table.read())
        if table.has_label(format_run_label(run_time))
        else None
    )


def ingest_files(
    warehouse: Warehouse, bucket: Bucket, feed: Feed, run_time: datetime
) -> Landing:
    """Ingest all of a feed's files, overwriting any existing landing for the same date."""
    return _write_landing(
        warehouse, feed, read_files(bucket.under(feed.prefix), feed), run_time
    )


def ingest_roster(warehouse: Warehouse, bucket: Bucket, run_time: datetime) -> Landing:
    """Ingest the agent roster export. Raises `RosterError` if it is missing or malformed.

    An empty roster lands nothing, but still overwrites an existing landing for the same date.
    """
    export = bucket.under(AGENTS.prefix).where(col("object_key") == ROSTER_KEY)
    table = landing_table(warehouse, AGENTS, run_time)
    draft = _write_landing_draft(table, AGENTS, read_files(export, AGENTS), run_time)
    if draft.row_count == 0:
        raise RosterError(f"{ROSTER_KEY} is missing")
    if draft.measures["rejected"]:
        raise RosterError(draft.measures["example"])
    if draft.measures["records"] or table.exists():
        table.publish(draft, label=format_run_label(run_time))
    return Landing(AGENTS, table.read_writes([draft]))


def ingest_tables(
    warehouse: Warehouse,
    database: Database,
    run_time: datetime,
    schema: str = WEB_FORM_SCHEMA,
) -> Landing:
    """Ingest all web-form tables in a schema, overwriting any landing for the same date."""
    return _write_landing(
        warehouse, WEB_FORMS, database.read_web_forms(schema), run_time
    )


def ingest_new_files(
    warehouse: Warehouse, bucket: Bucket, feed: Feed, run_time: datetime
) -> IngestStats:
    """Ingest only new files. Previously processed files are not opened, whatever their outcome.

    Previously landed data is preserved, including data from the same date.
    """
    objects = bucket.under(feed.prefix)
    select_unprocessed = _make_unprocessed_selector(
        warehouse, feed, objects.listing.select("object_key"), "object_key"
    )
    return _append_to_landing(
        warehouse,
        feed,
        select_unprocessed,
        lambda keys: read_files(objects.among(keys), feed),
        run_time,
    )


def ingest_new_tables(
    warehouse: Warehouse,
    database: Database,
    run_time: datetime,
    schema: str = WEB_FORM_SCHEMA,
) -> IngestStats:
    """Ingest only the web-form tables that no previous run has processed."""
    select_unprocessed = _make_unprocessed_selector(
        warehouse, WEB_FORMS, database.web_form_tables(schema), "table_name"
    )
    return _append_to_landing(
        warehouse, WEB_FORMS, select_unprocessed, database.read_tables, run_time
    )


def ingest_new_roster(warehouse: Warehouse, bucket: Bucket, run_time: datetime) -> None:
    """Ingest the agent roster unless a previous run already has."""
    if not any(table.exists() for table in landing_tables(warehouse, AGENTS).values()):
        ingest_roster(warehouse, bucket, run_time)


def retry_rejected(
    warehouse: Warehouse, bucket: Bucket, feed: Feed, run_time: datetime
) -> IngestStats:
    """Retry only the files currently marked as rejected in the control table."""
    objects = bucket.under(feed.prefix)

    def select_rejected() -> DataFrame:
        return rejected_objects(warehouse, feed).selectExpr(
            "source_object AS object_key"
        )

    return _append_to_landing(
        warehouse,
        feed,
        select_rejected,
        lambda keys: read_files(objects.among(keys), feed),
        run_time,
    )


def get_object_history(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return each processed object's first and final outcome, attempt count and total rows landed."""
    _record_processed_objects(warehouse, feed)
    # For attempts with the same run time, a rejection must have preceded any other outcome.
    attempt_order = f"struct(attempted_at, outcome <> '{REJECTED}')"
    aggregates = (
        f"'{feed.name}' AS feed",
        f"min_by(outcome, {attempt_order}) AS first_outcome",
        f"max_by(outcome, {attempt_order}) AS final_outcome",
        "INT(count(1)) AS attempts",
        "sum(rows_landed) AS rows_landed",
        f"max_by(reason, {attempt_order}) AS reason",
    )
    attempts = processed_objects_table(warehouse, feed).read()
    return attempts.groupBy("source_object").agg(*map(F.expr, aggregates))


def rejected_objects(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return `(feed, source_object, reason)` for objects that are still rejected and never landed."""
    still_rejected = f"final_outcome = '{REJECTED}' AND rows_landed = 0"
    return (
        get_object_history(warehouse, feed)
        .where(still_rejected)
        .select("feed", "source_object", "reason")
    )


def processed_objects_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the control table for incremental runs, with one row per object and attempt."""
    return warehouse.table("control", f"handled_{feed.name}", _PROCESSED_OBJECTS_SCHEMA)


def ingest_web_form_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    schema: str = WEB_FORM_SCHEMA,
) -> DataFrame:
    """Ingest the web-form tables from a database dump and return the landed rows."""
    database = ExportedDatabase.in_folder(spark, data_dir)
    return ingest_tables(
        Warehouse.at(spark, warehouse_dir), database, run_time, schema
    ).rows()


def _record_processed_objects(warehouse: Warehouse, feed: Feed) -> IngestStats:
    """Sync the control table from published landings, so it stays correct after an interrupted run."""
    landings = landing_tables(warehouse, feed).values()
    attempted_at = col("ingestion_timestamp").alias("attempted_at")
    metrics = processed_objects_table(warehouse, feed).catch_up(
        landings,
        lambda entries: summarize_object_outcomes(entries, attempted_at),
        **_ingest_stats_aggregates(),
    )
    return IngestStats(*(metrics[name] for name in IngestStats._fields))


def _make_unprocessed_selector(
    warehouse: Warehouse, feed: Feed, listing: DataFrame, key: str
) -> Callable[[], DataFrame]:
    """Return a function that selects the listing rows whose key is not in the control table."""

    def select_unprocessed() -> DataFrame:
        _record_processed_objects(warehouse, feed)
        processed_keys = (
            processed_objects_table(warehouse, feed)
            .read()
            .selectExpr(f"source_object AS {key}")
        )
        return listing.join(processed_keys, key, "left_anti")

    return select_unprocessed


def _append_to_landing(
    warehouse: Warehouse,
    feed: Feed,
    select_objects: Callable[[], DataFrame],
    read_entries: Callable[[DataFrame], DataFrame],
    run_time: datetime,
) -> IngestStats:
    """Append the selected objects' entries to the day's landing, guarding against concurrent writes."""
    version = landing_table(warehouse, feed, run_time).version()
    selected_df, metrics = materialize_with_metrics(select_objects())
    if metrics["row_count"] == 0:
        return IngestStats()
    _write_landing(
        warehouse, feed, read_entries(selected_df), run_time, "append", version
    )
    return _record_processed_objects(warehouse, feed)


def _ingest_stats_aggregates() -> dict[str, Column]:
    """Return the aggregates that compute `IngestStats` from object outcomes."""
    object_counts = {
        f"objects_{o}": f"count_if(outcome = '{o}')" for o in (LANDED, EMPTY, REJECTED)
    }
    aggregates = {**object_counts, "rows_landed": "coalesce(sum(rows_landed), 0)"}
    return {name: F.expr(expr) for name, expr in aggregates.items()}


def _write_landing(
    warehouse: Warehouse,
    feed: Feed,
    entries: DataFrame,
    run_time: datetime,
    mode: Mode = "replace",
    based_on: int | None = None,
) -> Landing:
    table = landing_table(warehouse, feed, run_time)
    draft = _write_landing_draft(table, feed, entries, run_time, based_on)
    table.publish(draft, mode, format_run_label(run_time))
    if rejected_count := draft.measures["rejected"]:
        log.warning(
            "%s: %d rejected, such as %s",
            feed.name,
            rejected_count,
            draft.measures["example"],
        )
    return Landing(feed, table.read_writes([draft]))


def _write_landing_draft(
    table: Table,
    feed: Feed,
    entries: DataFrame,
    run_time: datetime,
    based_on: int | None = None,
) -> Draft:
    metadata_cols = {}
    if feed.lineage:
        lineage_fn = base_name if feed in _TRACED_BY_BASE_NAME else col
        metadata_cols[feed.lineage] = lineage_fn("source_object")
    metadata_cols.update(dict.fromkeys(AUDIT_COLUMNS, time_literal(run_time)))
    return table.draft(
        entries.withColumns(metadata_cols),
        based_on=based_on,
        records=F.expr("count(record)"),
        rejected=F.expr("count(reason)"),
        example=F.expr("min(concat(source_object, ': ', reason))"),
    )
