"""The daily run: land five feeds, load them into raw, then rebuild and check both model layers.

A run is identified by its run time. A retry with the same run time resumes from the stored state:
feeds that have already landed and landings that are already loaded are skipped, and the models are
rebuilt. A new run time re-ingests every source. Runs are recorded in the warehouse, so
`resolve_run_time` can determine whether a job started without a run time is a retry.
"""

import functools
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from caredesk.defaults import WEB_FORM_SCHEMA
from caredesk.feeds import AGENTS, ALL_FEEDS, WEB_FORMS, Feed
from caredesk.functions.times import as_utc
from caredesk.models import curated, gold
from caredesk.plans import ingest, load
from caredesk.plans.rebuild import (
    BUILT,
    CURATED_TABLES,
    GOLD_TABLES,
    RunReport,
    TableStatus,
    rebuild,
    skipped,
)
from caredesk.session import run_concurrently
from caredesk.sources import raw
from caredesk.sources.bucket import Bucket
from caredesk.sources.database import Database
from caredesk.storage.files import Location
from caredesk.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_BEGUN, _ENDED = "begun", "ended"


@dataclass(frozen=True)
class Sources:
    """The source systems: a bucket for four feeds, and a database schema for the web forms."""

    bucket: Bucket
    database: Database
    schema: str = WEB_FORM_SCHEMA


def refresh(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    latest_only: bool = False,
    before_step: Callable[[str], None] = log.info,
) -> RunReport:
    """Run the full pipeline and report on all fifteen tables. Check `succeeded` for the outcome.

    Malformed files and failing tables are skipped and listed in the report. Only a missing or
    malformed agent sheet aborts the run, before anything is loaded.

    Args:
        latest_only: Curate only the latest landing of each source object. Required for sources
            that retain old exports; otherwise the second day's run fails the uniqueness checks.
        before_step: Callback invoked before each step with its name, such as `land agents`,
            `load agents` or `rebuild`. Any exception that it raises aborts the run.
    """
    spark = warehouse.spark

    def land_feed(feed: Feed) -> ingest.Landing:
        before_step(f"land {feed.name}")
        existing_landing = ingest.find_existing_landing(warehouse, feed, run_time)
        return existing_landing or ingest_feed(sources, warehouse, feed, run_time)

    def load_raw(feed: Feed) -> TableStatus:
        before_step(f"load {feed.name}")
        return load_feed(warehouse, feed)

    _record_run_event(warehouse, run_time, _BEGUN)
    try:
        landings = run_concurrently(spark, land_feed, ALL_FEEDS)
    except ingest.RosterError as error:
        return build_skipped_report(error)
    raw_statuses = run_concurrently(spark, load_raw, ALL_FEEDS)

    before_step("rebuild")
    feeds = run_concurrently(
        spark, lambda feed: raw.read_raw(warehouse, feed, latest_only), ALL_FEEDS
    )
    rebuild_report = rebuild(warehouse, feeds, as_of=as_utc(run_time).date())
    rejected = functools.reduce(
        DataFrame.union, map(ingest.Landing.rejected, landings.values())
    )
    _record_run_event(warehouse, run_time, _ENDED)
    return RunReport([*raw_statuses.values(), *rebuild_report.tables], rejected)


def resolve_run_time(warehouse: Warehouse, now: datetime) -> datetime:
    """Return the last run's time if it is incomplete or on the same UTC date, otherwise `now`."""
    markers = Location(warehouse.spark, warehouse.path("control", "runs")).child_names()
    if not markers:
        return now
    last_label = markers[-1].partition(".")[0]
    last_run_time = datetime.strptime(last_label, ingest.RUN_LABEL_FORMAT)
    return (
        now
        if f"{last_label}.{_ENDED}" in markers
        and last_run_time.date() < as_utc(now).date()
        else last_run_time
    )


def ingest_feed(
    sources: Sources, warehouse: Warehouse, feed: Feed, run_time: datetime
) -> ingest.Landing:
    """Ingest a feed in full, dispatching on its source type."""
    if feed is AGENTS:
        return ingest.ingest_roster(warehouse, sources.bucket, run_time)
    if feed is WEB_FORMS:
        return ingest.ingest_tables(
            warehouse, sources.database, run_time, sources.schema
        )
    return ingest.ingest_files(warehouse, sources.bucket, feed, run_time)


def load_feed(warehouse: Warehouse, feed: Feed) -> TableStatus:
    """Load a feed's new landings and return the status of its raw table."""
    load.load_landings(warehouse, feed)
    row_count = raw.raw_table(warehouse, feed).read().count()
    return TableStatus(raw.LAYER, feed.raw_table, BUILT, row_count)


def build_skipped_report(error: ingest.RosterError) -> RunReport:
    log.error("Nothing was loaded, because the agent sheet cannot be used: %s", error)
    return RunReport(
        skipped(raw.LAYER, (feed.raw_table for feed in ALL_FEEDS))
        + skipped(curated.LAYER, CURATED_TABLES)
        + skipped(gold.LAYER, GOLD_TABLES)
    )


def _record_run_event(warehouse: Warehouse, run_time: datetime, event: str) -> None:
    name = f"runs/{ingest.format_run_label(run_time)}.{event}"
    marker = Location(warehouse.spark, warehouse.path("control", name))
    if not marker.exists():
        marker.touch()
