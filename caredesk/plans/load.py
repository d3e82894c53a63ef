"""Load the raw tables: append each landed or staged file exactly once, feed by feed."""

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caredesk.feeds import ALL_FEEDS, WEB_FORMS, Feed
from caredesk.functions.documents import parse_variant_object
from caredesk.operators.lookup import lookup_join
from caredesk.plans.ingest import landing_tables
from caredesk.session import run_concurrently, create_local_df
from caredesk.sources.entries import LANDED
from caredesk.sources.parquet_stage import ParquetStage
from caredesk.sources.raw import landing_receipts_table, raw_table
from caredesk.sources.stage import is_feed_path
from caredesk.sources.tables import read_table
from caredesk.storage.table import Commit, Table
from caredesk.storage.warehouse import Warehouse

FILES_PER_WRITE = 10_000


@dataclass(frozen=True)
class LoadResult:
    """The number of files and rows that one load added to a raw table."""

    files: int = 0
    rows: int = 0


def load_landings(warehouse: Warehouse, feed: Feed) -> int:
    """Append a feed's new landings to its raw table and return the number of rows added.

    Each landing is appended in one commit labelled with its folder, making the load idempotent.
    """
    raw = raw_table(warehouse, feed)
    receipts = landing_receipts_table(warehouse, feed)
    history = raw.commits()
    loaded_labels = {commit.label for commit in history}
    version = len(history)
    receipt_labels = {commit.label for commit in receipts.commits()}
    rows_added = 0
    for day, landing in landing_tables(warehouse, feed).items():
        for commit in landing.live_commits():
            if commit.folder not in loaded_labels:
                raw_df = _landing_to_raw(
                    landing.read_writes([commit]), feed, day, commit
                )
                rows_added += raw.append(
                    raw_df, commit.folder, based_on=version
                ).row_count
                version += 1
            if feed is WEB_FORMS and commit.folder not in receipt_labels:
                receipts_df = _build_landing_receipts(
                    landing.read_writes([commit]), day, commit
                )
                receipts.append(receipts_df, commit.folder)
    return rows_added


def load_stage(warehouse: Warehouse, stage: DataFrame) -> dict[Feed, LoadResult]:
    """Append staged documents from files not yet loaded. Each feed commits independently."""

    def load_feed(feed: Feed) -> LoadResult:
        raw = raw_table(warehouse, feed)
        version = raw.version()
        new_documents = _exclude_loaded_files(
            warehouse, feed, stage.where(is_feed_path([feed])), "row_no"
        )
        if new_documents.isEmpty():
            return LoadResult()
        rows_added = raw.append(
            staged_to_raw(new_documents, feed), based_on=version
        ).row_count
        return LoadResult(_record_loaded_files(warehouse, feed), rows_added)

    return run_concurrently(warehouse.spark, load_feed, ALL_FEEDS)


def load_parquet_stage(
    warehouse: Warehouse, stage: ParquetStage
) -> dict[Feed, LoadResult]:
    """Append new Parquet files from a stage. Previously loaded files are not opened."""

    def load_feed(feed: Feed) -> LoadResult:
        raw = raw_table(warehouse, feed)
        version = raw.version()
        new_files = _exclude_loaded_files(
            warehouse, feed, stage.files(feed), "stage_path"
        )
        paths = (file.stage_path for file in new_files.toLocalIterator())
        rows_added = 0
        while batch := list(islice(paths, FILES_PER_WRITE)):
            documents = stage.read(batch)
            raw_df = _with_source_metadata(documents).withColumn(
                "unparsed", expr("STRING(NULL)")
            )
            rows_added += raw.append(raw_df, based_on=version).row_count
            version += 1
        return LoadResult(_record_loaded_files(warehouse, feed), rows_added)

    return run_concurrently(warehouse.spark, load_feed, ALL_FEEDS)


def staged_to_raw(stage: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's staged documents to the raw table schema."""
    parsed_df = stage.where(is_feed_path([feed])).withColumn(
        "document", parse_variant_object("data")
    )
    return _with_source_metadata(
        parsed_df.selectExpr(
            "stage_path",
            "row_no",
            "coalesce(document, parse_json('{}')) AS data",
            "IF(document IS NULL, data, NULL) AS unparsed",
        )
    )


def load_raw_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the stage into the five raw tables twice, reporting counts to verify idempotency."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    stage = read_table(spark, data_dir, "stage_rows")
    initial = load_stage(warehouse, stage)
    rerun = load_stage(warehouse, stage)
    row_counts = run_concurrently(
        spark, lambda feed: raw_table(warehouse, feed).read().count(), ALL_FEEDS
    )
    return create_local_df(
        spark,
        [
            (f.name, initial[f].files, initial[f].rows, rerun[f].rows, row_counts[f])
            for f in ALL_FEEDS
        ],
        """feed string, files_loaded bigint, rows_loaded bigint,
           rows_reloaded bigint, raw_rows bigint""",
    )


def _loaded_files_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table("control", f"loaded_{feed.name}", "stage_path string")


def _record_loaded_files(warehouse: Warehouse, feed: Feed) -> int:
    """Sync the loaded-files control table from the raw table, so the two stay consistent."""
    metrics = _loaded_files_table(warehouse, feed).catch_up(
        [raw_table(warehouse, feed)], lambda rows: rows.select("stage_path").distinct()
    )
    return metrics["row_count"]


def _exclude_loaded_files(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, spread_by: str
) -> DataFrame:
    _record_loaded_files(warehouse, feed)
    loaded_files = _loaded_files_table(warehouse, feed).read()
    return lookup_join(rows, loaded_files, "stage_path", [spread_by], "left_anti")


def _with_source_metadata(documents: DataFrame) -> DataFrame:
    """Add `landing` and `source_object`, parsed from the path `<feed>/<landing>/<object>`."""
    return documents.selectExpr(
        "*",
        "split_part(stage_path, '/', 2) AS landing",
        "substr(stage_path, length(substring_index(stage_path, '/', 2)) + 2) AS source_object",
    )


def _landing_to_raw(
    entries: DataFrame, feed: Feed, day: str, commit: Commit
) -> DataFrame:
    """Convert landed records to raw documents. Metadata overrides source columns of the same name."""
    metadata_keys = ", ".join(f"'{name}'" for name in feed.stamps)
    metadata_pairs = ", ".join(
        f"'{name}', CAST({name} AS STRING)" for name in feed.stamps
    )
    source_fields = f"map_filter(record, (key, value) -> key NOT IN ({metadata_keys}))"
    return entries.where("record IS NOT NULL").selectExpr(
        f"concat('{feed.name}/{day}/{commit.folder}/', _metadata.file_name) AS stage_path",
        "_metadata.row_index + 1 AS row_no",
        _format_landing_name(day, commit),
        "source_object",
        f"to_variant_object(map_concat({source_fields}, map({metadata_pairs}))) AS data",
        "STRING(NULL) AS unparsed",
    )


def _build_landing_receipts(entries: DataFrame, day: str, commit: Commit) -> DataFrame:
    """List the database tables that a landing covers, including empty ones."""
    tables = entries.where(f"outcome = '{LANDED}' AND record IS NULL")
    return tables.selectExpr("source_object", _format_landing_name(day, commit))


def _format_landing_name(day: str, commit: Commit) -> str:
    """Return a SQL expression for the landing name, formatted to sort chronologically."""
    return f"'{day}/{commit.number:08d}' AS landing"
