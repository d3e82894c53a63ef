"""Command-line interface. Commands exit with status 1 if the run fails."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from caredesk.defaults import WEB_FORM_SCHEMA
from caredesk.feeds import ALL_FEEDS, FILE_FEEDS
from caredesk.plans.incremental import refresh_incrementally
from caredesk.plans.ingest import ingest_files, ingest_new_files, retry_rejected
from caredesk.plans.load import load_landings, load_parquet_stage
from caredesk.plans.publish import publish_landings
from caredesk.plans.quarantine import clean_and_rebuild
from caredesk.plans.rebuild import BOTH_LAYERS, RunReport, rebuild
from caredesk.plans.refresh import Sources, resolve_run_time, refresh
from caredesk.queries import QUERIES
from caredesk.session import build_session
from caredesk.sources.bucket import FolderBucket
from caredesk.sources.database import ExportedDatabase, JdbcDatabase
from caredesk.sources.parquet_stage import ParquetStage
from caredesk.sources.raw import read_raw
from caredesk.sources.tables import read_feeds
from caredesk.storage.retention import find_expired_folders
from caredesk.storage.warehouse import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("caredesk").setLevel(logging.INFO)
    return args.command(
        SparkSession.getActiveSession() or build_session(args.master), args
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest and load all sources, then rebuild and validate the models."""
    if args.jdbc_url:
        options = (
            json.loads(args.jdbc_options.read_text()) if args.jdbc_options else None
        )
        database = JdbcDatabase(
            spark, args.jdbc_url, options, split_column=args.split_column
        )
    else:
        database = ExportedDatabase.in_folder(spark, args.database_dump)
    sources = Sources(FolderBucket(spark, args.bucket), database, args.schema)
    warehouse = Warehouse(spark, args.warehouse)
    now = datetime.now(timezone.utc)
    if args.incremental:
        return _finish_run(
            spark, refresh_incrementally(sources, warehouse, args.run_time or now)
        )
    run_time = args.run_time or resolve_run_time(warehouse, now)
    return _finish_run(spark, refresh(sources, warehouse, run_time, args.latest_only))


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest customer, call and social media files from a bucket into the landing area."""
    ingest_fn = args.land or (lambda *ingest_args: ingest_files(*ingest_args).tally())
    warehouse = Warehouse(spark, args.warehouse)
    bucket = FolderBucket(spark, args.bucket)
    run_time = args.run_time or datetime.now(timezone.utc)
    for feed in FILE_FEEDS:
        print(feed.name, ingest_fn(warehouse, bucket, feed, run_time))
    return 0


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export the data landed on a given date as plain Parquet for downstream tools."""
    publish_landings(Warehouse(spark, args.warehouse), args.to, args.date)
    return 0


def _run_list_expired(spark: SparkSession, args: argparse.Namespace) -> int:
    """List obsolete folders that are past the retention period. Nothing is deleted."""
    cutoff = datetime.now(timezone.utc) - timedelta(days=args.keep_days)
    for folder in find_expired_folders(Warehouse(spark, args.warehouse), cutoff):
        print(folder)
    return 0


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append newly landed data, or new files from a Parquet stage, to the raw tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.stage:
        load_results = load_parquet_stage(warehouse, ParquetStage(spark, args.stage))
        rows_added = {feed: result.rows for feed, result in load_results.items()}
    else:
        rows_added = {feed: load_landings(warehouse, feed) for feed in ALL_FEEDS}
    for feed, row_count in rows_added.items():
        print(f"{feed.raw_table}: {row_count} rows added")
    return 0


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild and validate the curated layer, the gold layer, or both."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.data:
        feeds = read_feeds(spark, args.data)
    else:
        feeds = {
            feed: read_raw(warehouse, feed, args.latest_only) for feed in ALL_FEEDS
        }
    if args.quarantine:
        outcomes, report = clean_and_rebuild(warehouse, feeds, args.as_of)
        outcomes.show()
    else:
        report = rebuild(
            warehouse, feeds, args.as_of, [args.layer] if args.layer else BOTH_LAYERS
        )
    return _finish_run(spark, report)


def _run_preview(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show a few rows of a table in any layer, and its row count."""
    warehouse = Warehouse(spark, args.warehouse)
    layer, _, name = args.table.partition(".")
    warehouse.preview(layer, name, args.limit).show(args.limit, truncate=False)
    print(f"{warehouse.table(layer, name).read().count()} rows in all")
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one of the built-in reports, audits, streams or models."""
    query = QUERIES[args.name]
    params = inspect.signature(query).parameters
    options = dict(_parse_option(option, params) for option in args.option)
    if "warehouse_dir" in params:
        options["warehouse_dir"] = args.warehouse
    result = query(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.limit, truncate=False)
    return 0


def _parse_option(
    option: str, params: Mapping[str, inspect.Parameter]
) -> tuple[str, object]:
    """Parse `name=value`, converting the value to the type of the parameter's default."""
    name, _, raw_value = option.partition("=")
    parsers = {
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
        int: int,
        str: str,
    }
    types = {
        n: type(p.default) for n, p in params.items() if type(p.default) in parsers
    }
    if name not in types:
        raise SystemExit(
            f"Unknown option {name}. This query has: {', '.join(types) or 'none'}"
        )
    return name, parsers[types[name]](raw_value)


def _finish_run(spark: SparkSession, report: RunReport) -> int:
    report.to_frame(spark).show(truncate=False)
    if report.rejected_objects is not None:
        report.rejected_objects.show(truncate=False)
    return 0 if report.succeeded else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caredesk", description=__doc__)
    parser.add_argument("--master", help="Spark master; the cluster's by default")
    subparsers = parser.add_subparsers(required=True)
    now = datetime.now(timezone.utc)

    def add_command(
        name: str, command: Command, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--warehouse", required=needs_warehouse, help="root of the warehouse"
        )
        return sub

    refresh_parser = add_command("refresh", _run_refresh)
    ingest_parser = add_command("ingest", _run_ingest)
    for sub in (refresh_parser, ingest_parser):
        sub.add_argument("--bucket", required=True, help="root of the source files")
        sub.add_argument("--run-time", type=datetime.fromisoformat, help="in UTC")
    ingest_mode = ingest_parser.add_mutually_exclusive_group()
    for flag, ingest_fn in (
        ("--only-new", ingest_new_files),
        ("--retry-rejected", retry_rejected),
    ):
        help_text = ingest_fn.__doc__.splitlines()[0]
        ingest_mode.add_argument(
            flag, dest="land", action="store_const", const=ingest_fn, help=help_text
        )
    db_source = refresh_parser.add_mutually_exclusive_group(required=True)
    db_source.add_argument("--jdbc-url", help="the web database")
    db_source.add_argument(
        "--database-dump", help="a folder with web_db_tables and web_db_rows"
    )
    refresh_parser.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password, ..."
    )
    refresh_parser.add_argument(
        "--split-column", help="read each table in ranges of this column"
    )
    refresh_parser.add_argument(
        "--schema", default=WEB_FORM_SCHEMA, help="holds the web-form tables"
    )

    add_command("load", _run_load).add_argument(
        "--stage", help="root of <feed>/<date>/<name>.parquet files"
    )

    rebuild_parser = add_command("rebuild", _run_rebuild)
    rebuild_parser.add_argument(
        "--data", help="a data folder to read instead of the raw tables"
    )
    rebuild_parser.add_argument("--as-of", type=date.fromisoformat, default=now.date())
    rebuild_mode = rebuild_parser.add_mutually_exclusive_group()
    rebuild_mode.add_argument("--layer", choices=BOTH_LAYERS)
    rebuild_mode.add_argument(
        "--quarantine", action="store_true", help="set failing rows aside first"
    )
    refresh_mode = refresh_parser.add_mutually_exclusive_group()
    refresh_mode.add_argument(
        "--incremental", action="store_true", help="only new objects and tables"
    )
    for sub in (refresh_mode, rebuild_parser):
        sub.add_argument(
            "--latest-only", action="store_true", help="one landing per object"
        )

    publish_parser = add_command("publish", _run_publish)
    publish_parser.add_argument(
        "--to", required=True, help="root of raw/<feed>/<date>/<name>.parquet"
    )
    publish_parser.add_argument("--date", type=date.fromisoformat, default=now.date())

    add_command("expired", _run_list_expired).add_argument(
        "--keep-days", type=float, default=7
    )

    preview_parser = add_command("preview", _run_preview)
    preview_parser.add_argument("table", help="such as gold.fct_all_complaints")

    query_parser = add_command("query", _run_query, needs_warehouse=False)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{n}\n    {q.__doc__.splitlines()[0]}" for n, q in QUERIES.items()
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    query_parser.add_argument(
        "--data", required=True, help="a data folder; in batch, a warehouse too"
    )
    query_parser.add_argument(
        "--option", action="append", default=[], help="such as as_of=2026-01-31"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    for sub in (preview_parser, query_parser):
        sub.add_argument("--limit", type=int, default=10, help="rows to show")
    return parser
