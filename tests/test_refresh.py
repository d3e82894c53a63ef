"""End-to-end tests for the daily refresh, from source files to the daily and agent reports."""

from datetime import timedelta

import pytest

from caredesk.cli import main
from caredesk.defaults import RUN_TIME
from caredesk.feeds import WEB_FORMS
from caredesk.plans.ingest import ingest_tables
from caredesk.plans.load import load_landings
from caredesk.plans.refresh import resolve_run_time, refresh
from caredesk.sources.database import ExportedDatabase
from caredesk.sources.raw import read_raw
from caredesk.storage.warehouse import Warehouse
from tests.small_desk import (
    EXPECTED_AGENT_REPORT,
    EXPECTED_DAILY_REPORT,
    write_sample_sources,
)
from tests.support import assert_rows_equal, write_tables

EXPECTED_RAW_ROW_COUNTS = [2, 3, 2, 2, 3]


def column(report, layer: str, field_name: str) -> list:
    return [
        getattr(table, field_name) for table in report.tables if table.layer == layer
    ]


def test_refresh_produces_expected_reports(spark, tmp_path, warehouse):
    report = refresh(write_sample_sources(spark, tmp_path), warehouse, RUN_TIME)
    assert report.succeeded
    assert column(report, "raw", "row_count") == EXPECTED_RAW_ROW_COUNTS
    assert_rows_equal(
        report.rejected_objects.select("source_object"), [("call logs/broken.csv",)]
    )
    assert_rows_equal(spark.table("gold.agg_daily_complaints"), EXPECTED_DAILY_REPORT)
    assert_rows_equal(spark.table("gold.agg_agent_performance"), EXPECTED_AGENT_REPORT)
    assert_rows_equal(
        spark.table("gold.dim_customers").select(
            "customer_name", "email", "customer_segment"
        ),
        [("Cy Lund", "cy@x.test", "Adult_Regular"), ("Di", "di@x.test", "Senior_New")],
    )
    assert_rows_equal(
        spark.table("curated.customers").select("source_file", "ingestion_timestamp"),
        [("customers/all.csv", 1764547200 * 10**6)] * 2,
    )
    assert spark.table("quality.curated_checks").count() == 29
    assert spark.table("quality.gold_checks").count() == 8


@pytest.mark.parametrize("stop_at", ["land customers", "load social_media", "rebuild"])
def test_interrupted_run_resumes_without_loss_or_duplicates(
    spark, tmp_path, warehouse, stop_at
):
    def interrupt(step: str) -> None:
        if step == stop_at:
            raise InterruptedError(step)

    sources = write_sample_sources(spark, tmp_path)
    with pytest.raises(InterruptedError):
        refresh(sources, warehouse, RUN_TIME, before_step=interrupt)
    report = refresh(sources, Warehouse(spark, warehouse.root), RUN_TIME)
    assert report.succeeded
    assert column(report, "raw", "row_count") == EXPECTED_RAW_ROW_COUNTS
    assert_rows_equal(
        warehouse.table("gold", "agg_daily_complaints").read(), EXPECTED_DAILY_REPORT
    )


def test_later_refresh_of_unchanged_sources_requires_latest_only(
    spark, tmp_path, warehouse
):
    sources = write_sample_sources(spark, tmp_path)
    fact_table = warehouse.table("gold", "fct_all_complaints")
    refresh(sources, warehouse, RUN_TIME)

    duplicate_load_report = refresh(sources, warehouse, RUN_TIME + timedelta(days=1))
    assert not duplicate_load_report.succeeded
    assert set(column(duplicate_load_report, "gold", "status")) == {"skipped"}
    assert len(fact_table.commits()) == 1

    latest_only_report = refresh(
        sources, warehouse, RUN_TIME + timedelta(days=2), latest_only=True
    )
    assert latest_only_report.succeeded
    assert column(latest_only_report, "raw", "row_count") == [
        3 * count for count in EXPECTED_RAW_ROW_COUNTS
    ]
    assert_rows_equal(spark.table("gold.agg_daily_complaints"), EXPECTED_DAILY_REPORT)


def test_empty_snapshot_supersedes_earlier_rows_with_latest_only(
    spark, tmp_path, warehouse
):
    database = write_sample_sources(spark, tmp_path).database
    empty_database = ExportedDatabase(database.catalog(), database.rows.limit(0))
    for days, (source, expected_count) in enumerate(
        [(database, 3), (empty_database, 0), (database, 3)]
    ):
        ingest_tables(warehouse, source, RUN_TIME + timedelta(days))
        load_landings(warehouse, WEB_FORMS)
        assert (
            read_raw(warehouse, WEB_FORMS, latest_only=True).count() == expected_count
        )


def test_retry_without_run_time_resumes_interrupted_run(spark, tmp_path, warehouse):
    def interrupt(step: str) -> None:
        if step == "rebuild":
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        refresh(
            write_sample_sources(spark, tmp_path),
            warehouse,
            RUN_TIME,
            before_step=interrupt,
        )
    path_options = {"warehouse": warehouse.root, "bucket": tmp_path / "bucket"}
    path_options["database-dump"] = tmp_path / "dump"
    assert (
        main(["refresh", *(f"--{name}={path}" for name, path in path_options.items())])
        == 0
    )
    assert read_raw(warehouse, WEB_FORMS).count() == 3
    evening = RUN_TIME + timedelta(hours=20)
    next_day = RUN_TIME + timedelta(days=1)
    assert [resolve_run_time(warehouse, now) for now in (evening, next_day)] == [
        RUN_TIME,
        next_day,
    ]
    with pytest.raises(FileNotFoundError, match="Streams read a data folder"):
        main(["query", "stream_daily_complaints", f"--data={warehouse.root}"])


def test_missing_roster_skips_all_tables(spark, tmp_path, warehouse):
    report = refresh(
        write_sample_sources(spark, tmp_path, {"agents/agents.csv": None}),
        warehouse,
        RUN_TIME,
    )
    assert not report.succeeded
    assert [(table.status, table.row_count) for table in report.tables] == [
        ("skipped", None)
    ] * 15
    assert not warehouse.table("raw", "customers_raw").exists()


@pytest.mark.usefixtures("own_catalog")
def test_cli_runs_pipeline_and_queries_warehouse(spark, tmp_path, capsys):
    write_sample_sources(spark, tmp_path)
    root = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    warehouse_arg = f"--warehouse={root}"
    bucket_arg = f"--bucket={tmp_path / 'bucket'}"
    dump_arg = f"--database-dump={tmp_path / 'dump'}"

    assert (
        main(["refresh", warehouse_arg, bucket_arg, dump_arg, "--run-time=2025-12-01"])
        == 0
    )
    assert (
        main(
            [
                "query",
                "agg_daily_complaints",
                f"--data={root}",
                f"--output={output_dir}",
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(output_dir), EXPECTED_DAILY_REPORT)
    assert main(["preview", "raw.agents_raw", warehouse_arg, "--limit=1"]) == 0
    assert "3 rows in all" in capsys.readouterr().out

    assert main(["ingest", warehouse_arg, bucket_arg, "--run-time=2025-12-02"]) == 0
    assert main(["load", warehouse_arg]) == 0
    assert main(["rebuild", warehouse_arg]) == 1
    assert main(["rebuild", warehouse_arg, "--quarantine"]) == 0
    assert_rows_equal(spark.table("gold.agg_daily_complaints"), EXPECTED_DAILY_REPORT)


def test_cli_passes_options_to_query(spark, tmp_path, capsys):
    data_arg = f"--data={write_tables(tmp_path, customers_raw=[{'date_of_birth': '2020-01-01'}])}"
    assert (
        main(["query", "dim_customers", data_arg, "--option", "as_of=2050-01-01"]) == 0
    )
    assert "Adult_Loyal" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="as_of"):
        main(["query", "dim_customers", data_arg, "--option", "colour=red"])
