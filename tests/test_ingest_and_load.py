"""Tests for source ingestion and raw table loading."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caredesk.defaults import RUN_TIME
from caredesk.feeds import AGENTS, CALLS, CUSTOMERS
from caredesk.models.curated import curate
from caredesk.plans import ingest
from caredesk.plans.load import (
    LoadResult,
    load_landings,
    load_parquet_stage,
    load_stage,
)
from caredesk.quality.sources import preview_ingest_outcomes, build_manifest
from caredesk.session import create_local_df
from caredesk.sources.parquet_stage import ParquetStage
from caredesk.sources.raw import raw_table, read_raw
from caredesk.sources.tables import SCHEMAS
from caredesk.storage.warehouse import Warehouse
from tests.small_desk import CALL_HEADER, write_sample_sources
from tests.support import assert_rows_equal, write_objects


def test_ingest_files_adds_lineage_and_reports_malformed_file(
    spark, tmp_path, warehouse
):
    landing = ingest.ingest_files(
        warehouse, write_sample_sources(spark, tmp_path).bucket, CALLS, RUN_TIME
    )
    lineage = ("day+1.csv", RUN_TIME, RUN_TIME)
    assert_rows_equal(
        landing.rows().select("call_id", "record_id", "agent_id", *CALLS.stamps),
        [("K1", "0", "1.0", *lineage), ("K2", "1", "1", *lineage)],
    )
    assert landing.tally() == (2, 1, 1, 2)
    assert_rows_equal(
        landing.rejected(),
        [(CALLS.name, "call logs/broken.csv", "a quote never closes")],
    )


def test_rerun_overwrites_only_landing_for_its_run_date(spark, tmp_path, warehouse):
    bucket = write_sample_sources(spark, tmp_path).bucket
    yesterday = RUN_TIME - timedelta(days=1)
    for run_time in (yesterday, RUN_TIME):
        ingest.ingest_files(warehouse, bucket, CUSTOMERS, run_time)
    write_objects(
        tmp_path / "bucket", {"customers/all.csv": "customer_id,branch\nC7,north\n"}
    )
    ingest.ingest_files(warehouse, bucket, CUSTOMERS, RUN_TIME)
    today_df = ingest.landing_table(warehouse, CUSTOMERS, RUN_TIME).read()
    assert_rows_equal(
        today_df.select("record", "source_file"),
        [({"customer_id": "C7", "branch": "north"}, "customers/all.csv")],
    )
    assert ingest.landing_table(warehouse, CUSTOMERS, yesterday).read().count() == 2


@pytest.mark.parametrize("sheet", ["", "iD,NamE\n"])
def test_empty_roster_succeeds_and_writes_nothing(spark, tmp_path, warehouse, sheet):
    bucket = write_sample_sources(spark, tmp_path, {ingest.ROSTER_KEY: sheet}).bucket
    assert ingest.ingest_roster(warehouse, bucket, RUN_TIME).rows().isEmpty()
    assert not ingest.landing_table(warehouse, AGENTS, RUN_TIME).exists()


@pytest.mark.parametrize("sheet", [None, "iD\n1,2\n"])
def test_missing_or_malformed_roster_raises_and_writes_nothing(
    spark, tmp_path, warehouse, sheet
):
    overrides = {ingest.ROSTER_KEY: sheet, "agents/old.csv": "iD\n1\n"}
    with pytest.raises(ingest.RosterError):
        ingest.ingest_roster(
            warehouse, write_sample_sources(spark, tmp_path, overrides).bucket, RUN_TIME
        )
    assert not ingest.landing_table(warehouse, AGENTS, RUN_TIME).exists()


def test_empty_table_is_recorded_as_landed(spark, tmp_path, warehouse):
    landing = ingest.ingest_tables(
        warehouse, write_sample_sources(spark, tmp_path).database, RUN_TIME
    )
    assert_rows_equal(
        landing.outcomes(),
        [
            ("web_form_request_1", "landed", None, 3),
            ("web_form_request_empty", "landed", None, 0),
        ],
    )


def test_incremental_ingest_processes_each_file_once(spark, tmp_path, warehouse):
    bucket = write_sample_sources(spark, tmp_path).bucket

    def run_ingest(run_time: datetime) -> ingest.IngestStats:
        return ingest.ingest_new_files(
            Warehouse(spark, warehouse.root), bucket, CALLS, run_time
        )

    assert run_ingest(RUN_TIME) == (2, 1, 1, 2)
    repaired_and_new_files = dict.fromkeys(
        ["broken.csv", "c/day+1.csv"], CALL_HEADER + "5,K5\n"
    )
    write_objects(
        tmp_path / "bucket" / "call logs", {**repaired_and_new_files, "zero.csv": ""}
    )
    assert run_ingest(RUN_TIME + timedelta(hours=1)) == (1, 1, 0, 1)
    assert run_ingest(RUN_TIME + timedelta(days=1)) == (0, 0, 0, 0)
    assert [load_landings(warehouse, CALLS) for _ in range(2)] == [3, 0]


def test_sources_can_be_inspected_without_ingesting(spark, tmp_path):
    bucket = write_sample_sources(spark, tmp_path).bucket
    collisions_df = (
        build_manifest(bucket, RUN_TIME.date())
        .where("name_clash")
        .select("landing_path")
    )
    assert_rows_equal(
        collisions_df, [("raw/call_center_logs/2025-12-01/day+1.parquet",)] * 2
    )
    outcomes_df = preview_ingest_outcomes(bucket).groupBy("outcome").sum("rows_landed")
    assert_rows_equal(outcomes_df, [("landed", 6), ("empty", 0), ("rejected", 0)])


def test_load_stage_preserves_documents_and_skips_loaded_files(spark, warehouse):
    document = {"iD": 1, "id": "other", "nested": {"tags": [1.5, None]}}
    first_batch = [
        ("agents/d1/a.parquet", 1, json.dumps(document)),
        ("agents/d1/a.parquet", 2, "[1"),
    ]
    second_batch = [
        *first_batch,
        ("agents/d2/a.parquet", 1, '{"iD": 2}'),
        ("agents/a.parquet", 1, "{}"),
    ]
    for rows, expected in (
        (first_batch, LoadResult(1, 2)),
        (second_batch, LoadResult(1, 1)),
    ):
        stage_df = create_local_df(spark, rows, SCHEMAS["stage_rows"])
        assert (
            load_stage(Warehouse(spark, warehouse.root), stage_df)[AGENTS] == expected
        )
    stored_rows = (
        raw_table(warehouse, AGENTS).read().orderBy("stage_path", "row_no").collect()
    )
    assert [(json.loads(row.data.toJson()), row.unparsed) for row in stored_rows] == [
        (document, None),
        ({}, "[1"),
        ({"iD": 2}, None),
    ]
    assert_rows_equal(
        read_raw(warehouse, AGENTS, latest_only=True).select("id"), [("2",)]
    )


def test_parquet_files_with_different_schemas_load_once(
    spark, tmp_path, warehouse, configure
):
    # Loading must not require a whole file to fit in a single binary value.
    configure("spark.sql.sources.binaryFile.maxLength", 10)
    naive_ts = datetime(2025, 9, 7, 0, 30)
    utc_ts = naive_ts.replace(tzinfo=timezone.utc)
    files = {
        "agents/d1/whole.parquet": {"iD": [1], "load_timestamp": [utc_ts]},
        "agents/d1/a+b gaps.parquet": {
            "iD": [2e7, 2.5],
            "load_timestamp": [naive_ts] * 2,
        },
        "agents/day=2/text.parquet": {
            "iD": ["4"],
            "a.b": [[1]],
            "load_timestamp": [str(naive_ts)],
        },
        "agents/stray.parquet": {"iD": [5]},
    }
    for path, columns in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / path)
    stage = ParquetStage(spark, str(tmp_path))
    assert load_parquet_stage(warehouse, stage)[AGENTS] == LoadResult(files=3, rows=4)
    assert load_parquet_stage(warehouse, stage)[AGENTS] == LoadResult()
    agents_df = curate(read_raw(warehouse, AGENTS), AGENTS).select(
        "id", "load_timestamp"
    )
    assert_rows_equal(
        agents_df, [(agent_id, naive_ts) for agent_id in (1, 20_000_000, 3, 4)]
    )


def test_parquet_stage_reads_hidden_and_regular_files_identically(spark, tmp_path):
    naive_ts = datetime(2025, 9, 7, 0, 30)
    columns = {
        "iD": [1.0, None, 2.5, 4.0, 5.0],
        "a.b": [[1], [], None, [2, 3], [4]],
        "data": ["é", None, "", "x", "y"],
        "local": [naive_ts] * 5,
        "instant": [naive_ts.replace(tzinfo=timezone.utc)] * 5,
    }
    paths = [f"agents/_d1/{name}.parquet" for name in ("plain", "_late", ".dotted")]
    (tmp_path / "agents/_d1").mkdir(parents=True)
    for path in paths:
        pq.write_table(pa.table(columns), tmp_path / path, row_group_size=2)
    stage = ParquetStage(spark, str(tmp_path))
    assert_rows_equal(stage.files(AGENTS), zip(paths))
    rows = (
        stage.read(paths).selectExpr("stage_path", "row_no", "to_json(data)").collect()
    )
    regular_file_rows = [row[1:] for row in rows if row.stage_path == paths[0]]
    assert len(regular_file_rows) == 5
    assert_rows_equal(
        rows, [(path, *row) for path in paths for row in regular_file_rows]
    )
