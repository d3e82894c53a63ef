"""Check that incremental refreshes match a full rebuild. All source data is synthetic."""

from datetime import timedelta

from caredesk.defaults import RUN_TIME
from caredesk.feeds import CALLS, CUSTOMERS
from caredesk.models import gold
from caredesk.plans import ingest
from caredesk.plans.incremental import (
    read_fact_with_landing_times,
    refresh_incrementally,
)
from caredesk.plans.rebuild import GOLD_TABLES
from caredesk.plans.refresh import refresh
from caredesk.sources.bucket import FolderBucket
from caredesk.storage.warehouse import ScratchWarehouse, Warehouse
from tests.small_desk import CALL_HEADER, write_sample_sources
from tests.support import assert_rows_equal, write_objects

DAY = timedelta(days=1)
INCREMENTAL_OBJECTS = {
    "call logs/december.csv": CALL_HEADER + "5,K5,C1,roaming,2,2025-12-01 08:00,\n",
    "customers/late.csv": "customer_id,name,email,signup_date\nC9,late,late@x.test,2020-01-01\n",
}


def assert_equals_full_rebuild(spark, sources, warehouse, run_time, report) -> None:
    rebuilt_warehouse = ScratchWarehouse(spark)
    assert (
        report.succeeded
        and report.tables == refresh(sources, rebuilt_warehouse, run_time).tables
    )
    for name in GOLD_TABLES:
        expected = rebuilt_warehouse.table("gold", name).read().collect()
        assert_rows_equal(spark.table(warehouse.catalog_name("gold", name)), expected)


def test_incremental_runs_rewrite_only_changed_partitions(spark, tmp_path, warehouse):
    fact_table = warehouse.table("gold", gold.FACT_TABLE)

    def run_refresh(sources, run_time):
        report = refresh_incrementally(
            sources, Warehouse(spark, warehouse.root), run_time
        )
        latest_commit_dir = fact_table.commits()[-1].folder
        return report, {
            f.split("=")[1]
            for f in fact_table.live_folders()
            if f.startswith(latest_commit_dir)
        }

    assert run_refresh(write_sample_sources(spark, tmp_path / "1"), RUN_TIME - 2 * DAY)[
        0
    ].succeeded
    updated_sources = write_sample_sources(spark, tmp_path / "2", INCREMENTAL_OBJECTS)
    report, written_partitions = run_refresh(updated_sources, RUN_TIME - DAY)
    assert written_partitions == {"call_center-2025-12", "social_media-2025-11"}
    assert_equals_full_rebuild(
        spark, updated_sources, warehouse, RUN_TIME - DAY, report
    )
    assert_rows_equal(
        report.rejected_objects.select("source_object"), [("call logs/broken.csv",)]
    )
    fact_rows = read_fact_with_landing_times(warehouse).collect()
    assert [
        row.complaint_id for row in fact_rows if row.landed_at == RUN_TIME - DAY
    ] == ["K5"]

    # No new data arrives, but the later run time changes the segment of both original customers.
    report, written_partitions = run_refresh(updated_sources, RUN_TIME + DAY)
    assert (
        len(written_partitions) == 5
        and len(warehouse.table("curated", "customers").commits()) == 2
    )
    assert_equals_full_rebuild(
        spark, updated_sources, warehouse, RUN_TIME + DAY, report
    )


def test_duplicate_id_across_runs_leaves_gold_unchanged(spark, tmp_path, warehouse):
    assert read_fact_with_landing_times(warehouse).isEmpty()
    refresh(write_sample_sources(spark, tmp_path / "1"), warehouse, RUN_TIME)
    duplicate_id_objects = {
        "call logs/again.csv": CALL_HEADER + "9,K1,C1,roaming,2,2025-12-01 08:00,\n"
    }
    sources = write_sample_sources(spark, tmp_path / "2", duplicate_id_objects)
    report = refresh_incrementally(sources, warehouse, RUN_TIME + DAY)
    assert [table.table_name for table in report.tables if table.failed_checks] == [
        CALLS.name
    ]
    assert warehouse.table("gold", gold.FACT_TABLE).version() == 1


def test_retry_reprocesses_only_rejected_files(spark, tmp_path, warehouse):
    file_contents = {
        "_sound.csv": "a\n1\n",
        "10:00 offline.csv": "a\n2\n3\n",
        ".broken.csv": 'a\n"',
    }
    bucket_dir = write_objects(
        tmp_path / "bucket", {f"customers/{k}": v for k, v in file_contents.items()}
    )

    def flaky_open(filesystem, path):
        if "offline" in path:
            raise TimeoutError("no answer")
        return filesystem.open_input_file(path)

    flaky_bucket = FolderBucket(spark, bucket_dir, flaky_open)
    initial_result = ingest.ingest_new_files(
        warehouse, flaky_bucket, CUSTOMERS, RUN_TIME
    )
    retry_result = ingest.retry_rejected(
        warehouse, FolderBucket(spark, bucket_dir), CUSTOMERS, RUN_TIME + DAY
    )
    assert (initial_result, retry_result) == ((1, 0, 2, 1), (1, 0, 1, 2))
    assert_rows_equal(
        ingest.get_object_history(warehouse, CUSTOMERS).drop("feed"),
        [
            ("customers/_sound.csv", "landed", "landed", 1, 1, None),
            ("customers/10:00 offline.csv", "rejected", "landed", 2, 2, None),
            (
                "customers/.broken.csv",
                "rejected",
                "rejected",
                2,
                0,
                "a quote never closes",
            ),
        ],
    )
