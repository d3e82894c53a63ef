"""Tests that external tools can read published files. All source data is synthetic."""

import duckdb
import pytest

from caredesk.cli import main
from caredesk.defaults import AS_OF, RUN_TIME
from caredesk.feeds import ALL_FEEDS, CUSTOMERS
from caredesk.plans import publish
from caredesk.plans.ingest import ingest_files
from caredesk.plans.refresh import ingest_feed
from caredesk.sources.bucket import FolderBucket
from tests.small_desk import write_sample_sources
from tests.support import assert_rows_equal, write_objects


def read_with_duckdb(directory, columns: str) -> list[tuple]:
    scan_sql = f"read_parquet('{directory}/**/part-*.parquet', union_by_name = true)"
    return duckdb.sql(f"SELECT {columns} FROM {scan_sql}").fetchall()


def test_published_files_contain_each_row_once_after_rerun(spark, tmp_path, warehouse):
    edge_case_files = {
        "customers/_late.csv": "extra,gap\nx,\n",
        "customers/notes.txt": "extra\ny\n",
    }
    sources = write_sample_sources(spark, tmp_path, edge_case_files)
    zone_dir = tmp_path / "zone"
    for _ in range(2):
        for feed in ALL_FEEDS:
            ingest_feed(sources, warehouse, feed, RUN_TIME)
        main(
            [
                "publish",
                f"--warehouse={warehouse.root}",
                f"--to={zone_dir}",
                f"--date={AS_OF}",
            ]
        )

    calls = read_with_duckdb(
        zone_dir / "raw/call_center_logs/2025-12-01", '"call ID", source_object'
    )
    assert_rows_equal(
        calls, [("K1", "call logs/a/day+1.csv"), ("K2", "call logs/b/day+1.csv")]
    )
    customers_dir = zone_dir / "raw/customers/2025-12-01"
    assert spark.read.parquet(str(customers_dir), recursiveFileLookup=True).count() == 4
    assert_rows_equal(
        read_with_duckdb(
            customers_dir / "all.parquet",
            '"DATE of biRTH", source_file, load_timestamp',
        ),
        [
            ("2000-12-31", "customers/all.csv", RUN_TIME),
            (None, "customers/all.csv", RUN_TIME),
        ],
    )
    catalog_rows = publish.build_landing_catalog(spark, str(zone_dir), AS_OF).collect()
    catalog = {row[1:3]: row[3:] for row in catalog_rows}
    forms_path = "raw/website_complaints/2025-12-01/web_form_request_1.parquet"
    assert catalog["web_form_request_1", "agent ID"] == (forms_path, 3, 3)
    assert catalog["agents/agents.csv", "state"] == (
        "raw/agents/2025-12-01/agents.parquet",
        3,
        3,
    )
    assert catalog["customers/all.csv", "DATE of biRTH"][1:] == (2, 1)
    assert [column for key, column in catalog if key == "customers/_late.csv"] == [
        "extra"
    ]


def test_publish_splits_large_object_and_reports_stale_files(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(publish, "BYTES_PER_FILE", 2000)
    zone_dir = tmp_path / "zone"

    def ingest_and_publish(name: str, body: str) -> None:
        root = write_objects(tmp_path / name, {f"customers/{name}.csv": body})
        landing = ingest_files(
            warehouse, FolderBucket(spark, root), CUSTOMERS, RUN_TIME
        )
        publish.publish_landing(landing, str(zone_dir), AS_OF)

    ingest_and_publish("large", "a\n" + "same row\n" * 500)
    assert len(list(zone_dir.rglob("part-*"))) > 2 and read_with_duckdb(
        zone_dir, "count(a)"
    ) == [(500,)]
    with pytest.raises(publish.StaleFilesError, match="large.parquet"):
        ingest_and_publish("other", "a\n1\n")
