"""Check that streaming results match batch results despite out-of-order data and restarts."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from caredesk.definitions import build_sql_definition
from caredesk.feeds import COMPLAINT_FEEDS
from caredesk.queries import QUERIES
from caredesk.sources.tables import stream_table
from caredesk.storage.table import Table
from caredesk.streaming.raw import summarize_loaded_files, start_raw_load
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    run_sql_definition,
    write_tables,
)


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Return a function that injects a crash between publishing a batch and checkpointing it."""
    original_publish = Table.publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        monkeypatch.setattr(Table, "publish", original_publish)
        raise InterruptedError("crashed")

    return lambda: monkeypatch.setattr(Table, "publish", publish_and_crash)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_late_rows_and_a_crash_do_not_change_the_result(
    spark, tmp_path, warehouse, crash_after_next_write, name
):
    tables = generate_edge_case_tables()
    late_rows_by_table = {}
    for feed in COMPLAINT_FEEDS:
        rows = random.Random(7).sample(
            tables[feed.raw_table], len(tables[feed.raw_table])
        )
        tables[feed.raw_table], late_rows_by_table[feed.raw_table] = (
            rows[::2],
            rows[1::2],
        )
    data_dir = write_tables(tmp_path / "data", **tables)
    QUERIES[name](spark, data_dir, warehouse.root)

    for table, rows in late_rows_by_table.items():
        add_parquet_file(tmp_path / "data", table, rows)
    crash_after_next_write()
    with pytest.raises(StreamingQueryException):
        QUERIES[name](spark, data_dir, warehouse.root)
    result_df = QUERIES[name](spark, data_dir, warehouse.root)
    assert_matches_sql(result_df, data_dir, build_sql_definition(name))


def test_staged_rows_load_exactly_once_across_a_crash(
    spark, tmp_path, warehouse, crash_after_next_write
):
    rows = generate_edge_case_tables()["stage_rows"]
    data_dir = write_tables(tmp_path / "data", stage_rows=rows[::2])
    add_parquet_file(tmp_path / "data", "stage_rows", rows[1::2])
    stage_df = stream_table(spark, data_dir, "stage_rows", files_per_batch=1)

    crash_after_next_write()
    with pytest.raises(StreamingQueryException):
        start_raw_load(warehouse, stage_df).awaitTermination()
    query = start_raw_load(warehouse, stage_df, every="1 second")
    query.processAllAvailable()
    query.stop()

    expected_counts = Counter(
        row["stage_path"] for row in run_sql_definition(data_dir, "staged_documents")
    )
    assert_rows_equal(
        summarize_loaded_files(warehouse).select("stage_path", "rows_loaded"),
        expected_counts.items(),
    )
