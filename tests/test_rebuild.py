"""Tests for quality gates between layers, quarantine, and fact table views and previews."""

from collections import Counter

import pytest

from caredesk.defaults import AS_OF
from caredesk.definitions import build_sql_definition
from caredesk.feeds import ALL_FEEDS
from caredesk.models import curated, gold
from caredesk.plans.quarantine import (
    clean_and_rebuild,
    curate_staged_complaints,
    deduplicate_complaints,
)
from caredesk.plans.rebuild import rebuild
from caredesk.quality.checks import Checks, run_checks
from caredesk.session import create_local_df
from caredesk.sources.tables import read_feeds
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql_definition,
    write_tables,
)

SAMPLE_CALL = {"call_id": "K1", "record_id": 0, "customer_id": "C1", "agent_id": 1}
SAMPLE_FORM = {
    "request_id": "W1",
    "customer_id": "C1",
    "agent_id": 1,
    "complaint_category": "x",
}


def test_checks_count_null_rows_and_duplicate_values(spark):
    df = create_local_df(spark, zip([1, 1, 1, 2, None, None]), "n int")
    report = run_checks({"t": df}, {"t": Checks(not_null=["n"], unique=["n"])})
    assert_rows_equal(
        report.results,
        [("t", "n", "not_null", 2, False), ("t", "n", "unique", 1, False)],
    )
    assert not report.passed


def test_strict_cast_failure_preserves_existing_tables(spark, tmp_path, warehouse):
    valid_dir = write_tables(tmp_path / "good", call_logs_raw=[SAMPLE_CALL])
    invalid_dir = write_tables(
        tmp_path / "bad", call_logs_raw=[{"call_id": "K2", "call_end_time": ""}]
    )
    assert rebuild(warehouse, read_feeds(spark, valid_dir), AS_OF).succeeded

    report = rebuild(warehouse, read_feeds(spark, invalid_dir), AS_OF)
    assert Counter(t.status for t in report.tables) == {
        "built": 4,
        "failed": 1,
        "skipped": 5,
    }
    assert {table.failed_checks for table in report.tables} == {None}
    result_df = curated.curated_call_logs(spark, invalid_dir, warehouse.root)
    assert_rows_equal(result_df.select("call_id", "call_end_time"), [("K2", None)])
    assert spark.table("curated.call_center_logs").first().call_id == "K1"
    assert spark.table("gold.fct_all_complaints").first().complaint_id == "K1"


@pytest.mark.parametrize(("copies", "passes"), [(1, True), (2, False)])
def test_gold_only_rebuild_is_gated_by_stored_curated_layer(
    spark, tmp_path, warehouse, copies, passes
):
    feeds = read_feeds(
        spark, write_tables(tmp_path, call_logs_raw=[SAMPLE_CALL] * copies)
    )
    assert rebuild(warehouse, feeds, AS_OF, ["curated"]).succeeded == passes
    assert not warehouse.table("gold", gold.FACT_TABLE).exists()
    assert rebuild(warehouse, None, AS_OF, ["gold"]).succeeded == passes
    assert warehouse.table("gold", gold.FACT_TABLE).exists() == passes


def test_quarantine_row_counts_reconcile_and_gold_build_succeeds(
    spark, odd_dir, warehouse
):
    outcomes_df, report = clean_and_rebuild(
        warehouse, read_feeds(spark, odd_dir), AS_OF
    )
    assert report.succeeded
    counts_by_table = {counts.table_name: counts for counts in outcomes_df.collect()}
    for name, counts in counts_by_table.items():
        assert (
            spark.table(f"quarantine.{name}").count()
            == counts.raw_rows - counts.kept_rows
            > 0
        )
    valid_count = sum(
        counts_by_table[feed.raw_table].kept_rows for feed in ALL_FEEDS if feed.channel
    )
    assert spark.table("gold.fct_all_complaints").count() == valid_count > 0


def test_quarantined_rows_are_stored_with_rejection_reason(spark, tmp_path, warehouse):
    path = "social_media/d/a.parquet"
    document = '{"agent ID": "none", "more": [1]}'
    data_dir = write_tables(
        tmp_path,
        stage_rows=[{"stage_path": path, "row_no": 1, "data": document}],
        web_forms_raw=[SAMPLE_FORM, {**SAMPLE_FORM, "request_id": None}],
    )
    assert curate_staged_complaints(spark, data_dir, warehouse.root).isEmpty()
    quarantined_df = spark.table("quarantine.staged_complaints")
    assert_rows_equal(quarantined_df, [(path, 1, document, "unreadable agent_id")])
    assert deduplicate_complaints(spark, data_dir, warehouse.root).count() == 1
    assert_rows_equal(
        spark.table("quarantine.current_complaints").select("reason"), [("no id",)]
    )


def test_fact_table_matches_sql_without_broadcast_joins(
    spark, sample_dir, no_broadcasts
):
    fact_df = gold.fct_all_complaints(spark, sample_dir)
    assert_matches_sql(fact_df, sample_dir, build_sql_definition(gold.FACT_TABLE))


def test_view_reflects_overwritten_fact_table(spark, tmp_path, empty_dir, warehouse):
    assert gold.open_complaints_view(spark, empty_dir, warehouse.root).isEmpty()
    gold.fct_all_complaints(
        spark, write_tables(tmp_path, web_forms_raw=[SAMPLE_FORM]), warehouse.root
    )
    assert spark.table("gold.open_website_complaints").first().complaint_id == "W1"


def test_preview_returns_ten_fact_rows(spark, odd_dir):
    preview_rows = Counter(
        map(tuple, gold.preview_complaints(spark, odd_dir).collect())
    )
    assert preview_rows.total() == 10
    assert preview_rows <= Counter(
        tuple(row.values()) for row in run_sql_definition(odd_dir, gold.FACT_TABLE)
    )
