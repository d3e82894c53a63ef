"""Tests for the correctness and idempotency of merges, upserts and restatements."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from caredesk.models.current import read_deliveries
from caredesk.plans import merge, restate
from tests.support import assert_rows_equal, write_tables


def test_merge_complaints_is_atomic_and_idempotent(spark, odd_dir, warehouse):
    table = merge.complaints_table(warehouse)
    deliveries_df = read_deliveries(spark, odd_dir)
    first_batch_df, second_batch_df = merge.split_by_load_time(
        deliveries_df, merge.BATCH_STARTS[1:]
    )
    merge.merge_complaints(table, first_batch_df, 1)
    rows_before_failure = table.read().collect()
    failing_df = second_batch_df.withColumn(
        "customer_id", expr("STRING(raise_error('lost'))")
    )
    with pytest.raises(PySparkException):
        merge.merge_complaints(table, failing_df, 2)
    assert_rows_equal(table.read(), rows_before_failure)
    assert merge.merge_complaints(table, second_batch_df, 2) > 0
    assert merge.merge_complaints(table, second_batch_df, 2) == 0
    assert merge.merge_complaints(table, first_batch_df, 1) == 0


def test_customers_are_upserted_and_invalid_documents_quarantined(
    spark, tmp_path, warehouse
):
    documents = [
        {"customer_id": "same", "name": "a"},
        {"customer_id": "changed", "name": "first"},
        {"customer_id": "changed"},
        {"customer_id": "new", "name": "n"},
        {"customer_id": "untouched", "signup_date": "someday"},
        {"name": "nobody"},
    ]
    data_dir = write_tables(
        tmp_path,
        customers_raw=[
            {"customer_id": c, "name": "a"} for c in ("same", "changed", "untouched")
        ],
        stage_rows=[
            {
                "stage_path": "customers/d/a.parquet",
                "row_no": row_no,
                "data": json.dumps(document),
            }
            for row_no, document in enumerate(documents, 1)
        ],
    )
    expected_customers = [
        ("same", "a"),
        ("changed", None),
        ("new", "n"),
        ("untouched", "a"),
    ]
    for actions in (
        ["unchanged", "updated", "inserted", "kept"],
        ["unchanged"] * 3 + ["kept"],
    ):
        result_df = merge.upsert_staged_customers(spark, data_dir, warehouse.root)
        expected = [
            (*customer, action) for customer, action in zip(expected_customers, actions)
        ]
        assert_rows_equal(result_df.select("customer_id", "name", "action"), expected)
    quarantined_df = spark.table("quarantine.staged_customers").select(
        "row_no", "reason"
    )
    assert_rows_equal(
        quarantined_df, [(5, "unreadable signup_date"), (6, "no customer_id")]
    )


def test_restated_summary_matches_full_rebuild(spark, odd_dir, warehouse):
    assert not restate.restate_late_days(spark, odd_dir, warehouse.root).isEmpty()
    assert restate.restate_late_days(spark, odd_dir, warehouse.root).isEmpty()
    rebuilt_df = restate.summarize(read_deliveries(spark, odd_dir))
    assert_rows_equal(restate.summary_table(warehouse).read(), rebuilt_df.collect())


def test_restatement_writes_only_affected_days_and_drops_empty_ones(
    spark, tmp_path, warehouse
):
    forms = [
        {"request_id": "stays", "request_date": "2025-11-01"},
        {"request_id": "moves", "request_date": "2025-11-02"},
        {
            "request_id": "moves",
            "request_date": "2025-11-03",
            "load_timestamp": "2025-11-30",
        },
    ]
    restate.restate_late_days(
        spark, write_tables(tmp_path, web_forms_raw=forms), warehouse.root
    )
    table = restate.summary_table(warehouse)
    assert_rows_equal(
        table.read(), [(date(2025, 11, day), "website", 1, 0) for day in (1, 3)]
    )
    written_df = table.log.read_writes(table.log.commits()[-1:])
    assert_rows_equal(
        written_df.select("request_day"), [(date(2025, 11, day),) for day in (2, 3)]
    )
