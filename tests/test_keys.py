"""Tests for the duplicate key report: occurrence counts and partition sizes.

All IDs are synthetic.
"""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from caredesk.quality import keys
from tests.support import LOAD_TIME, assert_rows_equal, write_tables

NEXT_LOAD_TIME = LOAD_TIME + timedelta(days=1)


@pytest.mark.parametrize("ids", [2_000, 20_000])
def test_partition_size_stays_bounded_as_key_count_grows(
    spark, tmp_path, configure, monkeypatch, ids
):
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(keys, "KEYS_PER_TASK", 1_000)
    calls = [{"call_id": f"K{i}"} for i in range(ids)] * 2
    report_df = keys.duplicate_key_report(
        spark, write_tables(tmp_path, call_logs_raw=calls)
    )
    partition_sizes = dict(
        report_df.groupBy(spark_partition_id()).sum("occurrences").collect()
    )
    assert sum(partition_sizes.values()) == len(calls)
    assert max(partition_sizes.values()) < 1_200


def test_hot_key_is_aggregated_separately_with_exact_counts(spark, tmp_path, capsys):
    calls = [
        {"call_id": "unknown", "load_timestamp": ts}
        for ts in (LOAD_TIME, NEXT_LOAD_TIME, None)
    ] * 5_000
    calls += [{"call_id": "K1", "record_id": 7}] * 2 + [
        {"call_id": "K2", "record_id": 8}
    ]
    data_dir = write_tables(
        tmp_path,
        call_logs_raw=calls,
        customers_raw=[{"customer_id": "K2", "email": "unknown"}],
        web_forms_raw=[{"request_id": "unknown", "load_timestamp": "never"}] * 2,
    )
    report_df = keys.duplicate_key_report(spark, data_dir)
    assert_rows_equal(
        report_df,
        [
            (
                "call_logs_raw",
                "call_id",
                "unknown",
                15_000,
                2,
                LOAD_TIME,
                NEXT_LOAD_TIME,
            ),
            ("call_logs_raw", "call_id", "K1", 2, 1, LOAD_TIME, LOAD_TIME),
            ("call_logs_raw", "record_id", "7", 2, 1, LOAD_TIME, LOAD_TIME),
            ("web_forms_raw", "request_id", "unknown", 2, 0, None, None),
        ],
    )
    report_df.explain("formatted")
    assert "Not(EqualTo(call_id,unknown))" in capsys.readouterr().out
