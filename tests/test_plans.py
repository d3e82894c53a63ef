"""Tests for physical plan properties that matter at scale."""

import re

import pytest

from caredesk.defaults import AS_OF
from caredesk.feeds import CUSTOMERS
from caredesk.models import gold
from caredesk.models.curated import curate_all
from caredesk.operators.lookup import can_broadcast
from caredesk.queries import QUERIES
from caredesk.sources.tables import read_feeds


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_fact_table_avoids_shuffle_with_small_dimensions(spark, sample_dir, plan_of):
    curated = curate_all(read_feeds(spark, sample_dir))
    plan = plan_of(
        gold.build_complaint_fact(
            curated, gold.build_customer_dimension(curated[CUSTOMERS], AS_OF)
        )
    )
    assert "hashpartitioning" not in plan
    assert "post_text" not in plan


def test_salted_joins_preserve_column_pruning(
    spark, sample_dir, no_broadcasts, plan_of
):
    curated = curate_all(read_feeds(spark, sample_dir))
    fact_df = gold.build_complaint_fact(
        curated, gold.build_customer_dimension(curated[CUSTOMERS], AS_OF)
    )
    plan = plan_of(gold.build_daily_report(fact_df))
    assert "_salt" in plan
    assert not re.search(
        "ReadSchema: .*(complaint_category|resolution_status|address)", plan
    )


def test_weighted_reports_avoid_shuffling_complaints_with_few_duplicate_ids(
    spark, large_dir, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100_000)
    curated = curate_all(read_feeds(spark, large_dir))
    assert not can_broadcast(curated[CUSTOMERS].select("customer_id"))
    weighted_df = gold.with_fact_row_count(
        gold.union_curated_complaints(curated), curated
    )
    plan = plan_of(weighted_df.where("customer_id IS NULL"))
    assert "hashpartitioning" not in plan
    assert "PushedFilters: [IsNull(customer_id)]" in plan


def test_version_deduplication_uses_partial_aggregation_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["complaint_spikes"](spark, sample_dir))
    assert "partial_max(struct(" in plan
    assert not re.search("ReadSchema: .*(resolution|call_end_time|post_text)", plan)


def test_sampling_applies_window_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["agent_review_sample"](spark, sample_dir))
    assert re.search("row_number.*Partial", plan)


def test_feed_filter_is_pushed_down_to_stage_scan(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["staged_key_profile"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*StringStartsWith\(stage_path", plan)


def test_source_files_are_parsed_without_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["ingest_outcome_report"](spark, sample_dir))
    assert not re.search("Python|Arrow", plan)
