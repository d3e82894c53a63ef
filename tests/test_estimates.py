"""Check reports that cannot be expressed in SQL against brute-force results and error bounds."""

import math
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from caredesk.reports import agents, sketches
from tests.support import assert_rows_equal, run_sql_definition


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_non_null_rows(data_dir: str, definition: str, *columns: str) -> list[tuple]:
    rows = (
        tuple(row[name] for name in columns)
        for row in run_sql_definition(data_dir, definition)
    )
    return [row for row in rows if None not in row]


def test_handoff_rank_matches_pagerank_power_iteration(spark, data_dir):
    sort_columns = (
        "customer_id",
        "category",
        "request_date",
        "channel",
        "complaint_id",
        "agent_id",
    )
    complaints = sorted(
        get_non_null_rows(data_dir, "current_complaints", *sort_columns)
    )
    handoffs = [
        (a[-1], b[-1])
        for a, b in pairwise(complaints)
        if a[:2] == b[:2] and a[-1] != b[-1]
    ]
    out_degree = Counter(src for src, _ in handoffs)
    in_degree = Counter(dst for _, dst in handoffs)
    ranks = {agent: 1 / len(out_degree | in_degree) for agent in out_degree | in_degree}
    for _ in range(200):
        teleport_mass = sum(
            rank * (0.15 if out_degree[agent] else 1) for agent, rank in ranks.items()
        )
        next_ranks = {agent: teleport_mass / len(ranks) for agent in ranks}
        for src, dst in handoffs:
            next_ranks[dst] += 0.85 * ranks[src] / out_degree[src]
        ranks = next_ranks
    expected = [
        (agent, in_degree[agent], out_degree[agent], rank)
        for agent, rank in ranks.items()
    ]
    assert_rows_equal(agents.agent_handoff_rank(spark, data_dir), expected)


def test_adjusted_speed_matches_ridge_regression(spark, data_dir):
    rows = get_non_null_rows(
        data_dir, "current_complaints", "channel", "agent_id", "category", "hours"
    )
    samples = [row[1:] for row in rows if row[0] != "call_center" and row[-1] >= 0]
    agent_counts = Counter(agent for agent, _, _ in samples)
    expected = []
    if samples:
        features = [*agent_counts, *{category for _, category, _ in samples}]
        design_matrix = np.array(
            [[feature in sample[:2] for feature in features] for sample in samples],
            float,
        )
        y = np.log1p([hours for _, _, hours in samples])
        normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(len(features))
        factors = np.exp(
            np.linalg.solve(normal_matrix, design_matrix.T @ (y - y.mean()))
        ).tolist()
        expected = zip(agent_counts, agent_counts.values(), factors)
    assert_rows_equal(agents.agent_adjusted_speed(spark, data_dir), expected)


def test_distinct_complainants_are_within_five_percent(spark, data_dir):
    customers_by_group = defaultdict(set)
    for request_date, channel, customer in get_non_null_rows(
        data_dir, "complaint_rows", "request_date", "channel", "customer_id"
    ):
        for group in product(
            [request_date.date().replace(day=1), None], [channel, "all"]
        ):
            customers_by_group[group].add(customer)
    result = sketches.approx_distinct_complainants(spark, data_dir).collect()
    expected = {
        group: pytest.approx(len(ids), rel=0.05, abs=2)
        for group, ids in customers_by_group.items()
    }
    assert {(month, channel): count for month, channel, count in result} == expected


def test_channel_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    customers_by_channel = defaultdict(set)
    for channel, customer in get_non_null_rows(
        data_dir, "complaint_rows", "channel", "customer_id"
    ):
        customers_by_channel[channel].add(customer)
    result = sketches.approx_channel_overlap(spark, data_dir).collect()
    assert len(result) == 3
    for a, b, union_size, intersection_size in result:
        exact_sizes = (
            len(customers_by_channel[a] | customers_by_channel[b]),
            len(customers_by_channel[a] & customers_by_channel[b]),
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact_sizes, abs=max(2, 0.05 * exact_sizes[0])
        )


def test_call_length_quantile_rank_error_is_within_one_percent(spark, data_dir):
    durations_by_agent = defaultdict(list)
    for call in run_sql_definition(data_dir, "curated_call_logs"):
        start = call["call_start_time"]
        end = call["call_end_time"]
        if start and end and end >= start:
            durations_by_agent[call["agent_id"]].append((end - start).total_seconds())
    result = sketches.approx_call_length_quantiles(spark, data_dir).collect()
    assert {row.agent_id: row.calls for row in result} == {
        a: len(v) for a, v in durations_by_agent.items()
    }
    for agent, call_count, *estimates in result:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert sum(x < estimate for x in durations_by_agent[agent]) <= math.ceil(
                (q + 0.01) * call_count
            )
            assert sum(x <= estimate for x in durations_by_agent[agent]) >= math.floor(
                (q - 0.01) * call_count
            )


def assert_heavy_callers(result_df, call_counts: Counter) -> None:
    expected_total = call_counts.total()
    rows = result_df.collect()
    required_ids, allowed_ids = (
        {c for c, n in call_counts.items() if n >= threshold * expected_total}
        for threshold in (0.005, 0.003)
    )
    assert required_ids <= {row.customer_id for row in rows} <= allowed_ids
    for customer, estimate, total_calls in rows:
        assert total_calls == expected_total
        assert abs(estimate - call_counts[customer]) <= max(1, 0.001 * expected_total)


def test_detects_heavy_callers(spark, data_dir):
    call_counts = Counter(
        row[0]
        for row in get_non_null_rows(data_dir, "curated_call_logs", "customer_id")
    )
    assert_heavy_callers(sketches.approx_heavy_callers(spark, data_dir), call_counts)


def test_sketches_meet_error_bounds_when_input_exceeds_capacity(spark):
    customer_expr = (
        "STRING(CASE WHEN id < 2000 THEN -1 WHEN id < 3100 THEN -2 ELSE id END)"
    )
    calls_df = spark.range(400_000).selectExpr(f"{customer_expr} AS customer_id")
    assert_heavy_callers(
        sketches.estimate_heavy_callers(calls_df),
        Counter(calls_df.toArrow()[0].to_pylist()),
    )

    channel_expr = (
        "explode(IF(id < 300000, array('call_center', 'website'), array('website')))"
    )
    customer_channels_df = spark.range(400_000).selectExpr(
        "STRING(id) AS customer_id", f"{channel_expr} AS channel"
    )
    top_pair = (
        sketches.estimate_channel_overlap(customer_channels_df)
        .orderBy("approx_both")
        .tail(1)[0]
    )
    assert top_pair[2:] == pytest.approx((400_000, 300_000), abs=20_000)
