"""Tests that compare the DataFrame operators with naive reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from caredesk.customers.identity import find_similar_pairs
from caredesk.operators import linear
from caredesk.operators.components import connected_components
from caredesk.operators.contests import DeduplicationRule, label_duplicates
from caredesk.operators.lookup import can_broadcast, find_hot_keys, lookup_join
from caredesk.operators.similarity import near_texts
from caredesk.operators.timeline import CountBefore, FirstAfter, LastBefore, Timeline
from caredesk.operators.versions import max_per_key
from caredesk.session import create_local_df
from caredesk.storage.scratch import materialize
from tests.support import assert_rows_equal


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0 and another third are null."""
    key_expr = (
        "CASE WHEN id < 10000 THEN 0 WHEN id < 20000 THEN NULL ELSE id END AS key"
    )
    return spark.range(30_000).selectExpr(key_expr, "id")


@pytest.fixture
def events(spark):
    rng = random.Random(1)
    timestamps = [
        datetime(1969, 12, 31) + timedelta(hours=hours) for hours in range(48)
    ]
    rows = [
        (
            rng.choice(["big", "big", f"small {event_id // 10}", None]),
            rng.choice([*timestamps, datetime.min, datetime.max, None]),
            event_id,
            rng.choice([event_id, None, None, None]),
        )
        for event_id in range(300)
    ]
    return create_local_df(
        spark, rows, "key string, at timestamp_ntz, id int, value int"
    )


def test_max_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("k", 1, "z", "z"),
        ("k", 2, None, "z"),
        ("k", 2, "a", None),
        ("k", None, "z", "z"),
    ]
    versions_df = create_local_df(
        spark, rows, "key string, load int, a string, b string"
    )
    assert_rows_equal(
        max_per_key(versions_df, ["key"], ["load", "a", "b"]), [("k", 2, "a", None)]
    )


@pytest.mark.parametrize("copies", [3, 5000], ids=["cold", "hot"])
def test_label_duplicates_flags_all_but_first_unlabeled_row(spark, copies):
    rows = [("k", 0, "bad"), *[("k", 1, None)] * copies, ("k", 2, None), ("m", 1, None)]
    versions_df = create_local_df(spark, rows, "key string, rank int, outcome string")
    rules = [
        DeduplicationRule("key", ["rank"], "old"),
        DeduplicationRule("rank", ["key"], "clash"),
    ]
    other_rows = [("k", 0, "bad"), ("k", 1, None), ("k", 2, "old"), ("m", 1, "clash")]
    assert_rows_equal(
        label_duplicates(versions_df, "outcome", rules),
        [*other_rows, *[("k", 1, "old")] * (copies - 1)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    rows = [
        (0, "first"),
        (0, "second"),
        (25_000, "cold"),
        (None, "none"),
        (-1, "unused"),
    ]
    dim_df = create_local_df(spark, rows, "key bigint, name string")
    assert not can_broadcast(dim_df)
    joined_df = lookup_join(skewed, dim_df, "key", ["id"], how)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(dim_df, "key", how).collect()
    )


def test_salted_lookup_distributes_hot_and_null_keys(
    spark, skewed, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    assert find_hot_keys(skewed, "key") == [0]
    joined_df = lookup_join(skewed, spark.range(30_000).toDF("key"), "key", ["id"])
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 30_000 / 4


@pytest.mark.parametrize("tasks", [1, 5, 40])
def test_timeline_matches_window_functions_for_any_partition_count(
    events, configure, tasks
):
    configure("spark.sql.shuffle.partitions", tasks)
    actual_df = Timeline(["key"], "at", ["id"]).scan(
        events,
        before=LastBefore("value"),
        previous_id=LastBefore("id"),
        after=FirstAfter("value"),
        next_id=FirstAfter("id"),
        so_far=CountBefore("value"),
    )
    window = "PARTITION BY key ORDER BY at NULLS LAST, id"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = events.selectExpr(
        "*",
        f"last(value, true) OVER ({preceding_window})",
        f"lag(id) OVER ({window})",
        f"first(value, true) OVER ({window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
        f"lead(id) OVER ({window})",
        f"count(value) OVER ({preceding_window})",
    )
    assert_rows_equal(actual_df, expected_df.collect())


def test_timeline_distributes_rows_with_same_key_and_timestamp(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    burst_df = spark.range(30_000).selectExpr(
        "'big' AS key", "TIMESTAMP_NTZ'2025-11-20' AS at", "id"
    )
    counts_df = Timeline(["key"], "at", ["id"]).scan(
        burst_df, earlier=CountBefore("id")
    )
    partitions_df = counts_df.groupBy(spark_partition_id()).agg(
        expr("count_if(earlier = id)")
    )
    correct_row_counts = dict(partitions_df.collect()).values()
    assert sum(correct_row_counts) == 30_000
    assert max(correct_row_counts) < 30_000 / 4


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:340]
    cycle = nodes[340:350]
    sorted_chain = sorted(nodes[350:])
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(sorted_chain, sorted_chain[1:]),
        *[(2000, 2000), (2001, None)],
    ]
    components = (chain, star, cycle, sorted_chain)
    expected = [
        (node, min(members))
        for members in components
        for node in members
        if node != min(members)
    ]
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a int, b int")), expected
    )


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("tiers", [{0: 3}, {0: 5}, {0: 3, 20: 8}])
def test_near_texts_finds_all_pairs_within_edit_distance(spark, tiers):
    rng = random.Random(3)

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + text[pos + rng.randrange(2) :]
        )

    blocks = [
        {
            "".join(letters)
            for size in range(1, 6)
            for letters in product("ab", repeat=size)
        }
    ]
    for size in range(4, 24):
        word = "".join(rng.choices("abcdefgh ", k=size))
        blocks.append({word, *(add_typo(add_typo(word)) for _ in range(60))})
    expected = [
        (block, a, b, distance)
        for block, texts in enumerate(blocks)
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    rows = [(block, text) for block, texts in enumerate(blocks) for text in texts]
    pairs = near_texts(
        create_local_df(spark, rows, "block int, text string"), tiers
    ).collect()
    assert_rows_equal(
        [(block, *sorted([a, b]), distance) for block, a, b, distance in pairs],
        expected,
    )


def build_random_walk_system(size: int) -> np.ndarray:
    """Build the PageRank system matrix of a sparse graph with a hub, dangling nodes and a cycle."""
    adjacency = np.random.default_rng(0).random((size, size)) < 3 / size
    adjacency[0, ::3], adjacency[:, 1:6] = True, False
    adjacency[[2, 3, 4, 5, 1], [1, 2, 3, 4, 5]] = True
    np.fill_diagonal(adjacency, False)
    return np.eye(size) - 0.85 * adjacency / np.maximum(adjacency.sum(axis=0), 1)


@pytest.mark.parametrize(
    "matrix",
    [
        np.array([[40.0, 1, 2, 0], [1, 50, -1, 0], [2, -1, 60, 0], [0, 0, 0, 2]]),
        build_random_walk_system(1200),
    ],
    ids=["symmetric", "large walk"],
)
def test_linear_solver_matches_numpy(spark, matrix):
    target = np.resize([1.0, -2.0, 3.0, 4.0], len(matrix))
    equations = [(str(i), matrix[i, i], value) for i, value in enumerate(target)]
    off_diagonal = [
        (str(i), str(j), matrix[i, j]) for i, j in np.argwhere(matrix) if i != j
    ]
    solution_df = linear.solve_linear_system(
        create_local_df(
            spark, equations, "unknown string, diagonal double, target double"
        ),
        create_local_df(
            spark, off_diagonal, "unknown string, other string, weight double"
        ),
    )
    expected = np.linalg.solve(matrix, target).tolist()
    assert_rows_equal(solution_df, [(str(i), x) for i, x in enumerate(expected)])


def test_label_duplicates_materializes_joined_input(spark):
    stored_df = materialize(
        spark.range(9).selectExpr("id", "id % 2 AS key", "STRING(NULL) AS lost")
    )
    rules = [DeduplicationRule("key", ["id"], "later")]
    assert (
        label_duplicates(stored_df, "lost", rules).inputFiles()
        == stored_df.inputFiles()
    )
    labeled_df = label_duplicates(
        stored_df.join(stored_df.select("id"), "id"), "lost", rules
    )
    assert not set(labeled_df.inputFiles()) & set(stored_df.inputFiles())
    assert labeled_df.where("lost IS NULL").count() == 2


def test_pairs_with_same_name_and_birth_date_span_partitions(spark, no_broadcasts):
    accounts_df = spark.range(2002).selectExpr(
        "format_string('%04d', id) AS customer_id",
        "IF(id < 2000, 'ann lee', 'ann lea') AS name",
        "DATE'1900-01-01' AS date_of_birth",
    )
    pairs_df = materialize(
        find_similar_pairs(accounts_df).withColumn("task", spark_partition_id())
    )
    ordered_pairs_df = pairs_df.where("customer_id_a < customer_id_b").drop("task")
    assert pairs_df.count() == ordered_pairs_df.distinct().count() == 2002 * 2001 // 2
    assert (
        pairs_df.groupBy("task").count().agg(F.max("count")).first()[0]
        <= pairs_df.count() / 4
    )
