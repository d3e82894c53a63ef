import random
from collections import Counter
from fractions import Fraction

import pytest

from caredesk.llm.mixing import cyclic_weights, named_weights, plan_mixture
from tests.llm.support import make_docs_df, edge_case_rows, texts_by_id, split_words

SOURCES = ["hot"] * 12 + ["B", "a", "a", "é", "", "z", "z", None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    random_rows = [
        (doc_id, "w " * rng.randint(1, 30), rng.choice(SOURCES))
        for doc_id in range(1500)
    ]
    edge_cases = [(*row, "hot") for row in edge_case_rows() if row[0] != -5]
    return (
        random_rows
        + edge_cases
        + [(-20, None, "wordless"), (-21, "few words", "0 tiny")]
    )


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return plan_mixture(
        make_docs_df(spark, rows, ", source string"), cyclic_weights([5, 2, 1])
    )


def expected_allocation(sizes: dict, weights: dict, budget: int) -> dict:
    """Allocate the budget by weight, cap sources at 3x their size and redistribute the excess."""
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = Fraction(
            budget - sum(targets.values()), sum(weights[s] for s in remaining)
        )
        capped = {
            s: 3 * sizes[s] for s in remaining if scale * weights[s] > 3 * sizes[s]
        }
        targets |= capped or {s: scale * weights[s] for s in remaining}
    return targets


def test_sources_reach_their_capped_targets(mixture, rows):
    usage = mixture.usage().collect()
    assert {row.doc_id: row.size for row in usage} == {
        doc_id: len(split_words(text)) for doc_id, text in texts_by_id(rows).items()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = expected_allocation(sizes, weights, sizes.total())
    assert targets["0 tiny"] == 6
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert abs(sampled_sizes[row.source] - row.target) <= 30
    assert abs(sampled_sizes.total() - sizes.total()) <= 15


def test_every_stream_prefix_matches_target_mixture(mixture):
    joined_df = mixture.stream.join(mixture.documents.drop("size"), "doc_id")
    stream = joined_df.sort("position").collect()
    assert [row.position for row in stream] == list(range(len(stream)))
    assert [row.finish_time for row in stream] == sorted(
        row.finish_time for row in stream
    )
    cumulative_sizes = Counter()
    for row in stream:
        cumulative_sizes[row.source] += row.size
        assert row.finish_time == pytest.approx(
            cumulative_sizes[row.source] / row.target
        )


def test_mixture_is_independent_of_input_order_and_partitioning(
    spark, mixture, rows, no_broadcasts
):
    docs = make_docs_df(spark, rows[::-1], ", source string").repartition(5)
    rerun = plan_mixture(docs, cyclic_weights([5, 2, 1]))
    assert sorted(rerun.stream.collect()) == sorted(mixture.stream.collect())


def test_apply_repeats_rows_with_all_columns(spark, mixture, rows):
    docs = make_docs_df(spark, rows, ", source string")
    mixed_df = mixture.apply(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in mixture.stream.collect()
    )


def test_named_weights_with_budget_exceeding_available_data(spark):
    rows = [(*row, "kept") for row in edge_case_rows()] + [(1, "not wanted", "other")]
    docs = make_docs_df(spark, rows, ", source string")
    usage_df = plan_mixture(
        docs, named_weights({"kept": 1}), budget_share=9, max_epochs=2
    ).usage()
    assert all(
        row.taken == 2 * row.size * (row.source == "kept") for row in usage_df.collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mixture(spark, rows):
    usage_df = plan_mixture(
        make_docs_df(spark, rows, ", source string"), cyclic_weights([1])
    ).usage()
    assert [(row.target, row.taken) for row in usage_df.collect()] == [(0.0, 0)] * len(
        rows
    )


def test_in_order_returns_documents_in_stream_order(spark, mixture, rows):
    docs = make_docs_df(spark, rows, ", source string").withColumnRenamed(
        "slot", "position"
    )
    ordered_df = mixture.in_order(docs)
    texts = texts_by_id(rows)
    assert ordered_df.columns == docs.columns
    assert [
        (row.position, row.doc_id, row.text) for row in ordered_df.collect()
    ] == sorted(
        (row.position, row.doc_id, texts[row.doc_id])
        for row in mixture.stream.collect()
    )
