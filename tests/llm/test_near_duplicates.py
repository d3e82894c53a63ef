import random
from collections import Counter, defaultdict

import pytest

from caredesk.llm import near_duplicates as module
from caredesk.llm.corpus import read_corpus_table
from caredesk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from caredesk.llm.queries import near_duplicates
from tests.llm.support import (
    make_docs_df,
    mutate_words,
    edge_case_rows,
    random_words,
    texts_by_id,
    split_words,
)


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    shingle_sets, inverted_index, component = {}, defaultdict(list), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text.encode().lower().decode())
        starts = range(max(len(words) - 4, bool(words)))
        shingle_sets[doc_id] = shingles = {
            tuple(words[start : start + 5]) for start in starts
        }
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        matched_roots = {
            component[other_id]
            for other_id, overlap in overlaps.items()
            if 100 * overlap
            >= 75 * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        }
        component[doc_id] = new_root = min(matched_roots, default=doc_id)
        component |= {
            other_id: new_root
            for other_id, root in component.items()
            if root in matched_roots
        }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (n, len(shingle_sets[n]), component[n], component[n] == n)
        for n in sorted(shingle_sets)
    ]


def groups(spark, rows) -> list[tuple]:
    return sorted(
        map(
            tuple,
            find_near_duplicate_groups(make_docs_df(spark, rows))
            .drop("row_hash")
            .collect(),
        )
    )


def test_chains_dense_clusters_ties_and_edge_cases_match_brute_force(
    spark, no_broadcasts
):
    rng = random.Random(2)
    base = random_words(rng, 100)
    chain = [random_words(rng, 120)]
    boundary = random_words(rng, 44)
    for _ in range(12):
        chain.append(mutate_words(rng, chain[-1], 3))
    cluster = [mutate_words(rng, base, rng.randint(1, 4)) for _ in range(150)]
    texts = [
        *chain,
        *cluster,
        boundary,
        boundary[:34],
        boundary[11:],
        ["Short", "ONE"],
        ["short", "one"],
    ]
    texts += [["É"], ["é"], ["a"] * 4, ["a"] * 5, ["a"] * 50, *[chain[0]] * 100]
    rng.shuffle(texts)
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + edge_case_rows()
    assert groups(spark, rows) == brute_force_clusters(texts_by_id(rows))


def test_shared_passage_and_dense_cluster_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(3)
    passage = random_words(rng, 60)
    base = random_words(rng, 150)
    texts = [passage + random_words(rng, rng.randint(1, 60)) for _ in range(400)]
    texts += [mutate_words(rng, base, 1) for _ in range(400)]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    pair_counts = []
    original_confirmed = module._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(module, "_confirmed", confirmed_spy)
    assert groups(spark, rows) == brute_force_clusters(texts_by_id(rows))
    assert sum(pair_counts) < 10 * len(rows)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = make_docs_df(
        spark, [(3, "a b"), (1, "A  b"), (1, "A  b"), (2, None), (4, None), (None, "c")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "A  b"),
        (2, None),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert groups(spark, []) == []


def test_miss_probability_at_threshold_is_negligible():
    assert SimilarityConfig().miss_probability(0.75) == pytest.approx(1.8e-6, rel=0.05)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = texts_by_id(read_corpus_table(spark, sample_dir, "documents").collect())
    assert sorted(
        map(tuple, near_duplicates(spark, sample_dir).collect())
    ) == brute_force_clusters(texts)
