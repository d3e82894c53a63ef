import random
import re
from collections import defaultdict

import pytest

from caredesk.llm.corpus import read_corpus_table
from caredesk.llm.decontamination import (
    OverlapConfig,
    flag_contamination,
    decontaminate,
)
from caredesk.llm.queries import benchmark_leaks
from caredesk.session import create_local_df
from tests.llm.support import (
    make_docs_df,
    mutate_words,
    edge_case_rows,
    random_words,
    texts_by_id,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def normalize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def is_contaminated(words: list[str], item: list[str]) -> bool:
    """Return whether 11 words, or all of an 8- to 10-word item, align within a 13-word window."""
    item_positions = defaultdict(list)
    matches_by_offset = defaultdict(list)
    for pos, word in enumerate(item):
        item_positions[word].append(pos)
    for pos, word in enumerate(words):
        for item_pos in item_positions.get(word, ()):
            matches_by_offset[pos - item_pos].append(pos)
    min_matches = min(11, len(item))
    spans = (
        b - a
        for matches in matches_by_offset.values()
        for a, b in zip(matches, matches[min_matches - 1 :])
    )
    return len(item) >= 8 and any(span < 13 for span in spans)


def test_substitutions_boundaries_and_edge_cases_match_brute_force(
    spark, no_broadcasts
):
    rng = random.Random(5)
    items = [random_words(rng, count) for count in (5, 8, 10, 11, 12, 13, 14, 25, 40)]
    rows = edge_case_rows()
    for doc_id in range(400):
        item = rng.choice(items)
        excerpt = mutate_words(rng, item, rng.randrange(len(item) // 3 + 1))[
            rng.choice([0, 0, 1, 3]) :
        ]
        words = (
            random_words(rng, rng.choice([0, 1, 20]))
            + excerpt
            + random_words(rng, rng.choice([0, 20]))
        )
        rows.append((doc_id, rng.choice([" ", ",\n", "” "]).join(words).upper()))
    item_rows = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    result_df = flag_contamination(
        make_docs_df(spark, rows),
        make_benchmark_df(spark, [*item_rows * 2, (90, None), (91, "")]),
    )
    expected = []
    for doc_id, text in texts_by_id(rows).items():
        words = normalize_words(text)
        matched_ids = [
            item_id
            for item_id, item in enumerate(items)
            if is_contaminated(words, item)
        ]
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                len(matched_ids),
                min(matched_ids, default=None),
            )
        )
    assert 100 < sum(row[1] for row in expected) < 300
    assert sorted(map(tuple, result_df.collect())) == expected


def test_decontaminate_keeps_clean_rows_with_all_columns(spark):
    item = " ".join(random_words(random.Random(6), 15))
    docs = make_docs_df(
        spark,
        [(1, f"so {item}."), (1, "same id"), (2, "clean"), (3, None), (None, item)],
    )
    clean_df = decontaminate(docs, make_benchmark_df(spark, [(None, item)]))
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_empty_tables(spark):
    docs = make_docs_df(spark, [(1, "a b c d e f g h i")])
    benchmark_df = make_benchmark_df(spark, [(1, "a b c " * 9)])
    assert flag_contamination(docs, benchmark_df.limit(0)).collect() == [
        (1, False, 0, None)
    ]
    assert flag_contamination(docs.limit(0), benchmark_df).collect() == []


def test_rejects_masks_that_could_miss_contamination():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapConfig(masks=("11111111",))


def test_flags_contaminated_documents_in_sample_corpus(spark, sample_dir):
    docs, benchmark_df = (
        read_corpus_table(spark, sample_dir, t) for t in ("documents", "benchmark")
    )
    items = [normalize_words(row.text) for row in benchmark_df.collect()]
    words_by_id = {doc.doc_id: normalize_words(doc.text) for doc in docs.collect()}
    expected = {
        doc_id: any(is_contaminated(words, item) for item in items)
        for doc_id, words in words_by_id.items()
    }
    assert any(expected.values())
    assert (
        dict(benchmark_leaks(spark, sample_dir)["doc_id", "contaminated"].collect())
        == expected
    )
