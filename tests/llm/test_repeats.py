import hashlib
import random

import numpy as np
import pytest

from caredesk.llm.corpus import read_corpus_table
from caredesk.llm.queries import repeated_passages
from caredesk.llm.recompression import find_landmarks, iter_parse_levels
from caredesk.llm.repeats import remove_repeats
from caredesk.llm.words import run_start_mask, splitmix64
from tests.llm.support import (
    make_docs_df,
    edge_case_rows,
    get_executed_plan,
    random_words,
    texts_by_id,
    split_words,
)


def brute_force_removal_masks(
    texts: dict[int, str], window: int
) -> dict[int, list[bool]]:
    """Return a mask for each document marking the words to remove as repeats."""
    seen, masks = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        masks[doc_id] = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                masks[doc_id][start : start + window] = [True] * window
            seen.add(ngram)
    return masks


def kept_words(text: str, removal_mask: list[bool]) -> list[str]:
    return [
        word
        for word, is_removed in zip(split_words(text), removal_mask, strict=True)
        if not is_removed
    ]


@pytest.mark.parametrize("alphabet, window", [(1, 5), (2, 2), (2, 14), (3, 8), (5, 6)])
def test_identical_windows_select_same_landmark_at_any_offset(alphabet, window):
    words = np.random.default_rng(0).integers(0, alphabet, 70_000)
    landmark_ids, landmark_starts = find_landmarks(splitmix64(words), window)
    landmark_by_window = {}
    for offset in range(len(words) - window + 1):
        landmark = landmark_ids[offset], landmark_starts[offset] - offset
        assert (
            landmark_by_window.setdefault(
                words[offset : offset + window].tobytes(), landmark
            )
            == landmark
        )


def test_parse_levels_shrink_and_landmarks_are_sparse():
    word_hashes = splitmix64(np.arange(20_000))
    *_, top_level = iter_parse_levels(word_hashes)
    assert len(top_level.name) < len(word_hashes) / 5
    assert run_start_mask(find_landmarks(word_hashes, 20)[0]).mean() < 0.25


@pytest.mark.parametrize("window", [3, 20])
def test_runs_periodic_text_and_edge_cases_match_brute_force(
    spark, no_broadcasts, window
):
    rng = random.Random(4)
    passages = [random_words(rng, count) for count in (19, 20, 21, 55)]
    passages += [
        ["la"] * 19,
        ["la"] * 45,
        ["tick", "tock"] * 17,
        random_words(rng, 7) * 6,
    ]
    rows = edge_case_rows()
    for doc_id in rng.sample(range(1000), 150):
        segments = [
            rng.choice([*passages, random_words(rng, 9), random_words(rng, 40, 2)])
            for _ in range(4)
        ]
        words = [word for segment in segments for word in segment[rng.randrange(2) :]]
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words),
            )
        )
    texts = texts_by_id(rows)
    expected_masks = brute_force_removal_masks(texts, window)
    result = remove_repeats(make_docs_df(spark, rows), window).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        removal_mask = expected_masks[row.doc_id]
        assert split_words(row.text) == kept_words(texts[row.doc_id], removal_mask)
        assert (row.n_words, row.n_removed) == (len(removal_mask), sum(removal_mask))
        assert [i for span in row.removed for i in range(*span)] == list(
            np.flatnonzero(removal_mask)
        )
        assert row.n_removed or row.text == texts[row.doc_id]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_docs_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force_with_one_scan(
    spark, sample_dir, no_broadcasts
):
    texts = texts_by_id(read_corpus_table(spark, sample_dir, "documents").collect())
    expected = []
    for doc_id, removal_mask in brute_force_removal_masks(texts, 20).items():
        deduped_bytes = " ".join(kept_words(texts[doc_id], removal_mask)).encode()
        expected.append(
            (
                doc_id,
                len(removal_mask),
                sum(removal_mask),
                hashlib.sha256(deduped_bytes).hexdigest(),
            )
        )
    result_df = repeated_passages(spark, sample_dir)
    assert sorted(map(tuple, result_df.collect())) == expected
    assert (
        get_executed_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
