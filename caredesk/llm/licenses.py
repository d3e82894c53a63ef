"""Detect licenses in text using the Dice coefficient over word bigrams.

A license is usually a small part of a document, so templates are compared with passages. For the
bigram sets `P` of a passage and `T` of a template, Dice is `2 |P & T| / (|P| + |T|)`. To reach `d`,
both the overlap and `|P|` must be at least `|T| d / (2 - d)`, and `|P|` at most `|T| (2 - d) / d`.
The lower bound prunes nearly all document-template pairs, and the upper bound limits the passage
length. The scan runs in a single pass without a shuffle.

Texts are normalized to lowercased alphanumeric runs. Null and empty texts have no matches. Every
input row produces one output row, even if its id is null or duplicated. Other columns are ignored,
and empty input produces an empty result.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caredesk.llm.license_templates import TEMPLATES, LicenseTemplate
from caredesk.llm.words import map_texts, tokenize_normalized

RESULT_SCHEMA = """
    doc_id bigint,
    matches array<struct<license: string, terms: string, dice: double, start: int, end: int>>"""

_MAX_CELLS_PER_BATCH = 1 << 18
_EPSILON = 1e-9


class LicenseMatch(NamedTuple):
    """The best-matching passage for a template, spanning normalized words `start:end`."""

    license: str
    terms: str
    dice: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id` and `matches`, one per license, by descending Dice score.

    Each template contributes its best passage, with ties going to the earliest. Overlaps are
    resolved by highest Dice score, then longest passage, then license name.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice lies above 0 and at most at 1.")
    template_sets = [
        np.unique(grams)
        for grams in _hash_bigrams(pa.array([t.text for t in templates]))
    ]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *template_sets]))
    membership = np.array(
        [np.isin(vocabulary, grams) for grams in template_sets]
    ).reshape(-1, len(vocabulary))
    min_overlap = np.maximum(
        membership.sum(axis=1) * min_dice / (2 - min_dice) - _EPSILON, 1
    )

    def find_matches(bigrams: np.ndarray) -> list[LicenseMatch]:
        vocab_indices = np.searchsorted(vocabulary, bigrams) % len(vocabulary)
        shared_indices = np.unique(vocab_indices[vocabulary[vocab_indices] == bigrams])
        candidates = (
            LicenseMatch(
                *templates[i][:2],
                *find_best_passage(bigrams, template_sets[i], min_dice)
            )
            for i in np.flatnonzero(
                membership[:, shared_indices].sum(axis=1) >= min_overlap
            )
        )
        return _drop_overlapping_matches(
            [match for match in candidates if match.dice >= min_dice]
        )

    def scan_batch(batch):
        return batch["doc_id"], [
            find_matches(bigrams) for bigrams in _hash_bigrams(batch["text"])
        ]

    return map_texts(
        docs.selectExpr("bigint(doc_id)", "text"), scan_batch, RESULT_SCHEMA
    )


def find_best_passage(
    bigrams: np.ndarray, template: np.ndarray, min_dice: float
) -> tuple[float, int, int]:
    """Return the Dice score and word span of the passage that best matches a template's bigrams.

    An optimal passage starts with a template bigram, so only those start positions are checked.
    """
    max_length = int(len(template) * (2 - min_dice) / min_dice + _EPSILON)
    in_template = np.isin(bigrams, template)
    order = np.argsort(bigrams, kind="stable")
    is_duplicate = bigrams[order[1:]] == bigrams[order[:-1]]
    prev_occurrence = np.full(len(bigrams), -1)
    prev_occurrence[order[1:][is_duplicate]] = order[:-1][is_duplicate]

    best = (0.0, 0, 0)
    starts = np.flatnonzero(in_template)
    batch_size = max(_MAX_CELLS_PER_BATCH // max_length, 1)
    for offset in range(0, len(starts), batch_size):
        batch_starts = starts[offset : offset + batch_size, None]
        positions = batch_starts + np.arange(max_length)
        is_new = (positions < len(bigrams)) & (
            prev_occurrence.take(positions, mode="clip") < batch_starts
        )
        overlap = np.cumsum(is_new & in_template.take(positions, mode="clip"), axis=1)
        dice = 2 * overlap / (np.cumsum(is_new, axis=1) + len(template))
        row, column = np.unravel_index(dice.argmax(), dice.shape)
        if dice[row, column] > best[0]:
            best = (
                float(dice[row, column]),
                int(batch_starts[row, 0]),
                int(positions[row, column]) + 2,
            )
    return best


def _hash_bigrams(texts: pa.Array) -> list[np.ndarray]:
    """Return the bigram hashes of each text, in order."""
    words = tokenize_normalized(texts)
    grams = words.grams(range(2))
    return [
        grams[start : max(start, end - 1)]
        for start, end in pairwise(words.offsets.tolist())
    ]


def _drop_overlapping_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    selected: list[LicenseMatch] = []
    for match in sorted(matches, key=lambda m: (-m.dice, m.start - m.end, m)):
        if all(
            match.end <= other.start or other.end <= match.start for other in selected
        ):
            selected.append(match)
    best_by_license = {match.license: match for match in reversed(selected)}
    return [match for match in selected if match is best_by_license[match.license]]
