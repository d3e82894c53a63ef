"""Detect benchmark contamination in training documents using spaced-seed hashing.

A seed is a hash of the words selected by a mask such as `1110100111`, where zeros mark positions
that may differ. Document seeds are joined with benchmark seeds, and each hit is verified by
comparing the surrounding words. A fixed-size bitset filters out most document seeds before the
join; a larger benchmark only increases its false positive rate.

Words are lowercased alphanumeric runs, so matching ignores case, punctuation and line breaks. Null
and empty texts never match, nor do items shorter than the shortest mask, which are too short to
indicate contamination. Rows with the same `doc_id` count as one document, which is contaminated if
any of its rows is. Rows with a null id are dropped and other columns are ignored. With an empty
benchmark all documents are clean, and an empty corpus produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_count,
    col,
    explode,
    expr,
    least,
    lit,
    shiftright,
    zip_with,
)

from caredesk.llm.words import (
    TokenizedTexts,
    to_list_array,
    map_texts,
    tokenize_normalized,
)
from caredesk.operators.lookup import lookup_join
from caredesk.storage.scratch import materialize

FILTER_BITS = 26


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: `window` aligned words with at most `substitutions` mismatches.

    An item shorter than the required number of matching words must match in full. The masks must
    be lossless: for any substitution positions, some mask fits in the window and avoids them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111111", "111010111", "1110100111", "1100111011")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.steps
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {mismatches}."
                )

    @property
    def steps(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find verified hits of benchmark items `(item_id, text)` in documents `(doc_id, text)`.

    Returns `doc_id`, `word` (the seed's start position), `item_id` and `agreeing` (the maximum
    number of matching words in a window around the seed). A passage shared by several items is
    attributed to the smallest item id.
    """
    item_seeds = _extract_seeds(
        benchmark.selectExpr("bigint(item_id) AS id", "text"), overlap, outside=-1
    )
    min_matches = least("n_words", lit(overlap.window - overlap.substitutions))
    seed_index = materialize(
        item_seeds.groupBy(
            "seed", col("context").alias("item_context"), min_matches.alias("needed")
        ).agg(F.min("id").alias("item_id"))
    )
    texts = docs.selectExpr("bigint(doc_id) AS id", "text")
    doc_seeds = materialize(
        _extract_seeds(
            texts, overlap, outside=-2, wanted=_build_seed_filter(seed_index)
        )
    )
    candidates = lookup_join(
        doc_seeds, seed_index, "seed", spread_by=["id", "word"], how="inner"
    )
    # Bit `i` of `match_bits` is set if the contexts match at the `i`-th word from the end. The
    # explode stops the optimizer from inlining that comparison into the filter for each window.
    match_flags = zip_with(
        "context", "item_context", lambda x, y: (x == y).cast("bigint")
    )
    match_bits = aggregate(
        match_flags, lit(0).cast("bigint"), lambda acc, bit: 2 * acc + bit
    )
    window_counts = (
        bit_count(shiftright("same", shift).bitwiseAND(2**overlap.window - 1))
        for shift in range(overlap.lead + 1)
    )
    return (
        candidates.withColumn("same", explode(array(match_bits)))
        .withColumn("agreeing", array_max(array(*window_counts)))
        .where("agreeing >= needed")
        .selectExpr("id AS doc_id", "word", "item_id", "agreeing")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document's `contaminated` flag, `n_items` matched and smallest `item_id`."""
    matches = (
        find_verified_hits(docs, benchmark, overlap)
        .select("doc_id", "item_id")
        .distinct()
    )
    all_docs = docs.selectExpr("bigint(doc_id)", "NULL AS item_id", "0L AS leak")
    return (
        all_docs.unionByName(matches.withColumn("leak", lit(1)))
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.sum("leak").alias("n_items"), F.min("item_id").alias("item_id"))
        .selectExpr("doc_id", "n_items > 0 AS contaminated", "n_items", "item_id")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of uncontaminated documents, preserving all columns."""
    contaminated_ids = materialize(
        find_verified_hits(docs, benchmark, overlap).select("doc_id").distinct()
    )
    valid_docs = docs.where("doc_id IS NOT NULL")
    return valid_docs.join(
        contaminated_ids,
        valid_docs["doc_id"] == contaminated_ids["doc_id"],
        "left_anti",
    )


def _extract_seeds(
    texts: DataFrame,
    overlap: OverlapConfig,
    outside: int,
    wanted: Broadcast | None = None,
) -> DataFrame:
    """Extract seeds from `(id, text)` for every mask, with hashes of the surrounding words.

    Out-of-bounds positions are padded with `outside`, a sentinel that never equals a word hash.
    """
    context_offsets = np.arange(-overlap.lead, overlap.window, dtype=np.int32)
    mask_offsets = overlap.steps

    def iter_seeds(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        remaining = words.remaining()
        for mask_idx, offsets in enumerate(mask_offsets):
            seeds = words.grams(offsets).view(np.int64) ^ mask_idx
            is_candidate = remaining > offsets[-1]
            if wanted:
                slots = seeds & 2**FILTER_BITS - 1
                is_candidate &= (wanted.value[slots >> 6] >> (slots & 63) & 1).astype(
                    bool
                )
            yield np.flatnonzero(is_candidate), seeds[is_candidate]

    def extract_batch(batch):
        words = tokenize_normalized(batch["text"])
        starts, seeds = map(np.concatenate, zip(*iter_seeds(words)))
        row_indices = words.owners()[starts]
        positions = starts - words.offsets[row_indices]
        n_words = words.counts[row_indices]
        truncated_hashes = (words.hashes >> np.uint64(33)).astype(np.int32)
        context = np.empty((len(starts), len(context_offsets)), np.int32)
        for column, offset in enumerate(context_offsets):
            in_bounds = (positions + offset >= 0) & (positions + offset < n_words)
            context[:, column] = np.where(
                in_bounds, truncated_hashes.take(starts + offset, mode="clip"), outside
            )
        contexts = to_list_array(
            context.ravel(), np.arange(len(starts) + 1) * len(context_offsets)
        )
        return batch["id"].take(row_indices), positions, n_words, seeds, contexts

    schema = "id bigint, word bigint, n_words bigint, seed bigint, context array<int>"
    return map_texts(texts, extract_batch, schema)


def _build_seed_filter(seed_index: DataFrame) -> Broadcast:
    """Build and broadcast a bitset of `2 ** FILTER_BITS` bits, indexed by each seed's low bits."""
    slots = seed_index.select(
        col("seed").bitwiseAND(2**FILTER_BITS - 1).cast("int").alias("slot")
    )
    blocks = slots.groupBy(expr("slot >> 6 AS cell")).agg(
        expr("bit_or(shiftleft(1L, slot & 63)) AS bits")
    )
    block_table = blocks.toArrow()
    bitset = np.zeros(2**FILTER_BITS // 64, np.int64)
    bitset[block_table["cell"].to_numpy()] = block_table["bits"].to_numpy()
    return seed_index.sparkSession.sparkContext.broadcast(bitset)
