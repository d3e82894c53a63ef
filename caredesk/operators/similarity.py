"""Find texts within an edit distance of two without comparing all pairs.

Split the shorter text of a pair into segments. Two edits affect at most two segments, so the
substrings before, between and after those two appear unchanged in the other text: as its prefix,
as a middle part shifted by at most one position, and as its suffix. Every text emits a signature
(a hash of these substrings) for each pair of segments, and only texts that share a signature are
compared. No pair is missed, and the number of signatures does not grow with text length.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from caredesk.operators.lookup import lookup_join

MAX_EDITS = 2

# More segments mean more signatures per text, but each covers more of the text and so produces
# fewer false positives. The trade-off is only worthwhile in large blocks.
SEGMENTS_BY_MIN_BLOCK_SIZE = {0: 3, 10_000: 5, 200_000: 6, 2_000_000: 8}


def near_texts(
    df: DataFrame, tiers: Mapping[int, int] = SEGMENTS_BY_MIN_BLOCK_SIZE
) -> DataFrame:
    """Find pairs of texts within each block that are one or two edits apart.

    Takes distinct rows `(block, text)` and returns `(block, text_a, text_b, distance)`, with
    each unordered pair once. `tiers` maps minimum block sizes to segment counts and affects
    only performance.
    """
    tier_cases = " ".join(
        f"WHEN count >= {size} THEN {tiers[size]}L" for size in sorted(tiers)[::-1]
    )
    block_sizes = df.groupBy("block").count().where("count > 1")
    df = lookup_join(df, block_sizes, "block", ["text"], "inner").selectExpr(
        "block", "text", "length(text) AS size", f"CASE {tier_cases} END AS pieces"
    )
    shorter_df = _build_signatures(df, "a", tiers.values(), growths=[0], moves=[0])
    longer_df = _build_signatures(
        df, "b", tiers.values(), growths=[0, 1, 2], moves=[-1, 0, 1]
    )
    # Spark's size estimate ignores the row explosion, so hint a merge join to prevent a broadcast.
    return (
        longer_df.join(shorter_df.hint("merge"), ["signature", "block"])
        .where("size_a < size_b OR (size_a = size_b AND text_a < text_b)")
        .selectExpr(
            "block",
            "text_a",
            "text_b",
            f"levenshtein(text_a, text_b, {MAX_EDITS}) AS distance",
        )
        .where("distance > 0")
        .distinct()
    )


def _build_signatures(
    df: DataFrame,
    side: str,
    segment_counts: Iterable[int],
    growths: Sequence[int],
    moves: Sequence[int],
) -> DataFrame:
    """Hash the unedited substrings, assuming a text is `growth` characters longer than its match."""
    pattern_cases = " ".join(
        f"WHEN {n} THEN {_edit_patterns_sql(n, growths, moves)}" for n in segment_counts
    )

    def segment_offset(segment: str) -> str:
        return f"CAST((size - growth) * ({segment}) div pieces AS INT)"

    prefix = f"left(text, {segment_offset('first')})"
    middle = (
        f"substr(text, {segment_offset('first + 1')} + move + 1, "
        f"{segment_offset('second')} - {segment_offset('first + 1')})"
    )
    suffix = f"substr(text, {segment_offset('second + 1')} + growth + 1)"
    return (
        df.selectExpr("*", f"inline(CASE pieces {pattern_cases} END)")
        .where("growth <= size")
        .selectExpr(
            f"xxhash64(block, size - growth, first, second, {prefix}, {middle}, {suffix})"
            " AS signature",
            "block",
            f"text AS text_{side}",
            f"size AS size_{side}",
        )
    )


def _edit_patterns_sql(
    num_segments: int, growths: Sequence[int], moves: Sequence[int]
) -> str:
    """Build a SQL array of the ways two edits can be distributed over two segments.

    Adjacent segments have no middle substring, and also cover two edits within one segment.
    Otherwise each segment has one edit: the first shifts the middle substring, and the second
    accounts for the remaining length difference.
    """
    patterns = [
        {"first": first, "second": second, "growth": growth, "move": move}
        for first, second in combinations(range(num_segments), 2)
        for growth in growths
        for move in moves
        if (move == 0 if second == first + 1 else abs(growth - move) <= 1)
    ]
    schema = "array<struct<first: int, second: int, growth: int, move: int>>"
    return f"from_json('{json.dumps(patterns)}', '{schema}')"
