"""Recompression (Jeż, 2016): parse texts so that identical passages share their inner symbols.

Each round compresses runs of one symbol, then makes several passes compressing left/right symbol
pairs. A symbol's name is a hash of what it replaces, and its side (left or right) is a hash of its
name, so all tasks build the same grammar without sharing a dictionary.

Each symbol also tracks its context: the range of words it depends on. Wherever those words recur,
the same symbol is produced at the same relative position. A window of words can therefore select a
landmark from the symbols whose context it contains, and identical windows select the same one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from caredesk.llm.words import run_start_mask, splitmix64

NUM_ROUNDS = 2
PAIRINGS_PER_ROUND = 4
# Landmarks with at least this many words rarely match by chance, so longer ones rank no better.
DISTINCTIVE_WORD_COUNT = 7
WINDOWS_PER_BATCH = 1 << 16


class Symbols(NamedTuple):
    """One parse level. A symbol covers the words from its `start` up to the next symbol's.

    Its context is the inclusive word range `first_seen` to `last_seen`.
    """

    name: np.ndarray
    start: np.ndarray
    first_seen: np.ndarray
    last_seen: np.ndarray


def iter_parse_levels(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the word-level symbols, then the parse after each compression step.

    The sequence is padded with a sentinel at each end, so a symbol that depends on a sequence
    boundary has a context that extends out of bounds.
    """
    positions = np.arange(-1, len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(np.pad(word_hashes, 1), positions, positions, positions)
    yield symbols
    for step in range(NUM_ROUNDS * PAIRINGS_PER_ROUND):
        if step % PAIRINGS_PER_ROUND == 0:
            symbols = _compress_runs(symbols)
        symbols = _compress_pairs(symbols, step)
        yield symbols


def find_landmarks(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmark's hash and start position for the window starting at each word.

    A landmark is a pair of adjacent symbols at any level. Longer pairs are preferred, with ties
    broken by hash, so adjacent windows usually select the same one. Results are undefined for
    windows that extend past the end.
    """
    hashes = np.zeros(len(word_hashes), np.uint64)
    starts = np.zeros(len(word_hashes), np.int64)
    for i in range(0, len(word_hashes) - window_size + 1, WINDOWS_PER_BATCH):
        batch_hashes, batch_starts = _select_landmarks(
            word_hashes[i : i + WINDOWS_PER_BATCH + window_size - 1], window_size
        )
        hashes[i : i + len(batch_hashes)], starts[i : i + len(batch_hashes)] = (
            batch_hashes,
            batch_starts + i,
        )
    return hashes, starts


def _compress_runs(symbols: Symbols) -> Symbols:
    """Collapse each run of identical symbols. A run's boundaries depend on both its neighbours."""
    starts = np.flatnonzero(run_start_mask(symbols.name))
    lengths = np.diff(starts, append=len(symbols.name))
    hashes = symbols.name[starts]
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = _combine_hashes(hashes[runs], lengths[runs].view(np.uint64))
    return _build_next_level(symbols, hashes, starts, starts - 1, starts + lengths)


def _compress_pairs(symbols: Symbols, step: int) -> Symbols:
    """Merge adjacent left/right pairs. A symbol depends only on the neighbour it could pair with."""
    is_left = splitmix64(symbols.name, step).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    hashes = symbols.name[starts]
    pairs = np.flatnonzero(is_pair_start[starts])
    hashes[pairs] = _combine_hashes(hashes[pairs], symbols.name[starts[pairs] + 1])
    last = starts + is_left[starts]
    return _build_next_level(symbols, hashes, starts, last - 1, last)


def _build_next_level(
    previous: Symbols,
    hashes: np.ndarray,
    starts: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> Symbols:
    """Build symbols that begin at `starts` and depend on `first` to `last` in `previous`."""
    first_seen = previous.first_seen.take(first, mode="clip")
    return Symbols(
        hashes,
        previous.start[starts],
        first_seen,
        previous.last_seen.take(last, mode="clip"),
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(left) + right)


def _select_landmarks(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select a landmark for each full window in the sequence."""
    num_windows = len(word_hashes) - window_size + 1
    candidates = []
    for hashes, starts, first_seen, last_seen in iter_parse_levels(word_hashes):
        first_window = np.maximum(last_seen[1:] - window_size + 1, 0)
        last_window = np.minimum(first_seen[:-1], num_windows - 1)
        idx = np.flatnonzero(first_window <= last_window)
        lengths = starts[idx + 2] - starts[idx]
        candidates.append(
            (
                _combine_hashes(hashes[idx], hashes[idx + 1]),
                starts[idx],
                lengths,
                first_window[idx],
                last_window[idx],
            )
        )
    hashes, starts, lengths, first_window, last_window = map(
        np.concatenate, zip(*candidates)
    )
    length_penalty = np.maximum(DISTINCTIVE_WORD_COUNT - lengths, 0).astype(np.int64)
    rank = (
        length_penalty << 56
        | (hashes.view(np.int64) & 0xFFFFFF << 32)
        | np.arange(len(hashes))
    )
    best = _min_covering_rank(rank, first_window, last_window, num_windows) & 0xFFFFFFFF
    return hashes[best], starts[best]


def _min_covering_rank(
    rank: np.ndarray, first: np.ndarray, last: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum rank among the intervals `[first, last]` covering each position.

    Uses a reverse sparse table: each interval is stored as two power-of-two blocks, and each
    block's minimum is then pushed down to its halves.
    """
    levels = np.frexp(last - first + 1)[1].astype(np.int64) - 1
    blocks = np.full((levels.max() + 1, size), np.iinfo(np.int64).max)
    for start in (first, last + 1 - (1 << levels)):
        np.minimum.at(blocks.ravel(), levels * size + start, rank)
    for level in reversed(range(levels.max())):
        children = blocks[level]
        parents = blocks[level + 1]
        child_size = 1 << level
        np.minimum(children, parents, out=children)
        np.minimum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return blocks[0]
