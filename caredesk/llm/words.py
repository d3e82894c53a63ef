"""Split Arrow batches of texts into hashed words, without a Python object per word."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 512 * 1024

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, laid end to end.

    Text `i` owns the words `offsets[i]:offsets[i + 1]` and the bytes of `data` from
    `byte_offsets[i]`, which end in one added space. Words lie at `starts:ends` of `data`.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def grams(
        self, steps: Sequence[int], tokens: np.ndarray | None = None
    ) -> np.ndarray:
        """For each word, a hash of the words so many steps after it; past its text they are blank.

        `tokens` may give other values per word to hash in place of the words themselves.
        """
        total = len(self.hashes)
        remaining = self.remaining()
        padded = np.pad(self.hashes if tokens is None else tokens, (0, max(steps)))
        near_end = np.flatnonzero(remaining <= max(steps))
        grams = np.zeros(total, np.uint64)
        for step in steps:
            grams *= _GOLDEN_GAMMA
            grams += padded[step : step + total]
            outside = near_end[remaining[near_end] <= step]
            grams[outside] -= padded[outside + step]
        return splitmix64(grams)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Words as they stand between ASCII white space. A null text has none."""
    return _tokenize(texts, _NOT_SPACE)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Runs of letters and digits in lower case, whatever stands between them."""
    plain = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]+", " ")
    return _tokenize(pc.utf8_lower(plain), _ALPHANUMERIC)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A random-looking permutation of 64-bit numbers for each seed: SplitMix64's output step."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * int(_GOLDEN_GAMMA) % 2**64
    )
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start:start + count`, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where lists of the given lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a run of equal values."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def sort_and_deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in place and return the values and offsets without repeats."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    first = run_start_mask(values)
    first[offsets[offsets < len(values)]] = True
    return values[first], counts_to_offsets(first)[offsets]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every element of a list column. A null list has none."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy()


def text_slices(*columns: pa.Array) -> list[slice]:
    """Runs of rows with about `SLICE_BYTES`, which keep working arrays small. No text is cut."""
    sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(int) for texts in columns
    )
    cuts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // SLICE_BYTES)).tolist()
    return [slice(start, end) for start, end in pairwise([*cuts, len(sizes)])]


def map_texts(
    rows: DataFrame, columns_of: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Turn each of the `text_slices` of the rows into the columns of `schema`, of any length."""
    struct = StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(
                *(c for c in batch.columns if c.type == batch["text"].type)
            ):
                yield pa.RecordBatch.from_arrays(
                    list(columns_of(batch[part])), schema=arrow
                )

    return rows.mapInArrow(run, struct)


def _tokenize(texts: pa.Array, in_word: np.ndarray) -> TokenizedTexts:
    spaced = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    byte_offsets = counts_to_offsets(pc.binary_length(spaced).to_numpy())
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8, byte_offsets[-1])
    edges = np.flatnonzero(np.diff(in_word.take(data), prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    offsets = np.searchsorted(starts, byte_offsets)
    return TokenizedTexts(
        data,
        byte_offsets,
        starts,
        ends,
        offsets,
        _hash_byte_ranges(data, starts, ends - starts),
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash stretches of bytes, eight bytes at a time."""
    eights = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = splitmix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    word = np.repeat(long, counts)
    skipped = 8 * concat_ranges(np.ones_like(counts), counts)
    pieces = (
        eights[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    np.add.at(hashes, word, splitmix64(splitmix64(pieces) + skipped.view(np.uint64)))
    return splitmix64(hashes + lengths.view(np.uint64))
