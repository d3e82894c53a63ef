"""Deduplicate repeated passages using recompression, keeping only the first occurrence.

There are three stages. Each aggregates by key before and after its shuffle, so a passage present in
a third of all documents does not cause skew:

1. Recompress the texts and select a landmark for each window of words: a high-level symbol shared
   by identical windows (see `recompression`). Adjacent windows usually select the same one. If a
   landmark is selected at only one position in the corpus, all its windows are unique.
2. Hash the full contents of the windows with shared landmarks, and find the first occurrence of
   each hash.
3. Remove the words covered by all later occurrences.

Exact duplicates of an earlier text consist entirely of repeats and skip the first two stages.

Words are split on ASCII whitespace and compared without normalisation. Null text has no words and
is returned as an empty string. Rows are deduplicated by `doc_id`, keeping the maximum text, and
rows with a null id are dropped. Extra columns are ignored, and empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, min_by, sha2, unhex

from caredesk.llm.corpus import deduplicate_by_doc_id
from caredesk.llm.recompression import find_landmarks
from caredesk.llm.words import (
    TokenizedTexts,
    to_list_array,
    run_start_mask,
    flatten_lists,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    tokenize_whitespace,
)

RESULT_SCHEMA = """
    doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>"""


def remove_repeats(docs: DataFrame, window_size: int = 20) -> DataFrame:
    """Remove from `(doc_id, text)` every word covered by a window that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start position. Windows are matched against the
    original input. Returns `RESULT_SCHEMA`: `text` is the remaining text with its whitespace
    preserved, and `removed` lists the removed spans as zero-based, end-exclusive word offsets.
    """
    if window_size < 2:
        raise ValueError("A window has at least two words.")
    texts = deduplicate_by_doc_id(docs.selectExpr("bigint(doc_id)", "text"))
    first_ids = texts.groupBy(unhex(sha2("text", 256))).agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_texts = texts.join(first_ids, "doc_id", "left_semi")
    unique_windows = _find_unique_windows(distinct_texts, window_size)
    first_occurrences = _find_first_occurrences(
        distinct_texts.join(unique_windows, "doc_id", "left"), window_size
    )
    annotated = texts.join(unique_windows, "doc_id", "left").join(
        first_occurrences, "doc_id", "left"
    )
    return map_texts(
        annotated,
        lambda batch: _remove_repeats_from_batch(batch, window_size),
        RESULT_SCHEMA,
    )


def _find_unique_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each document's runs of windows whose landmark is selected nowhere else.

    Each run is encoded as one integer, `first_window * window_size + count`.
    """

    def extract_landmark_runs(batch):
        words = tokenize_whitespace(batch["text"])
        hashes, positions = find_landmarks(words.hashes, window_size)
        full_windows = np.flatnonzero(words.remaining() >= window_size)
        run_starts = np.flatnonzero(
            run_start_mask(hashes[full_windows])
            | run_start_mask(positions[full_windows])
        )
        first_windows = full_windows[run_starts]
        counts = np.diff(run_starts, append=len(full_windows))
        rows = words.owners()[first_windows]
        encoded_runs = (first_windows - words.offsets[rows]) * window_size + counts
        return (
            hashes[first_windows].view(np.int64),
            batch["doc_id"].to_numpy()[rows],
            encoded_runs,
        )

    return (
        map_texts(
            texts, extract_landmark_runs, "landmark bigint, doc_id bigint, run bigint"
        )
        .groupBy("landmark")
        .agg(
            *map(
                expr, ("count(1) AS places", "min(doc_id) AS doc_id", "min(run) AS run")
            )
        )
        .where("places = 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("run").alias("cleared"))
    )


def _candidate_window_mask(
    batch: pa.RecordBatch, words: TokenizedTexts, window_size: int
) -> np.ndarray:
    """Return a mask of the words that start a full window not already known to be unique."""
    is_candidate = words.remaining() >= window_size
    rows, runs = flatten_lists(batch["cleared"])
    is_candidate[
        concat_ranges(words.offsets[rows] + runs // window_size, runs % window_size)
    ] = False
    return is_candidate


def _find_first_occurrences(texts: DataFrame, window_size: int) -> DataFrame:
    """Return, per document, the start offsets of candidate windows with no earlier occurrence."""

    def hash_windows(batch):
        words = tokenize_whitespace(batch["text"])
        starts = np.flatnonzero(_candidate_window_mask(batch, words, window_size))
        hashes, rows = words.grams(range(window_size))[starts], words.owners()[starts]
        first_in_text = np.sort(
            np.unique(hashes + splitmix64(rows), return_index=True)[1]
        )
        hashes, rows, starts = (
            column[first_in_text] for column in (hashes, rows, starts)
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        return hashes.view(np.int64), doc_ids, starts - words.offsets[rows]

    return (
        map_texts(texts, hash_windows, "name bigint, doc_id bigint, start bigint")
        .groupBy("name")
        .agg(F.min("doc_id").alias("doc_id"), min_by("start", "doc_id").alias("start"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("earliest"))
    )


def _remove_repeats_from_batch(batch: pa.RecordBatch, window_size: int) -> tuple:
    words = tokenize_whitespace(batch["text"])
    is_repeat = _candidate_window_mask(batch, words, window_size)
    rows, starts = flatten_lists(batch["earliest"])
    is_repeat[words.offsets[rows] + starts] = False

    starts = np.flatnonzero(is_repeat)
    rows = words.owners()[starts]
    is_new_span = run_start_mask(rows) | (np.diff(starts, prepend=0) > window_size)
    span_starts = starts[is_new_span]
    span_ends = starts[np.roll(is_new_span, -1)] + window_size
    rows = rows[is_new_span]
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    text_starts = words.offsets[rows]
    spans = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
    )
    n_removed = np.diff(counts_to_offsets(span_ends - span_starts)[span_offsets])
    texts = _remove_byte_ranges(
        words, words.starts[span_starts], words.ends[span_ends - 1], span_offsets
    )
    return (
        batch["doc_id"],
        texts,
        words.counts,
        n_removed,
        to_list_array(spans, span_offsets),
    )


def _remove_byte_ranges(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Remove the byte ranges `starts:ends`; `span_offsets` delimits each text's ranges."""
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    keep_mask[words.byte_offsets[1:] - 1] = False
    offsets = (
        words.byte_offsets
        - np.arange(len(span_offsets))
        - counts_to_offsets(ends - starts)[span_offsets]
    )
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        words.data[keep_mask]
    )
    return pa.StringArray.from_buffers(len(span_offsets) - 1, *buffers)
