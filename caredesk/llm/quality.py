"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features: word n-grams, word shape n-grams (`Aa.` for a
capitalised word with a full stop), and repetition indicators. Each feature is scaled by its
log-count ratio between good and bad texts, and a linear model with hinge loss is fitted by dual
coordinate descent (Hsieh et al., 2008). Training uses a bounded sample of labelled rows. Scoring
reads each text in full, depends only on the text, and needs no shuffle.

Null text is scored as empty text. Labels other than 0 and 1 are ignored, an id with conflicting
labels counts as bad, and examples are deduplicated by id. If either class has no examples, as with
empty tables, every score is 0.5. Scoring returns one result per row, regardless of its id and other
columns.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    pmod,
    size,
    sqrt,
    xxhash64,
)

from caredesk.llm.corpus import deduplicate_by_doc_id
from caredesk.llm.words import (
    TokenizedTexts,
    to_list_array,
    run_start_mask,
    flatten_lists,
    map_texts,
    counts_to_offsets,
    splitmix64,
    tokenize_whitespace,
    text_slices,
)
from caredesk.storage.scratch import materialize_with_metrics

_FEATURE_BITS = 32
_LONG_WORD_THRESHOLD = 4


def _byte_class(byte: int) -> int:
    """Map letters and digits to `a`, `A` or `0`, and non-ASCII bytes to `a`; keep other bytes."""
    char = chr(byte)
    if byte > 127 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.int64)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    At most `max_examples` labelled documents are sampled by id hash. The model keeps up to
    `max_features` n-grams with the highest z-scores, each at least `min_z`. The solver holds about
    `max_entries` nonzero entries; examples are downsampled if they exceed that. `cost` is the
    weight of the hinge loss.
    """

    max_examples: int = 20_000
    max_features: int = 50_000
    max_entries: int = 5_000_000
    min_z: float = 4.0
    cost: float = 1.0
    max_epochs: int = 40
    tolerance: float = 0.05


class SparseExample(NamedTuple):
    """A training example: label (`sign`, 1 or -1), indices (`places`) and values (`vector`)."""

    sign: int
    places: np.ndarray
    vector: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Sorted n-gram hashes with their log-count `ratios` and fitted `weights`."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return a quality score from 0 to 1, where 0.5 or above is classified as good."""

        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            margins = [self._margins(texts[chunk]) for chunk in text_slices(texts)]
            return pa.array(0.5 + 0.5 * np.tanh(np.concatenate([[], *margins])))

        return score_batch(text)

    def _margins(self, texts: pa.Array) -> np.ndarray:
        rows, columns = _lookup_features(*_extract_ngram_features(texts), self.features)
        values = self.ratios[columns]
        normalized = values / np.sqrt(np.bincount(rows, values**2))[rows]
        return (
            np.bincount(rows, normalized * self.weights[columns], len(texts))
            + self.bias
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on `(doc_id, text)` and `(doc_id, quality)`, where 1 is good and 0 is bad."""
    examples, metrics = materialize_with_metrics(
        _sample_examples(docs, labels, config.max_examples),
        good=count_if(col("label") == 1),
    )
    num_good = metrics["good"]
    num_bad = metrics["row_count"] - metrics["good"]
    if not num_good or not num_bad:
        return QualityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), 0.0)
    features, ratios = _log_count_ratios(examples, num_good, num_bad, config)
    vectors = [
        SparseExample(sign, indices, _l2_normalize(ratios[indices]))
        for sign, indices in _iter_design_rows(examples, features, config.max_entries)
    ]
    return QualityModel(
        features, ratios, *fit_hinge_loss(vectors, len(features), config)
    )


def fit_hinge_loss(
    examples: Sequence[SparseExample], num_features: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    The bias is learned as the weight of a constant feature.
    """
    curvatures = [float(example.vector @ example.vector) + 1 for example in examples]
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(config.max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            sign, indices, vector = examples[i]
            gradient = sign * (weights[indices] @ vector + bias) - 1
            dual = min(max(duals[i] - gradient / curvatures[i], 0.0), config.cost)
            if step := sign * (dual - duals[i]):
                weights[indices] += step * vector
                bias += step
                duals[i], max_step = dual, max(max_step, abs(step) * curvatures[i])
        if max_step < config.tolerance:
            break
    return weights, float(bias)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents and return their `label` and `features`."""

    def featurize(batch):
        rows, features = _extract_ngram_features(batch["text"])
        offsets = counts_to_offsets(np.bincount(rows, minlength=len(batch)))
        return batch["doc_id"], batch["label"], to_list_array(features, offsets)

    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.selectExpr("bigint(doc_id)", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return deduplicate_by_doc_id(
        map_texts(texts, featurize, "doc_id bigint, label int, features array<int>")
    )


def _log_count_ratios(
    examples: DataFrame, num_good: int, num_bad: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative n-gram hashes, sorted, and their smoothed log-count ratios."""
    counts = (
        examples.selectExpr("label", "explode(features) AS feature")
        .groupBy("feature")
        .agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad"))
    )
    smoothing = 2 / (num_good + num_bad)
    smoothed_good = col("good") + num_good * smoothing
    smoothed_bad = col("bad") + num_bad * smoothing
    ratio = log((smoothed_good / num_good) / (smoothed_bad / num_bad))
    doc_freq = col("good") + col("bad")
    bad_rate = num_bad / (num_good + num_bad)
    z = (F.abs(col("bad") - doc_freq * bad_rate) - 1) / sqrt(
        (doc_freq + 2) * bad_rate * (1 - bad_rate)
    )
    scored = counts.select("feature", ratio.alias("ratio"), z.alias("z"))
    significant = scored.where(col("z") >= config.min_z).orderBy(desc("z"), "feature")
    table = significant.limit(config.max_features).toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["ratio"].to_numpy()


def _iter_design_rows(
    examples: DataFrame, features: np.ndarray, max_entries: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each sampled example's signed label and feature indices, ordered by `doc_id`."""

    def encode(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                rows, columns = _lookup_features(
                    *flatten_lists(chunk["features"]), features
                )
                offsets = counts_to_offsets(np.bincount(rows, minlength=len(chunk)))
                yield chunk.set_column(
                    2, "features", to_list_array(columns.astype(np.int32), offsets)
                )

    encoded, metrics = materialize_with_metrics(
        examples.mapInArrow(encode, examples.schema), entries=F.sum(size("features"))
    )
    fraction = max_entries / max(metrics["entries"], 1)
    sampled = encoded.where(pmod(F.hash("doc_id"), lit(2**20)) < fraction * 2**20)
    table = sampled.toArrow()
    for i in np.argsort(table["doc_id"].to_numpy()).tolist():
        yield 2 * table["label"][i].as_py() - 1, table["features"][i].values.to_numpy()


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct features, sorted by row."""
    words = tokenize_whitespace(texts)
    word_rows = words.owners()
    text_rows = np.arange(len(texts))
    shapes = _encode_word_shapes(words)
    trigrams = words.grams(range(3))
    distinct_counts = np.bincount(
        _deduplicate_features(word_rows, trigrams)[0], minlength=len(texts)
    )
    repetition_bucket = 8 - 8 * distinct_counts // np.maximum(words.counts, 1)
    length_bucket = np.frexp(words.counts)[1]
    word_features = [words.hashes, words.grams(range(2))]
    word_features += [words.grams(range(length), shapes) for length in (1, 2, 3)]
    text_features = [
        splitmix64(repetition_bucket * (words.counts > 0), 1),
        splitmix64(length_bucket, 2),
    ]
    rows = np.concatenate(
        [word_rows] * len(word_features) + [text_rows] * len(text_features)
    )
    return _deduplicate_features(rows, np.concatenate(word_features + text_features))


def _encode_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's first and last character classes together with a long-word flag."""
    first, last = (
        _BYTE_CLASSES[words.data[offsets]] for offsets in (words.starts, words.ends - 1)
    )
    return splitmix64(
        first << 16 | last << 8 | (words.ends - words.starts >= _LONG_WORD_THRESHOLD)
    )


def _deduplicate_features(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = rows << _FEATURE_BITS | (hashes >> np.uint64(64 - _FEATURE_BITS)).view(
        np.int64
    )
    keys.sort()
    keys = keys[run_start_mask(keys)]
    return keys >> _FEATURE_BITS, keys.astype(np.int32)


def _lookup_features(
    rows: np.ndarray, hashes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of the hashes found in the sorted `features` array."""
    indices = np.searchsorted(features, hashes)
    is_known = np.append(features, 2**_FEATURE_BITS)[indices] == hashes
    return rows[is_known], indices[is_known]


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    """Scale a vector to unit length so that long texts do not outweigh short ones."""
    return (values / np.linalg.norm(values)).astype(np.float32)
