"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets 20 half keys of 2 minhashes each, and every pair of half keys forms the key of
one hash table. This gives 190 tables of 4 minhashes from 40 minhashes instead of 760. Two documents
with a Jaccard similarity of 0.75 share no bucket with a probability of 2 in a million. Every match
is verified against the full shingle sets.

Buckets are processed without all-pairs expansion or a size cap:

1. Documents with identical shingle sets are collapsed to one representative.
2. Bucket members are compared with two hubs: the smallest member and the most typical one.
3. If a bucket still spans several components, the remaining edges between them are found by exact
   prefix filtering, which only compares documents that share one of their rarer shingles.

Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields one
shingle; a null or blank text yields none and never matches. Rows are deduplicated by `doc_id`,
keeping the one with the most shingles; rows with a null id are dropped. Other columns are ignored,
and empty input produces an empty result.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    least,
    row_number,
    struct,
)

from caredesk.llm.corpus import join_selected_rows, deduplicate_by_doc_id
from caredesk.llm.words import (
    to_list_array,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    sort_and_deduplicate_lists,
    tokenize_whitespace,
)
from caredesk.operators.components import connected_components
from caredesk.operators.lookup import lookup_join
from caredesk.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width, Jaccard similarity threshold and MinHash signature size."""

    shingle_words: int = 5
    min_percent: int = 75
    half_keys: int = 20
    hashes_per_half: int = 2

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets of this similarity share at most one half key."""
        match_prob = jaccard**self.hashes_per_half
        return (1 - match_prob) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * match_prob
        )

    def largest_partner(self, size: str, overlap: Column | str) -> Column:
        """Return the maximum set size that can match a set of `size`, given their overlap."""
        overlap_col = col(overlap) if isinstance(overlap, str) else overlap
        return floor(overlap_col * (100 + self.min_percent) / self.min_percent) - col(
            size
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group `(doc_id, text)` rows into connected components of near-duplicates.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its component), `kept` (whether the two ids are equal) and the `row_hash` of its text.
    """
    signatures = materialize(
        deduplicate_by_doc_id(_compute_signatures(docs, similarity))
    )
    first_doc = F.min(struct("doc_id", "size", "row_hash", "halves")).alias("first")
    distinct_sets = signatures.where("size > 0").groupBy("set_hash").agg(first_doc)
    representatives = materialize(distinct_sets.select("set_hash", "first.*"))

    components = _find_components(docs, representatives, similarity).toDF(
        "doc_id", "component"
    )
    set_components = representatives.join(components, "doc_id", "left").selectExpr(
        "set_hash", "coalesce(component, doc_id) AS component"
    )
    return lookup_join(
        signatures, set_components, "set_hash", spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component, doc_id) = doc_id AS kept",
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    canonical_ids = (
        find_near_duplicate_groups(docs, similarity)
        .where("kept")
        .select("doc_id", "row_hash")
    )
    return join_selected_rows(docs, materialize(canonical_ids), ["text"]).select(
        "row.*"
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = words.grams(range(width))[concat_ranges(words.offsets[:-1], counts)]
    return sort_and_deduplicate_lists(shingles, counts_to_offsets(counts))


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle set `size`, 128-bit `set_hash` and half keys."""

    def hash_batch(batch):
        shingles, offsets = _build_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        nonempty = np.flatnonzero(sizes)
        set_hashes = np.zeros((len(batch), 2), np.uint64)
        for lane in range(2):
            set_hashes[nonempty, lane] = np.add.reduceat(
                splitmix64(shingles, lane), offsets[nonempty]
            )
        half_keys = np.zeros((len(batch), similarity.half_keys), np.uint64)
        hash_indices = np.arange(similarity.half_keys * similarity.hashes_per_half)
        for hash_idx, multiplier in enumerate(splitmix64(hash_indices) | np.uint64(1)):
            key_idx = hash_idx // similarity.hashes_per_half
            minhash = np.minimum.reduceat(shingles * multiplier, offsets[nonempty])
            half_keys[nonempty, key_idx] += splitmix64(minhash, hash_idx)
        keys = to_list_array(
            half_keys.ravel().view(np.int64),
            np.arange(len(batch) + 1) * half_keys.shape[1],
        )
        return (
            batch["doc_id"],
            sizes,
            batch["row_hash"],
            [row.tobytes() for row in set_hashes],
            keys,
        )

    return map_texts(
        docs.selectExpr("bigint(doc_id)", "text", "xxhash64(text) AS row_hash"),
        hash_batch,
        "doc_id bigint, size bigint, row_hash bigint, set_hash binary, halves array<bigint>",
    ).withColumn("set_hash", base64("set_hash"))


def _find_components(
    docs: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(node, component)` for each representative connected to one with a smaller id."""
    hub_pairs = materialize(_pair_with_hubs(representatives, similarity))
    candidate_docs = representatives.join(
        hub_pairs.selectExpr("a AS doc_id"), "doc_id", "left_semi"
    )
    all_texts = docs.selectExpr("bigint(doc_id)", "text")
    texts = materialize(
        join_selected_rows(all_texts, candidate_docs, ["text"]).select("row.*")
    )
    candidate_pairs = hub_pairs.where("fits AND a <> b").select("a", "b")
    components = connected_components(_confirmed(candidate_pairs, texts, similarity))

    unresolved, metrics = materialize_with_metrics(
        _find_unresolved_documents(hub_pairs, components)
    )
    if not metrics["row_count"]:
        return components
    cross_pairs = materialize(
        _find_cross_component_pairs(texts.join(unresolved, "doc_id"), similarity)
    )
    edges, metrics = materialize_with_metrics(
        _confirmed(cross_pairs, texts, similarity)
    )
    if not metrics["row_count"]:
        return components
    return connected_components(edges.union(components))


def _assign_lsh_buckets(representatives: DataFrame) -> DataFrame:
    """Assign each document a `bucket` in every LSH table where it could collide with another.

    Half keys unique to one document are skipped. `typicality` is the summed frequency of a
    document's remaining half keys, plus a fractional tiebreaker.
    """
    half_keys = representatives.selectExpr("doc_id", "size", "explode(halves) AS half")
    shared_keys = materialize(half_keys.groupBy("half").count().where("count > 1"))
    typicality = expr(
        "sum(count) + pmod(xxhash64(doc_id), 65536) / 65536 AS typicality"
    )
    candidate_docs = materialize(
        lookup_join(half_keys, shared_keys, "half", spread_by=["doc_id"], how="inner")
        .groupBy("doc_id", "size")
        .agg(collect_list("half").alias("halves"), typicality)
        .where("size(halves) > 1")
    )
    return (
        candidate_docs.selectExpr("*", "posexplode(halves) AS (at, one)")
        .selectExpr(
            "doc_id",
            "size",
            "typicality",
            "one",
            "explode(slice(halves, 1, at)) AS other",
        )
        .selectExpr("doc_id", "size", "typicality", "one ^ other AS bucket")
    )


def _pair_with_hubs(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each bucket member `a` with each of the bucket's hubs `b`, including self-pairs.

    `fits` marks pairs whose set sizes allow a match, and `crowded` marks pairs from a bucket with
    more than two members.
    """
    assignments = _assign_lsh_buckets(representatives)
    bucket_stats = assignments.groupBy("bucket").agg(
        expr("count(1) AS crowd"),
        expr(
            "(min_by(doc_id, size + 1 / typicality) AS b, min(size) AS hub_size) AS smallest"
        ),
        expr(
            "(max_by(doc_id, typicality) AS b, max_by(size, typicality) AS hub_size) AS usual"
        ),
    )
    buckets = materialize(bucket_stats.where("crowd > 1"))
    hubs_expr = "inline(IF(crowd > 2, array(smallest, usual), array(smallest)))"
    size_filter = col("hub_size") <= similarity.largest_partner(
        "size", least("size", "hub_size")
    )
    return (
        lookup_join(assignments, buckets, "bucket", spread_by=["doc_id"], how="inner")
        .selectExpr("doc_id AS a", "size", "crowd", hubs_expr)
        .groupBy("a", "b", size_filter.alias("fits"))
        .agg(expr("max(crowd) > 2 AS crowded"))
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs `(a, b)` whose exact Jaccard similarity meets the threshold. `b` may be skewed."""

    def verify_batch(batch):
        pair_texts = pa.concat_arrays([batch["text"], batch["other"]])
        shingles, offsets = _build_shingle_sets(pair_texts, similarity.shingle_words)
        sets = [shingles[start:end] for start, end in pairwise(offsets)]
        overlaps = [
            len(np.intersect1d(x, y, True)) for x, y in zip(sets, sets[len(batch) :])
        ]
        union_sizes = np.diff(offsets).reshape(2, -1).sum(axis=0) - overlaps
        is_match = 100 * np.array(overlaps) >= similarity.min_percent * union_sizes
        return batch["a"].filter(is_match), batch["b"].filter(is_match)

    with_b_text = lookup_join(
        pairs, texts.toDF("b", "other"), "b", spread_by=["a"], how="inner"
    )
    return map_texts(
        with_b_text.join(texts.toDF("a", "text"), "a"),
        verify_batch,
        "a bigint, b bigint",
    )


def _find_unresolved_documents(
    hub_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Find documents paired with a hub whose `crowded` buckets still span multiple components.

    Each row includes its `component` and the number of other members in it (`others`).
    """
    labeled_pairs = materialize(
        hub_pairs.where("crowded")
        .join(components.toDF("a", "component"), "a", "left")
        .selectExpr("a AS doc_id", "b", "coalesce(component, a) AS component")
    )
    hubs = labeled_pairs.groupBy("b").agg(
        expr("min(component) < max(component) AS divided")
    )
    unresolved = lookup_join(
        labeled_pairs, materialize(hubs.where("divided")), "b", ["doc_id"], "left_semi"
    )
    documents = materialize(unresolved.select("doc_id", "component").distinct())
    sizes = components.groupBy("component").agg(count("*").alias("others"))
    return lookup_join(documents, sizes, "component", ["doc_id"]).fillna(0, ["others"])


def _find_cross_component_pairs(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find all candidate pairs `(a, b)` across components using prefix filtering.

    The overlap of two documents is bounded by each one's suffix length (`rest`) at their rarest
    shared shingle. Shingles confined to one component are excluded, so documents that only share
    boilerplate are pruned individually. The document in the smaller component is the probe side,
    so members of a large component are never compared with each other.
    """
    prefixes = materialize(
        _filter_prefix_shingles(_explode_shingles(unresolved, similarity), similarity)
    )
    probes = materialize(
        prefixes.withColumn("limit", similarity.largest_partner("size", "upward"))
        .where(f"rank < top AND 100 * upward >= {similarity.min_percent:d} * size")
        .where("least_size <= limit")
        .selectExpr("shingle", "struct(doc_id, size, rank, limit) AS probe")
    )
    return (
        lookup_join(prefixes, probes, "shingle", spread_by=["doc_id"], how="inner")
        .where("probe.rank < rank AND size <= probe.limit")
        .where(col("probe.size") <= similarity.largest_partner("size", "rest"))
        .selectExpr("probe.doc_id AS a", "doc_id AS b")
        .distinct()
    )


def _explode_shingles(unresolved: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document and `shingle`, with the set `size` and component `rank`."""

    def explode_batch(batch):
        shingles, offsets = _build_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        metadata = [
            batch[name].to_numpy() for name in ("doc_id", "others", "component")
        ]
        return *(
            np.repeat(column, sizes) for column in (*metadata, sizes)
        ), shingles.view(np.int64)

    schema = (
        "doc_id bigint, others bigint, component bigint, size bigint, shingle bigint"
    )
    doc_shingles = materialize(map_texts(unresolved, explode_batch, schema))
    return doc_shingles.selectExpr(
        "doc_id", "size", "shingle", "struct(others, component) AS rank"
    )


def _filter_prefix_shingles(
    doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep shingles shared across components whose suffix length (`rest`) still allows a match.

    `upward` counts the suffix shingles that also occur in a higher-ranked component.
    """
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.min("rank").alias("bottom"),
        F.max("rank").alias("top"),
    )
    shared_shingles = materialize(shingle_stats.where("bottom < top").drop("bottom"))
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    suffix_counts = {
        "rest": row_number().over(frequency_window),
        "upward": count_if(expr("rank < top")).over(frequency_window),
    }
    with_counts = lookup_join(
        doc_shingles, shared_shingles, "shingle", ["doc_id"], "inner"
    ).withColumns(suffix_counts)
    return with_counts.where(f"100 * rest >= {similarity.min_percent:d} * size")
