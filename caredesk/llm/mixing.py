"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled for every epoch. A document's virtual finish
time is its source's cumulative word count through that document, divided by the source's target.
Sorting by finish time interleaves the sources so that every prefix of the stream has the target
proportions. The stream is then truncated at the word budget. Only ids and sizes are sorted, and
range partitioning spreads large sources across partitions.

Null texts have no words, and documents without words are never sampled. A null source is treated
as a regular source. Rows are deduplicated by `doc_id`, keeping the one with the most words; rows
with a null id are dropped. Finish time ties are broken by source, then queue order. Other columns
are ignored, and empty input produces an empty result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from caredesk.llm.corpus import join_selected_rows, deduplicate_by_doc_id
from caredesk.llm.ordering import long_array_literal, with_running_totals
from caredesk.llm.words import map_texts, tokenize_whitespace
from caredesk.operators.lookup import lookup_join
from caredesk.storage.scratch import materialize, materialize_with_metrics

_HASH_COLUMNS = ("text", "source")

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds an integer `weight` column to a DataFrame with one row per `source`."""


def named_weights(weights: Mapping[str, int], default: int = 0) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get the default."""
    weight_map = create_map(*(lit(value) for pair in weights.items() for value in pair))
    weight = coalesce(weight_map[col("source")], lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[int]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(sources, [asc_nulls_last("source")], rank=lit(1))
        cycle_idx = (col("rank") % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", get(long_array_literal(cycle), cycle_idx)
        ).drop("rank")

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    `documents` has `doc_id`, `size`, `row_hash`, `source`, `source_size` and the source's
    `target` in words. `stream` has one row per sampled copy, with `position`, `doc_id`, `epoch`,
    `size` and `finish_time`. Positions and epochs are zero-based.
    """

    documents: DataFrame
    stream: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with its sample count (`copies`) and words sampled (`taken`)."""
        copy_counts = self.stream.groupBy("doc_id").agg(count("*").alias("copies"))
        doc_usage = self.documents.join(copy_counts, "doc_id", "left").fillna(
            0, ["copies"]
        )
        return doc_usage.withColumn("taken", col("copies") * col("size"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to its original input, returning one row per sampled copy, unordered."""
        sampled = materialize(
            self.usage().where("copies > 0")["doc_id", "row_hash", "copies"]
        )
        rows = join_selected_rows(docs, sampled, _HASH_COLUMNS)
        return rows.select("row", expr("explode(sequence(1, copies))")).select("row.*")

    def in_order(self, docs: DataFrame) -> DataFrame:
        """Return the same rows as `apply`, globally sorted by their `position` in the stream.

        A training run sees the target proportions no matter where it stops. An existing
        `position` column is replaced.
        """
        positions = self.stream.groupBy("doc_id").agg(
            collect_list("position").alias("positions")
        )
        sampled = materialize(
            self.documents["doc_id", "row_hash"].join(positions, "doc_id")
        )
        rows = join_selected_rows(docs.drop("position"), sampled, _HASH_COLUMNS)
        return rows.select("row.*", explode("positions").alias("position")).sort(
            "position"
        )


def plan_mixture(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `(doc_id, text, source)` sized at `budget_share` times the total words.

    Each document is sampled at most `max_epochs` times; a source's shortfall is redistributed to
    the others by weight. Documents are never split, so a source may miss its target by about one
    document. The stream is deterministic for a given input and seed, regardless of partitioning.
    """
    sizes = materialize(deduplicate_by_doc_id(_compute_document_sizes(docs)))
    sources, budget = _compute_source_targets(sizes, weights, budget_share, max_epochs)
    keyed = sizes.withColumn("queue", to_json(array("source")))
    documents = lookup_join(keyed, sources, "queue", spread_by=["doc_id"], how="inner")

    queued = documents.where("size > 0 AND target > 0").select(
        *("doc_id", "size", "target", "queue_start"),
        expr("explode(sequence(0, epochs - 1)) AS epoch"),
    )
    queue_order = [
        "queue_start",
        "epoch",
        xxhash64(lit(seed), "epoch", "doc_id"),
        "doc_id",
    ]
    scheduled = with_running_totals(queued, queue_order, sent=col("size")).selectExpr(
        "doc_id",
        "epoch",
        "size",
        "sent",
        "(sent - queue_start + size) / target AS finish_time",
    )
    interleaved = with_running_totals(
        scheduled, ["finish_time", "sent"], position=lit(1), spent=col("size")
    )
    stream = interleaved.where(col("spent") + col("size") / 2 <= budget)
    return Mixture(
        documents.select(
            "doc_id", "size", "row_hash", "source", "source_size", "target"
        ),
        stream.select("position", "doc_id", "epoch", "size", "finish_time"),
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    def count_words(batch):
        word_counts = tokenize_whitespace(batch["text"]).counts
        return batch["doc_id"], word_counts, batch["row_hash"], batch["source"]

    row_hash = xxhash64(*_HASH_COLUMNS).alias("row_hash")
    texts = docs.select(col("doc_id").cast("bigint"), "text", row_hash, "source")
    return map_texts(
        texts, count_words, "doc_id bigint, size bigint, row_hash bigint, source string"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: WeightFunction, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's target and queue offset, along with the total word budget.

    Targets are allocated by water-filling: `min(supply, level * weight)`. Sources are exhausted in
    order of supply per unit weight, and the level that uses the full budget is the maximum ratio
    of remaining budget to remaining weight along that order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    capacities = weights(totals).withColumn("supply", col("source_size") * max_epochs)
    sources, metrics = materialize_with_metrics(capacities, words=F.sum("source_size"))
    budget = budget_share * (metrics["words"] or 0)

    exhaustion_order = [col("supply") / col("weight"), "source"]
    active_sources = sources.where("weight > 0")
    total_weight = active_sources.agg(F.sum("weight")).first()[0] or 0
    cumulative = with_running_totals(
        active_sources, exhaustion_order, given=col("supply"), gone=col("weight")
    )
    level = cumulative.agg(
        F.max((budget - col("given")) / (total_weight - col("gone")))
    ).first()[0]

    target = least("supply", (level or 0.0) * greatest("weight", lit(0)))
    uncapped_epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)) + 2
    epochs = (
        when(target > 0, least(uncapped_epochs, lit(max_epochs)))
        .otherwise(0)
        .cast("int")
    )
    allocations = sources.withColumns({"target": target, "epochs": epochs})
    with_offsets = with_running_totals(
        allocations, ["source"], queue_start=expr("epochs * source_size")
    )
    queue_key = to_json(array("source")).alias("queue")
    columns = (queue_key, "source_size", "target", "epochs", "queue_start")
    return materialize(with_offsets.select(*columns)), budget
