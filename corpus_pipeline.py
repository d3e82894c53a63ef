"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the corpus directory containing the `labels` and `benchmark` tables. Every stage except the last
preserves its input columns. See each operator for how it handles nulls, duplicate rows and empty
tables.
"""

from pyspark.sql import DataFrame, SparkSession

from caredesk.llm.corpus import read_corpus_table
from caredesk.llm.decontamination import decontaminate
from caredesk.llm.mixing import cyclic_weights, plan_mixture
from caredesk.llm.near_duplicates import drop_near_duplicates
from caredesk.llm.quality import fit_quality_model
from caredesk.llm.queries import (
    QUALITY_THRESHOLD,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    read_training_labels,
)
from caredesk.llm.sharding import assign_shards
from caredesk.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return docs.where(model.score(docs["text"]) >= QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one zero to three times."""
    return plan_mixture(docs, cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards, adding the `size` (in bytes), `shard` and `slot` columns."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
