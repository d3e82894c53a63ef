"""Queries that run each operator on a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from caredesk.llm.corpus import read_corpus_table
from caredesk.llm.decontamination import flag_contamination
from caredesk.llm.licenses import scan_licenses
from caredesk.llm.mixing import cyclic_weights, plan_mixture
from caredesk.llm.near_duplicates import find_near_duplicate_groups
from caredesk.llm.personal_data import LEARNED_KIND, SEED_KINDS, find_personal_data
from caredesk.llm.quality import fit_quality_model
from caredesk.llm.repeats import remove_repeats
from caredesk.llm.sharding import assign_shards, record_size

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
QUALITY_THRESHOLD = 0.5


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mixture, including repeats."""
    docs = read_corpus_table(spark, data_dir, "documents")
    usage = plan_mixture(docs, cyclic_weights(SOURCE_WEIGHTS)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("row_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats and a digest of the rest."""
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with a few words changed."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a digest of its seed spans, and all PII spans."""
    detected = find_personal_data(read_corpus_table(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    seeds = F.filter("spans", lambda span: span.kind != LEARNED_KIND)
    return detected.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_KINDS),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = fit_quality_model(docs, read_training_labels(spark, data_dir)).score(
        col("text")
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size(col("text")).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    group_key = struct("size", "text_crc32")
    return assign_shards(records, NUM_SHARDS, col("size"), group_key).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"),
        "int(NULL) AS grown_shard",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all detected licences."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"get(matches, 0).{field} AS {field}"
            for field in ("license", "terms", "dice")
        ),
        "array_join(array_sort(matches.license), ',') AS licenses",
    )


def is_held_out() -> Column:
    """Flag the third of the documents held out for evaluating the quality model."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
