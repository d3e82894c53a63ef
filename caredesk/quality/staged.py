"""Data quality audits to run on staged documents before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, when

from caredesk.functions.documents import json_type, parse_document, parse_variant_object
from caredesk.functions.parsing import is_unparseable
from caredesk.models.curated import MODELS
from caredesk.session import create_local_df
from caredesk.sources.stage import filter_feed_documents
from caredesk.sources.tables import read_table


def profile_json_keys(stage: DataFrame) -> DataFrame:
    """Count documents and files by feed, top-level key and JSON type."""
    documents = filter_feed_documents(stage)
    feed_totals = documents.groupBy("feed").agg(expr("count(1) AS feed_documents"))
    key_counts = (
        documents.withColumn("document", parse_variant_object("data"))
        .selectExpr(
            "feed",
            "stage_path",
            "explode(CAST(document AS map<string,variant>)) AS (source_key, value)",
        )
        .groupBy("feed", "source_key", json_type("value").alias("value_type"))
        .agg(expr("count(1) AS documents"), expr("count(DISTINCT stage_path) AS files"))
    )
    return key_counts.join(feed_totals, "feed").selectExpr(
        *key_counts.columns, "documents / feed_documents AS share"
    )


def find_strict_conversion_failures(stage: DataFrame) -> DataFrame:
    """Summarize, per strict source key, the staged values that would fail a curated table build."""
    strict_fields = [
        (model.feed.name, model.feed.source_keys[field.column], field.read)
        for model in MODELS
        for field in model.strict_source_fields
    ]
    parsers = {parser.__name__: parser for _, _, parser in strict_fields}
    strict_keys = create_local_df(
        stage.sparkSession,
        [(feed, key, parser.__name__) for feed, key, parser in strict_fields],
        "feed string, source_key string, reader string",
    )
    parse_failed = coalesce(
        *(
            when(expr(f"reader = '{name}'"), is_unparseable("value", parser))
            for name, parser in parsers.items()
        )
    )
    per_file = (
        filter_feed_documents(stage)
        .withColumn("fields", parse_document("data"))
        .join(broadcast(strict_keys), "feed")
        .withColumn("value", expr("fields[source_key]"))
        .withColumn("unreadable", when(parse_failed, col("value")))
        .groupBy("feed", "source_key", "stage_path", "unreadable")
        .agg(expr("count(value) AS documents"))
    )
    affected_path = "IF(unreadable IS NULL, NULL, stage_path)"
    failure_stats = per_file.groupBy("feed", "source_key").agg(
        expr("sum(documents) AS filled_values"),
        expr("sum(IF(unreadable IS NULL, 0, documents)) AS unreadable_values"),
        expr(f"count(DISTINCT {affected_path}) AS affected_files"),
        expr(f"min({affected_path}) AS first_path"),
        expr("min(unreadable) AS example_value"),
    )
    return (
        strict_keys.drop("reader")
        .join(failure_stats, ["feed", "source_key"], "left")
        .fillna(0)
    )


def staged_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of each staged feed to detect schema drift."""
    return profile_json_keys(read_table(spark, data_dir, "stage_rows"))


def strict_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the staged values that would fail a strict conversion, before they are loaded."""
    return find_strict_conversion_failures(read_table(spark, data_dir, "stage_rows"))
