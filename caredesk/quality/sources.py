"""Dry-run source audits: list the available data and preview ingestion without writing anything."""

import functools
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import concat, expr, lit, row_number

from caredesk.defaults import AS_OF, WEB_FORM_SCHEMA
from caredesk.feeds import FILE_FEEDS, Feed
from caredesk.functions.text import base_name
from caredesk.functions.times import from_epoch_micros
from caredesk.operators.lookup import lookup_join
from caredesk.plans.publish import date_folder, landing_file_name
from caredesk.sources.bucket import Bucket, TableBucket
from caredesk.sources.database import ExportedDatabase
from caredesk.sources.entries import summarize_object_outcomes
from caredesk.sources.files import read_files
from caredesk.sources.tables import read_table


def build_manifest(bucket: Bucket, run_date: date) -> DataFrame:
    """List each feed's files with the landing path each would have as a separate Parquet file.

    Landing file names keep only the base name, so `name_clash` flags files that would overwrite
    each other. Publishing disambiguates them with a hash of the full object key.
    """

    def list_feed_objects(feed: Feed) -> DataFrame:
        path = concat(
            lit(date_folder(feed, run_date)), landing_file_name(feed, "object_key")
        )
        return bucket.under(feed.prefix).listing.select(
            "object_key",
            lit(feed.name).alias("feed"),
            from_epoch_micros("unix_micros(modified_at)").alias("modified_at"),
            "size_bytes",
            base_name("object_key").alias("base_name"),
            path.alias("landing_path"),
        )

    objects = functools.reduce(
        DataFrame.unionByName, map(list_feed_objects, FILE_FEEDS)
    )
    collisions = objects.groupBy("landing_path").count().where("count > 1")
    return lookup_join(
        objects, collisions, "landing_path", spread_by=["object_key"]
    ).selectExpr(*objects.columns, "count IS NOT NULL AS name_clash")


def preview_ingest_outcomes(bucket: Bucket) -> DataFrame:
    """Report whether each feed file would be ingested, is empty or would be rejected."""
    outcomes = (
        summarize_object_outcomes(
            read_files(bucket.under(feed.prefix), feed)
        ).selectExpr(
            "source_object AS object_key",
            f"'{feed.name}' AS feed",
            "outcome",
            "rows_landed",
            "reason",
        )
        for feed in FILE_FEEDS
    )
    return functools.reduce(DataFrame.unionByName, outcomes)


def list_source_objects(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """List the source files per feed with their sizes, and flag base names that collide."""
    return build_manifest(
        TableBucket(read_table(spark, data_dir, "source_objects")), run_date
    )


def ingest_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's ingest outcome (landed, empty or rejected) and the reason."""
    return preview_ingest_outcomes(
        TableBucket(read_table(spark, data_dir, "source_objects"))
    )


def discover_web_form_tables(
    spark: SparkSession, data_dir: str, schema: str = WEB_FORM_SCHEMA
) -> DataFrame:
    """List the web-form tables of a database dump in name order, with their row counts."""
    database = ExportedDatabase.in_folder(spark, data_dir)
    tables = database.web_form_tables(schema)
    row_counts = database.rows.groupBy(*tables.columns).count()
    read_order = row_number().over(
        Window.partitionBy("table_schema").orderBy("table_name")
    )
    return (
        tables.join(row_counts, tables.columns, "left")
        .select(
            "table_name",
            read_order.cast("bigint").alias("read_order"),
            expr("coalesce(count, 0) AS row_count"),
        )
        .sortWithinPartitions("read_order")
    )
