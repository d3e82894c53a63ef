"""Publish landed data as plain Parquet, for external tools that do not use the warehouse.

Each source object becomes the folder `raw/<feed>/<date>/<name>.parquet`, with one string column per
source key, named as in the source, followed by `source_object` and the audit columns. Objects have
different schemas, which a single Spark write does not support, so tasks write the files with Arrow.
Each file is written to a temporary path outside the date folder and then moved to a deterministic
path. Writes are therefore idempotent: a retried task or run overwrites the same files.
"""

import functools
import uuid
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    expr,
    format_string,
    isnull,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    to_json,
    when,
    xxhash64,
)

from caredesk.feeds import ALL_FEEDS, SOCIAL, WEB_FORMS, Feed
from caredesk.functions.text import base_name
from caredesk.operators.lookup import lookup_join
from caredesk.plans.ingest import Landing, landing_tables
from caredesk.session import run_concurrently
from caredesk.sources.bucket import FolderBucket
from caredesk.storage.files import arrow_file_system
from caredesk.storage.scratch import materialize
from caredesk.storage.warehouse import Warehouse

BYTES_PER_FILE = 64 * 1024 * 1024

_COLUMN_COUNTS = pa.struct(
    {
        "source_object": pa.string(),
        "column_name": pa.string(),
        "row_count": pa.int64(),
        "filled_rows": pa.int64(),
    }
)


class StaleFilesError(RuntimeError):
    """A date folder contains files from an earlier run that this run did not overwrite."""


def date_folder(feed: Feed, day: date) -> str:
    return f"raw/{feed.name}/{day}/"


def landing_file_name(feed: Feed, source_object: str) -> Column:
    """Return the source file's base name, or the source table's name, with a `.parquet` extension."""
    if feed is WEB_FORMS:
        return concat(col(source_object), lit(".parquet"))
    extension = ".json" if feed is SOCIAL else ".csv"
    return replace(base_name(source_object), lit(extension), lit(".parquet"))


def publish_landings(warehouse: Warehouse, root: str, day: date) -> None:
    """Publish each feed's landed data for the given date."""

    def publish_feed(feed: Feed) -> None:
        table = landing_tables(warehouse, feed).get(str(day))
        if table and table.exists():
            publish_landing(Landing(feed, table.read()), root, day)

    run_concurrently(warehouse.spark, publish_feed, ALL_FEEDS)


def publish_landing(landing: Landing, root: str, day: date) -> None:
    """Write each non-empty source object in the landing as Parquet under `root`.

    Nothing is deleted. If objects from an earlier run on that date have since been removed or have
    shrunk, readers would also pick up their stale files, so `StaleFilesError` is raised, naming one.
    """
    spark = landing.entries.sparkSession
    folder = date_folder(landing.feed, day)
    records = landing.entries.where("record IS NOT NULL")
    record_json = to_json("record")
    part_counts = records.groupBy("source_object").agg(
        ceil(F.sum(octet_length(record_json)) / BYTES_PER_FILE).alias("parts")
    )
    source_columns = (
        records.selectExpr("source_object", "posexplode(map_keys(record)) AS (at, key)")
        .groupBy("source_object", "key")
        .agg(F.min("at").alias("at"))
        .groupBy("source_object")
        .agg(expr("sort_array(collect_list(struct(at, key))).key AS keys"))
    )
    objects = materialize(part_counts.join(source_columns, "source_object"))
    named_objects = materialize(_with_distinct_names(objects, landing.feed))
    indexed_records = records.withColumn("row_no", col("_metadata.row_index"))
    part_index = pmod(xxhash64("row_no", record_json), col("parts"))
    path = format_string("%s%s/part-%05d.parquet", lit(folder), "name", part_index)
    output_rows = lookup_join(
        indexed_records, named_objects, "source_object", ["row_no"], "inner"
    ).select(
        path.alias("object_key"),
        "keys",
        "record",
        "source_object",
        *landing.feed.stamps,
    )
    written_files = materialize(_write_files(output_rows, root))
    existing_files = FolderBucket(spark, root).under(folder).listing
    if stale_file := existing_files.join(
        written_files, "object_key", "left_anti"
    ).first():
        raise StaleFilesError(
            f"{stale_file.object_key} is from an earlier run; remove it."
        )


def build_landing_catalog(spark: SparkSession, root: str, day: date) -> DataFrame:
    """Return total and non-null row counts per source object and column published for a date."""

    def profile_columns(file: pa.NativeFile, _row: dict) -> list[tuple]:
        table = pq.ParquetFile(file).read()
        source_object = table["source_object"][0].as_py()
        row_count = len(table)
        return [
            (source_object, name, row_count, row_count - table[name].null_count)
            for name in table.column_names
        ]

    def build_feed_catalog(feed: Feed) -> DataFrame:
        objects = FolderBucket(spark, root).under(date_folder(feed, day))
        files = objects.spread(objects.listing.selectExpr("object_key", "0 AS start"))
        return (
            objects.folder.visit(
                files, profile_columns, pa.field("columns", pa.list_(_COLUMN_COUNTS))
            )
            .selectExpr(
                f"'{feed.name}' AS feed",
                "regexp_replace(object_key, '/[^/]*$', '') AS landing_path",
                "inline(IF(failure IS NULL, columns, raise_error(failure)))",
            )
            .where(~col("column_name").isin("source_object", *feed.stamps))
        )

    def sum_column(name: str) -> Column:
        return F.sum(name).alias(name)

    return (
        functools.reduce(DataFrame.union, map(build_feed_catalog, ALL_FEEDS))
        .groupBy("feed", "source_object", "column_name", "landing_path")
        .agg(sum_column("row_count"), sum_column("filled_rows"))
        .where("filled_rows > 0")
    )


def _with_distinct_names(objects: DataFrame, feed: Feed) -> DataFrame:
    """Add a unique output `name`. Colliding, hidden or invalid names get a hash suffix."""
    named_objects = objects.withColumn("name", landing_file_name(feed, "source_object"))
    collisions = named_objects.groupBy("name").count().where("count > 1")
    is_valid = isnull("count") & col("name").rlike(r"^[^._/:][^/:]*\.parquet\z")
    sanitized_name = regexp_replace("name", r"^[^A-Za-z0-9]+|\.parquet$|[^\w.-]", "")
    hashed_name = format_string(
        "%.100s-%s.parquet", sanitized_name, md5("source_object")
    )
    output_name = when(is_valid, col("name")).otherwise(hashed_name)
    with_collision_counts = lookup_join(
        named_objects, collisions, "name", ["source_object"]
    )
    return with_collision_counts.withColumn("name", output_name).drop("count")


def _write_files(output_rows: DataFrame, root: str) -> DataFrame:
    """Write one file per `object_key`. Audit columns override source keys of the same name."""
    filesystem, folder = arrow_file_system(output_rows.sparkSession, root)

    def write_group(rows: pa.Table) -> pa.Table:
        key = rows["object_key"][0].as_py()
        audit_data = rows.drop(["object_key", "keys", "record"])
        names = [
            name
            for name in rows["keys"][0].as_py()
            if name not in audit_data.column_names
        ]
        columns = {name: pc.map_lookup(rows["record"], name, "first") for name in names}
        temp_path = f"{folder}/_unfinished/{uuid.uuid4().hex}"
        for path in (temp_path, f"{folder}/{key}"):
            filesystem.create_dir(path.rpartition("/")[0])
        table = pa.table(
            columns | dict(zip(audit_data.column_names, audit_data.columns))
        )
        pq.write_table(table, temp_path, filesystem=filesystem)
        filesystem.move(temp_path, f"{folder}/{key}")
        return pa.table({"object_key": [key]})

    return output_rows.groupBy("object_key").applyInArrow(
        write_group, "object_key string"
    )
