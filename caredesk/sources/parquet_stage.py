"""Reader for a staging area of externally written Parquet files with varying schemas."""

import functools
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, to_variant_object
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from caredesk.feeds import Feed
from caredesk.functions.times import from_epoch_micros
from caredesk.session import create_local_df, get_shuffle_partitions
from caredesk.sources.bucket import FolderBucket
from caredesk.sources.stage import is_feed_path
from caredesk.storage.files import Location, arrow_file_system, escape_glob

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"
_HIDDEN_FILE_PATTERN = r"/[._][^/]*$"
_ROWS_PER_BATCH = 4096


class ParquetStage:
    """Staged files of any size at `<root>/<feed>/<landing date>/<name>.parquet`.

    Parquet writers keep uncommitted files in `_temporary` directories, which are skipped. Spark
    ignores file names starting with `_` or `.`, so those files are read by row group with PyArrow.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Location(spark, root).qualified().rstrip("/")
        self._folder = FolderBucket(spark, root)

    def files(self, feed: Feed) -> DataFrame:
        """List the `stage_path` of each of a feed's files without opening them."""
        listing = self._folder.under(f"{feed.name}/").listing
        committed = listing.where(
            "size_bytes > 0 AND NOT contains(object_key, '/_temporary/')"
        )
        return committed.selectExpr("object_key AS stage_path").where(
            is_feed_path([feed])
        )

    def read(self, stage_paths: Sequence[str]) -> DataFrame:
        """Read the given files into `(stage_path, row_no, data)` rows, with `data` as a variant.

        A column may be numeric in one file and a string in another, which a single scan cannot
        handle, so each distinct schema is scanned separately.
        """
        scans = map(self._read_alike, self._grouped_by_schema(stage_paths))
        return functools.reduce(DataFrame.unionByName, scans)

    def _grouped_by_schema(self, stage_paths: Sequence[str]) -> list[list[str]]:
        """Group paths by schema and hidden-file status. Executors read only the file footers."""

        def read_schema(file: pa.NativeFile, _row: dict) -> str:
            return repr(list(pq.read_schema(file)))

        files = create_local_df(self._spark, zip(stage_paths), "object_key string")
        groups = (
            self._folder.visit(files, read_schema, pa.field("columns", pa.string()))
            .groupBy(
                expr("IF(failure IS NULL, columns, raise_error(failure))"),
                col("object_key").rlike(_HIDDEN_FILE_PATTERN),
            )
            .agg(expr("collect_list(object_key) AS stage_paths"))
        )
        return [group.stage_paths for group in groups.collect()]

    def _read_alike(self, stage_paths: Sequence[str]) -> DataFrame:
        is_hidden = re.search(_HIDDEN_FILE_PATTERN, stage_paths[0])
        rows = (
            self._read_row_groups(stage_paths) if is_hidden else self._scan(stage_paths)
        )
        fields = [
            _normalize_field(name, dtype).alias(name)
            for name, dtype in rows.select("data.*").dtypes
        ]
        return rows.withColumn("data", to_variant_object(struct(*fields)))

    def _scan(self, stage_paths: Sequence[str]) -> DataFrame:
        """Scan files into `(stage_path, row_no, data)`, with their columns in the `data` struct."""
        rows = self._spark.read.parquet(
            *(escape_glob(f"{self._root}/{p}") for p in stage_paths)
        )
        # Escape plus signs, which `url_decode` would otherwise turn into spaces.
        encoded_path = f"regexp_replace(_metadata.file_path, '{_SCHEME_AND_HOST}', '')"
        path = f"url_decode(replace({encoded_path}, '+', '%2B'))"
        root_length = len(re.sub(_SCHEME_AND_HOST, "", self._root))
        return rows.select(
            expr(f"substr({path}, {root_length + 2}) AS stage_path"),
            expr("_metadata.row_index + 1 AS row_no"),
            struct("*").alias("data"),
        )

    def _read_row_groups(self, stage_paths: Sequence[str]) -> DataFrame:
        """Like `_scan`, but distribute row groups across tasks and read them in Arrow batches."""
        filesystem, root = arrow_file_system(self._spark, self._root)

        def open_parquet(stage_path: str) -> pq.ParquetFile:
            path = f"{root}/{stage_path}"
            return pq.ParquetFile(
                path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
            )

        with open_parquet(stage_paths[0]) as first_file:
            data_schema = from_arrow_schema(
                first_file.schema_arrow, prefer_timestamp_ntz=True
            )
        schema = StructType.fromDDL("stage_path string, row_no bigint").add(
            "data", data_schema
        )
        arrow_schema = to_arrow_schema(schema)

        def list_row_groups(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                with open_parquet(row["path"]) as file:
                    start = 1
                    for index in range(file.num_row_groups):
                        yield pa.RecordBatch.from_pylist(
                            [row | {"number": index, "start": start}]
                        )
                        start += file.metadata.row_group(index).num_rows

        def read_row_groups(batches):
            for path, index, start in (
                r.values() for batch in batches for r in batch.to_pylist()
            ):
                with open_parquet(path) as file:
                    for chunk in file.iter_batches(_ROWS_PER_BATCH, [index]):
                        data = chunk.to_struct_array().cast(
                            arrow_schema.field("data").type, safe=False
                        )
                        row_numbers = range(start, start + len(chunk))
                        yield pa.record_batch(
                            [[path] * len(chunk), row_numbers, data],
                            schema=arrow_schema,
                        )
                        start += len(chunk)

        paths = create_local_df(self._spark, zip(stage_paths), "path string")
        row_groups = paths.mapInArrow(
            list_row_groups, "path string, number bigint, start bigint"
        )
        repartitioned = row_groups.repartition(
            get_shuffle_partitions(self._spark), "path", "number"
        )
        return repartitioned.mapInArrow(read_row_groups, schema)


def _normalize_field(name: str, dtype: str) -> Column:
    """Normalize a `data` field so its string form is accurate and session-independent.

    Timestamps are converted to UTC. Whole-number doubles are cast back to integers, since some
    writers upcast integer columns that contain nulls.
    """
    column = "data.`" + name.replace("`", "``") + "`"
    if dtype == "timestamp":
        return from_epoch_micros(f"unix_micros({column})")
    if dtype == "double":
        as_bigint = f"try_cast({column} AS BIGINT)"
        return expr(
            f"IF({as_bigint} = {column}, {as_bigint}::VARIANT, {column}::VARIANT)"
        )
    return expr(column)
