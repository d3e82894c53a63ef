"""Access to the landing bucket for source system exports."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from caredesk.functions.times import epoch_micros
from caredesk.storage.files import arrow_file_system

BYTES_PER_TASK = 32 * 1024 * 1024
# A single Spark value must be smaller than 2 GiB.
MAX_BODY_BYTES = 2000 * 1024 * 1024

Opener = Callable[[fs.FileSystem, str], pa.NativeFile]

_LISTING_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)


@dataclass(frozen=True)
class Objects:
    """A set of bucket objects that can be filtered without opening them.

    Attributes:
        listing: One row per object, with `object_key`, `modified_at` and `size_bytes`.
        folder: The bucket for file-backed objects, which supports byte-range reads. If None,
            the listing contains each `body`.
        total_bytes, largest_bytes: Upper bounds on size, set only together with `folder`.
    """

    listing: DataFrame
    folder: "FolderBucket | None" = None
    total_bytes: int = 0
    largest_bytes: int = 0

    def where(self, condition: Column | str) -> "Objects":
        """Filter objects by a condition on their metadata."""
        return replace(self, listing=self.listing.where(condition))

    def among(self, keys: DataFrame) -> "Objects":
        """Filter to objects whose `object_key` appears in `keys`."""
        return replace(self, listing=self.listing.join(keys, "object_key", "left_semi"))

    def bodies(self) -> DataFrame:
        """Return `(object_key, body, failure)`. A read error sets `failure` and a null `body`."""
        if self.folder is None:
            contents = self.listing.selectExpr(
                "object_key", "body", "STRING(NULL) AS failure"
            )
            return contents.hint("rebalance", "object_key")
        full_ranges = self.listing.selectExpr(
            "object_key", "0L AS start", "size_bytes AS end"
        )
        return self.folder.read_ranges(self.spread(full_ranges)).drop("start", "end")

    def spread(self, ranges: DataFrame) -> DataFrame:
        """Repartition ranges by `(object_key, start)` before reading to avoid shuffling content."""
        cores = ranges.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            self.total_bytes // BYTES_PER_TASK, min(cores, self.total_bytes >> 18), 1
        )
        return ranges.repartition(num_tasks, "object_key", "start")


class Bucket(ABC):
    """An object store addressed by key."""

    @abstractmethod
    def under(self, prefix: str) -> Objects:
        """List objects under `prefix` recursively. A missing prefix yields an empty listing."""


class FolderBucket(Bucket):
    """A directory accessible to every executor, on a shared disk, HDFS or an object store.

    Spark's built-in readers skip names starting with `_` or `.`, mishandle colons, infer the codec
    from the extension and fail the whole scan on one bad file. Tasks therefore read bytes through
    Arrow file systems and report read errors per file in the `failure` column.

    Args:
        open_file: Opens a path on an executor. May decrypt or throttle, and raises `OSError`
            on failure.
    """

    def __init__(self, spark: SparkSession, root: str, open_file: Opener | None = None):
        self._spark = spark
        self._files, self._path = arrow_file_system(spark, root)
        self._open = open_file or (
            lambda filesystem, path: filesystem.open_input_file(path)
        )

    def under(self, prefix: str) -> Objects:
        selector = fs.FileSelector(
            f"{self._path}/{prefix}".rstrip("/"), True, recursive=True
        )
        files = [info for info in self._files.get_file_info(selector) if info.is_file]
        keys = [file.path[len(self._path) + 1 :] for file in files]
        sizes = [file.size for file in files]
        mtimes = [file.mtime_ns and file.mtime_ns // 1000 for file in files]
        listing = self._spark.createDataFrame(
            pa.table([keys, mtimes, sizes], schema=_LISTING_SCHEMA)
        )
        return Objects(listing, self, sum(sizes), max(sizes, default=0))

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Read bytes `start:end` of each `object_key` into a string `body`, or set `failure`."""
        max_bytes = MAX_BODY_BYTES

        def read_range(file: pa.NativeFile, row: dict) -> bytes:
            size = row["end"] - row["start"]
            if size > max_bytes:
                raise OSError(f"{size} bytes are too many to be parsed in one piece")
            if len(body := file.read_at(size, row["start"])) < size:
                raise OSError("it has shrunk since it was listed")
            return body

        contents = self.visit(ranges, read_range, pa.field("body", pa.binary()))
        return contents.withColumn("body", col("body").cast("string"))

    def visit(
        self,
        rows: DataFrame,
        read: Callable[[pa.NativeFile, dict], object],
        result_field: pa.Field,
    ) -> DataFrame:
        """Open each `object_key` on an executor and append the result of `read` or a `failure`."""
        filesystem = self._files
        root = self._path
        open_file = self._open
        batch_bytes = BYTES_PER_TASK

        def try_read(row: dict) -> tuple:
            try:
                with open_file(filesystem, f"{root}/{row['object_key']}") as file:
                    return read(file, row), None
            except OSError as error:
                return None, f"the file cannot be read: {error}"

        def read_batches(batches):
            for batch in batches:
                buffer, buffered_size = [], 0
                for rows_read, row in enumerate(batch.to_pylist(), start=1):
                    buffer.append(try_read(row))
                    buffered_size += len(buffer[-1][0] or ())
                    if buffered_size >= batch_bytes or rows_read == len(batch):
                        values, failures = zip(*buffer)
                        chunk = batch[rows_read - len(buffer) : rows_read]
                        chunk = chunk.append_column(
                            result_field, pa.array(values, result_field.type)
                        )
                        yield chunk.append_column(
                            "failure", pa.array(failures, pa.string())
                        )
                        buffer, buffered_size = [], 0

        schema = StructType(list(rows.schema)).add(
            result_field.name, from_arrow_type(result_field.type)
        )
        return rows.mapInArrow(read_batches, schema.add("failure", "string"))


class TableBucket(Bucket):
    """A bucket snapshot stored as `(object_key, modified_at, body)` rows, with UTC timestamps."""

    def __init__(self, objects: DataFrame):
        self._objects = objects.where("NOT endswith(object_key, '/')").select(
            "object_key",
            timestamp_micros(epoch_micros("modified_at")).alias("modified_at"),
            expr("CAST(octet_length(body) AS BIGINT) AS size_bytes"),
            "body",
        )

    def under(self, prefix: str) -> Objects:
        return Objects(self._objects.where(col("object_key").startswith(prefix)))
