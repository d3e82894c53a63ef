"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from caredesk.operators.lookup import estimate_source_bytes
from caredesk.storage.files import Location
from caredesk.storage.table import Table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MIN_SOURCE_BYTES_PER_FILE = 2 * 1024 * 1024

_ORDER_PRESERVING_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Project",
    "Filter",
    "Union",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate results.

    Only a local session may leave it unset; it falls back to a process-scoped temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_process_temp_dir().name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def scratch_table(spark: SparkSession, prefix: str, schema: str | None = None) -> Table:
    """Create an empty table in the shared folder that is deleted when the application exits."""
    folder = scratch_folder(spark, prefix)
    Location(spark, folder).make_temporary_folder()
    return Table(spark, folder, schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder as Parquet and read them back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics.
    """
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return `row_count` and `measures`, computed in the same pass."""
    table = scratch_table(rows.sparkSession, "rows")
    # Coalesce so that small inputs do not produce one small file per shuffle partition.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    max_files = min(
        cores + estimate_source_bytes(rows) // MIN_SOURCE_BYTES_PER_FILE, 2**31 - 1
    )
    draft = table.draft(rows.coalesce(max_files), based_on=0, **measures)
    return table.read_writes([draft]), draft.measures


def ensure_stable_order(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged if its plan preserves scan order; otherwise materialize it."""
    nodes = [rows._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() not in _ORDER_PRESERVING_NODES:
            return materialize(rows)
        nodes += map(node.children().apply, range(node.children().size()))
    return rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="caredesk-", ignore_cleanup_errors=True)
