"""Start checkpointed streams that write to the warehouse and are safe to restart at any point."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caredesk.session import get_shuffle_partitions
from caredesk.storage.warehouse import Warehouse

LAYER = "live"
SMALL_STATE_PARTITIONS = 8

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SETTINGS_LOCK = threading.Lock()


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_fn: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_fn` and checkpoints to the warehouse.

    On restart, Spark replays the last uncommitted batch with the same rows. `write_fn` receives a
    label that is stable across replays, which tables use as an idempotency key.

    Args:
        every: The trigger interval, such as `1 minute`. If omitted, the query processes all
            available data and then stops.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(batch_df, f"{name}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path("checkpoints", name))
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _override_settings(
        df.sparkSession, _state_settings(df.sparkSession, output_mode)
    ):
        return writer.start()


def _state_settings(spark: SparkSession, output_mode: str) -> dict[str, str]:
    """Return state store settings suited to the output mode's expected state size.

    Complete-mode state is small, so partitions are capped to avoid unnecessary state stores.
    Update-mode state has one entry per record, which is too large for the default on-heap store.
    """
    if output_mode == "complete":
        num_partitions = min(SMALL_STATE_PARTITIONS, get_shuffle_partitions(spark))
        return {"spark.sql.shuffle.partitions": str(num_partitions)}
    if output_mode == "update":
        return {
            _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, None)
            or _ROCKSDB_PROVIDER
        }
    return {}


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a streaming query copies them at startup."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
