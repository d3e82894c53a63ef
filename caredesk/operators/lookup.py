"""Skew-aware joins to dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from caredesk.session import get_shuffle_partitions

MAX_HOT_KEYS = 1000
MAX_SAMPLE_SHARE = 0.01
MAX_SAMPLE_BYTES = 256 * 1024 * 1024
MIN_SAMPLED_ROWS = 10


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a skew-aware `df.join(dimension, key, how)` for inner, left, semi and anti joins.

    Spark broadcasts the dimension if it is within the broadcast threshold. Otherwise both sides
    are shuffled, and rows with a hot or null key are salted by their `spread_by` columns and, to
    split identical rows, their input partition id. Only dimension rows for hot keys are replicated
    across salts. Detecting hot keys takes an extra scan of the key column, so `df` should be read
    directly from stored tables.
    """
    if can_broadcast(dimension):
        return df.join(dimension, key, how)
    is_hot = col(key).isin(find_hot_keys(df, key))
    num_salts = salt_count(df.sparkSession)
    hash_bucket = pmod(F.hash(*spread_by, spark_partition_id()), lit(num_salts))
    row_salt = when(is_hot | isnull(key), hash_bucket).otherwise(0)
    dimension_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", row_salt)
        .join(
            dimension.withColumn("_salt", explode(dimension_salts)), [key, "_salt"], how
        )
        .drop("_salt")
    )


def salt_count(spark: SparkSession) -> int:
    """Return the number of salts per hot key: above the partition count, as salts can collide."""
    return 4 * get_shuffle_partitions(spark)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether the size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys that would each fill at least a quarter of an average shuffle partition.

    Scans the key column once, sampling it into a fixed-size sketch. The estimate only affects how
    work is distributed: false positives and false negatives do not change query results.
    """
    fraction = min(MAX_SAMPLE_SHARE, MAX_SAMPLE_BYTES / (estimate_source_bytes(df) + 1))
    sample = df.select(key).sample(fraction, seed=0)
    top_keys, sample_size = sample.selectExpr(
        f"approx_top_k(`{key}`, {MAX_HOT_KEYS})", "count(1)"
    ).first()
    min_count = max(MIN_SAMPLED_ROWS, sample_size / salt_count(df.sparkSession))
    return [
        value for value, count in top_keys if value is not None and count >= min_count
    ]


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the size estimates of the source tables, as post-join estimates are far too high."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
