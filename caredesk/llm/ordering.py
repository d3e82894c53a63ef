"""Operations on globally ordered rows that avoid moving all data to a single partition."""

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, spark_partition_id, when

from caredesk.storage.scratch import materialize


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an `array<bigint>` literal, passing all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def with_range_index(
    df: DataFrame, key: str, boundaries: Sequence[int], output_col: str
) -> DataFrame:
    """Add the number of sorted `boundaries` at or below each row's key, using binary search.

    Null keys sort before all boundaries.
    """
    boundary_array = long_array_literal(boundaries)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        next_idx = col(output_col) + 2**power
        should_advance = get(boundary_array, next_idx - 1) <= col(key)
        df = df.withColumn(
            output_col, when(should_advance, next_idx).otherwise(col(output_col))
        )
    return df


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a running total for each named integer expression, excluding the current row.

    Rows are range-partitioned and materialized; only per-partition totals are collected.
    `order_by` should be unique, since tied rows end up in the same partition.
    """
    partitioned = df.repartitionByRange(*order_by).withColumns(amounts)
    materialized = materialize(partitioned.withColumn("_range", spark_partition_id()))
    partition_sums = materialized.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    totals = {row["_range"]: row for row in partition_sums.collect()}
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_prefix_sum(name: str) -> Column:
        partition_ids = range(max(totals, default=0))
        partition_totals = (
            totals[i][name] if i in totals else 0 for i in partition_ids
        )
        offsets = long_array_literal(accumulate(partition_totals, initial=0))
        return get(offsets, "_range") + F.sum(name).over(window) - col(name)

    return materialized.withColumns(
        {name: compute_prefix_sum(name) for name in amounts}
    ).drop("_range")
