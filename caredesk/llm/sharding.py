"""Range-partition records into shards of near-equal byte size, using only DataFrame operations.

Each record gets a pseudo-random sort key that keeps its group (by default, identical texts)
contiguous. Splitters are quantiles of a size-weighted sample of keys. The ranges between them are
measured exactly, and an oversized range is resampled and split until it is small enough or holds a
single record, so even a skewed group with a third of all bytes is spread across several shards.
Consecutive ranges are then packed into shards. A shard's size differs from the mean by at most one
range: 1/32 of the mean or the largest record, whichever is greater. The amount of data collected to
the driver depends only on the number of shards.

Every row is assigned a slot, including duplicates and rows with nulls. Input columns named `size`,
`shard` or `slot` are overwritten, and empty input produces empty output.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from caredesk.llm.ordering import long_array_literal, with_range_index
from caredesk.storage.scratch import materialize

RECORD_OVERHEAD = 16
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 8

# Key layout, from high to low bits: group hash, id hash, salt. The salt is set only to separate
# duplicates of a record that would otherwise exceed the range size limit.
_ID_BITS = 12
_COPY_BITS = 16


def assign_shards(
    records: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group_key: Column | None = None,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add each record's `size`, zero-based `shard` and consecutive `slot` within that shard.

    Requires a `doc_id` column, and a `text` column unless both `size` and `group_key` are given.
    The default size is the text's UTF-8 byte length (0 for null) plus `RECORD_OVERHEAD`. Sizes are
    clamped to at least 1. Raising `ranges_per_shard` gives better balance and smaller sorts, at the
    cost of about 24 sampled keys per range.
    """
    if num_shards < 1:
        raise ValueError("There has to be at least one shard.")
    size = record_size(col("text")) if size is None else size
    group_key = col("text") if group_key is None else group_key
    group_bits = shiftrightunsigned(xxhash64(group_key), 1 + _ID_BITS + _COPY_BITS)
    id_bits = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    keyed = materialize(
        records.select(
            struct("*").dropFields("size", "shard", "slot").alias("record"),
            greatest(size.cast("bigint"), lit(1)).alias("size"),
            shiftleft(shiftleft(group_bits, _ID_BITS) + id_bits, _COPY_BITS).alias(
                "key"
            ),
            pmod(xxhash64(monotonically_increasing_id()), lit(2**_COPY_BITS)).alias(
                "copy"
            ),
        )
    )
    bucketed, ranges = _build_balanced_ranges(keyed, num_shards * ranges_per_shard)
    shard_by_range, slot_offsets = _assign_ranges_to_shards(ranges, num_shards)
    range_window = Window.partitionBy("range").orderBy("key", "record.doc_id")
    shard = get(long_array_literal(shard_by_range), "range").cast("int")
    slot = (
        get(long_array_literal(slot_offsets), "range")
        + row_number().over(range_window)
        - 1
    )
    return bucketed.select("record.*", "size", shard.alias("shard"), slot.alias("slot"))


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write one Parquet file per `shard=<number>` partition, sorted by slot, to a new path."""
    sharded = (
        assign_shards(docs, num_shards)
        .drop("size")
        .repartitionById(num_shards, "shard")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def record_size(text: Column) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD


def _build_balanced_ranges(
    keyed: DataFrame, target_ranges: int
) -> tuple[DataFrame, list[Row]]:
    """Return the rows with a `range` index, along with statistics for each range.

    Ranges are split until each holds at most `1 / target_ranges` of the bytes or cannot be split.
    """
    splitters: list[int] = []
    salted_keys: set[int] = set()
    while True:
        bucketed = with_range_index(keyed, "key", splitters, "range")
        agg_exprs = (
            "sum(size) AS bytes",
            "count(1) AS rows",
            "min(key) AS low",
            "max(key) AS high",
        )
        ranges = sorted(bucketed.groupBy("range").agg(*map(expr, agg_exprs)).collect())
        max_bytes = sum(stats.bytes for stats in ranges) / target_ranges
        oversized = [
            stats for stats in ranges if stats.bytes > max_bytes and stats.rows > 1
        ]
        hot_keys = {
            stats.low >> _COPY_BITS for stats in oversized if stats.low == stats.high
        } - salted_keys
        splittable = [stats for stats in oversized if stats.low < stats.high]
        if not hot_keys and not splittable:
            return bucketed, ranges
        if splittable:
            splitters = sorted(
                {
                    *splitters,
                    *_sample_splitters(bucketed, splitters, splittable, max_bytes),
                }
            )
        if hot_keys:
            salted_keys |= hot_keys
            is_hot_key = shiftright("key", _COPY_BITS).isin(hot_keys)
            salt = when(is_hot_key, col("copy")).otherwise(0)
            keyed = keyed.withColumn("key", col("key") + salt)


def _sample_splitters(
    bucketed: DataFrame,
    splitters: Sequence[int],
    oversized: Sequence[Row],
    max_bytes: float,
) -> list[int]:
    """Return splitters that divide oversized ranges into subranges of about `max_bytes / 3`.

    Each record is sampled with probability `size / stride` and weighted as `max(size, stride)`
    bytes. Every oversized range is split at least once, which guarantees termination.
    """
    target_bytes = max_bytes / 3
    stride = math.ceil(target_bytes / SAMPLES_PER_RANGE)
    oversized_ids = {stats.range for stats in oversized}
    is_oversized = long_array_literal(
        int(range_id in oversized_ids) for range_id in range(len(splitters) + 1)
    )
    is_sampled = pmod(xxhash64("key", "record.doc_id"), lit(stride)) < col("size")
    sample = (
        bucketed.where(is_sampled)
        .groupBy("range", "key")
        .agg(
            F.sum(greatest("size", lit(stride)) * get(is_oversized, "range")).alias(
                "bytes"
            )
        )
        .where("bytes > 0")
    )
    splits = defaultdict(list)
    running_bytes = defaultdict(int)
    for range_id, key, weight in sorted(sample.collect()):
        if running_bytes[range_id] and running_bytes[range_id] + weight > target_bytes:
            splits[range_id].append(key)
            running_bytes[range_id] = 0
        if weight > max_bytes:
            splits[range_id] += [key, (key | 2**_COPY_BITS - 1) + 1]
        running_bytes[range_id] += weight
    for stats in oversized:
        if not any(stats.low < split <= stats.high for split in splits[stats.range]):
            splits[stats.range] += range(
                stats.high, stats.low, -math.ceil((stats.high - stats.low) / 16)
            )
    return [split for range_splits in splits.values() for split in range_splits]


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and its first slot in that shard."""
    total_bytes = sum(stats.bytes for stats in ranges)
    byte_offset = 0
    num_ranges = ranges[-1].range + 1 if ranges else 0
    shard_by_range = [0] * num_ranges
    slot_offsets = [0] * num_ranges
    row_counts = [0] * num_shards
    for stats in ranges:
        shard = (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes)
        shard_by_range[stats.range], slot_offsets[stats.range] = (
            shard,
            row_counts[shard],
        )
        row_counts[shard] += stats.rows
        byte_offset += stats.bytes
    return shard_by_range, slot_offsets
