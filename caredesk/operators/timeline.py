"""Skew-resistant window functions over each key's rows in time order.

A business account can hold a third of all complaints, and an outage can put them into one hour.
Timelines are therefore split into slices at a fixed number of sampled boundaries. A key gets
boundaries in proportion to its row count, regardless of its time distribution, and most keys get
none. Windows run within each slice, and a small summary table supplies values from the key's
earlier and later slices. The results match a plain window for any choice of boundaries.
"""

import json
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    from_json,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from caredesk.functions.times import epoch_micros
from caredesk.session import get_shuffle_partitions
from caredesk.storage.scratch import materialize_with_metrics

BOUNDARIES_PER_TASK = 16
MIN_BOUNDARIES_PER_KEY = 3

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window calculation over the non-null `value`s of other rows with the same key.

    All methods return SQL expressions as strings.
    """

    value: str

    @abstractmethod
    def over_rows(self, window: str) -> str:
        """Compute the measure over the rows of a window."""

    @abstractmethod
    def summary(self) -> str:
        """Aggregate a slice into the summary value that other slices need."""

    def over_slices(self, summary_col: str, window: str) -> str:
        """Compute the measure over the summaries of the other slices."""
        return replace(self, value=summary_col).over_rows(window)

    def combined(self, within_slice: str, across_slices: str) -> str:
        """Combine the within-slice and cross-slice results into the final measure."""
        return f"coalesce({within_slice}, {across_slices})"


class LastBefore(WindowMeasure):
    """The nearest value on an earlier row, as in `lag` or an as-of join."""

    def over_rows(self, window: str) -> str:
        return (
            f"last({self.value}) IGNORE NULLS OVER ({window} {_PRECEDING_ROWS_FRAME})"
        )

    def summary(self) -> str:
        return (
            f"max_by({self.value}, _position) FILTER (WHERE {self.value} IS NOT NULL)"
        )


class FirstAfter(WindowMeasure):
    """The nearest value on a later row, as in `lead`."""

    def over_rows(self, window: str) -> str:
        return f"lead({self.value}) IGNORE NULLS OVER ({window})"

    def summary(self) -> str:
        return (
            f"min_by({self.value}, _position) FILTER (WHERE {self.value} IS NOT NULL)"
        )


class CountBefore(WindowMeasure):
    """The number of non-null values on earlier rows."""

    def over_rows(self, window: str) -> str:
        return f"count({self.value}) OVER ({window} {_PRECEDING_ROWS_FRAME})"

    def summary(self) -> str:
        return f"count({self.value})"

    def over_slices(self, summary_col: str, window: str) -> str:
        return f"sum({summary_col}) OVER ({window} {_PRECEDING_ROWS_FRAME})"

    def combined(self, within_slice: str, across_slices: str) -> str:
        return f"{within_slice} + coalesce({across_slices}, 0)"


@dataclass(frozen=True)
class Timeline:
    """The rows of each key, ordered by `time` and then by the `tie_break` columns.

    Null times sort last. Rows that tie on all ordering columns stay in the same slice.
    """

    keys: Sequence[str]
    time: str
    tie_break: Sequence[str] = ()

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        # The input is read three times: for the boundaries, the slice summaries and the result.
        materialized_df, metrics = materialize_with_metrics(df)
        positioned_df = materialized_df.withColumn("_position", self._position())
        boundaries = _sample_boundaries(positioned_df, metrics["row_count"])
        sliced_df = positioned_df.withColumn(
            "_slice", _slice_number(positioned_df, boundaries)
        )

        order_by = ", ".join([f"{self.time} NULLS LAST", *self.tie_break])
        slice_window = (
            f"PARTITION BY {', '.join(self.keys)}, _slice ORDER BY {order_by}"
        )
        within_slice_df = sliced_df.selectExpr(
            *df.columns,
            self._slice_id(),
            *(
                f"{measure.over_rows(slice_window)} AS {name}"
                for name, measure in measures.items()
            ),
        )
        if not boundaries:
            return within_slice_df.drop("_slice_id")
        # Safe to broadcast: at most two rows per boundary, regardless of input size.
        cross_slice_df = broadcast(
            self._surroundings(sliced_df.where(_is_split_key(boundaries)), measures)
        )
        return within_slice_df.join(cross_slice_df, "_slice_id", "left").selectExpr(
            *df.columns,
            *(
                f"{m.combined(name, f'_outside_{name}')} AS {name}"
                for name, m in measures.items()
            ),
        )

    def _surroundings(
        self, sliced_df: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """For each slice, compute every measure over the other slices of the same key."""
        summaries = sliced_df.groupBy(*self.keys, "_slice").agg(
            *(
                expr(f"{measure.summary()} AS {name}")
                for name, measure in measures.items()
            )
        )
        key_window = f"PARTITION BY {', '.join(self.keys)} ORDER BY _slice"
        return summaries.selectExpr(
            self._slice_id(),
            *(
                f"{m.over_slices(name, key_window)} AS _outside_{name}"
                for name, m in measures.items()
            ),
        )

    def _slice_id(self) -> str:
        return f"struct({', '.join(self.keys)}, _slice) AS _slice_id"

    def _position(self) -> Column:
        """Build a sort key that matches the timeline order within each key."""
        return struct(
            xxhash64(*self.keys).alias("key_hash"),
            isnull(self.time).alias("is_untimed"),
            epoch_micros(self.time).alias("micros"),
            *self.tie_break,
        )


def _sample_boundaries(df: DataFrame, row_count: int) -> list[dict]:
    """Sample a few row positions per shuffle task, excluding keys too small to need splitting."""
    sample_size = BOUNDARIES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sample_df = df.sample(sample_size / max(sample_size, row_count), seed=0).select(
        to_json("_position")
    )
    positions = [json.loads(position) for (position,) in sample_df.collect()]
    key_counts = Counter(position["key_hash"] for position in positions)
    return [
        position
        for position in positions
        if key_counts[position["key_hash"]] >= MIN_BOUNDARIES_PER_KEY
    ]


def _is_split_key(boundaries: list[dict]) -> Column:
    hashes = ", ".join(sorted({str(boundary["key_hash"]) for boundary in boundaries}))
    return expr(f"_position.key_hash IN ({hashes})" if boundaries else "false")


def _slice_number(df: DataFrame, boundaries: list[dict]) -> Column:
    """Count the boundaries at or before each row of a split key, using binary search."""
    schema = ArrayType(df.schema["_position"].dataType)
    sorted_boundaries = sort_array(from_json(lit(json.dumps(boundaries)), schema))
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))] or [1]

    def advance(index: Column, stride: Column) -> Column:
        is_at_or_before = try_element_at(sorted_boundaries, index + stride) <= col(
            "_position"
        )
        return when(is_at_or_before, index + stride).otherwise(index)

    return when(_is_split_key(boundaries), aggregate(lit(strides), lit(0), advance))
