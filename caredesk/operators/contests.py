"""Rank rows that share a key and label the duplicates instead of dropping them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, row_number, when

from caredesk.operators.lookup import find_hot_keys, salt_count
from caredesk.storage.scratch import ensure_stable_order


class DeduplicationRule(NamedTuple):
    """For each value of `key`, every row after the first in `order` is marked with `label`."""

    key: str
    order: Sequence[Column | str]
    label: str


def label_duplicates(
    df: DataFrame, label_col: str, rules: Sequence[DeduplicationRule]
) -> DataFrame:
    """Apply each deduplication rule in order to the rows whose `label_col` is still null.

    All rows are kept, so a plain window would send every row of a key to one task. With hot keys,
    rows are first ranked within salted buckets, and only each bucket's top row is ranked across
    the whole key. The salt is based on row position, which splits even identical rows. Only a scan
    reproduces those positions when recomputed after an executor loss, so input that has been
    through a join or shuffle is materialized first.
    """
    df = ensure_stable_order(df)
    salt = expr(f"pmod(monotonically_increasing_id(), {salt_count(df.sparkSession)})")
    labelled_df = df.withColumn("_heat", salt)
    for key, order, label in rules:
        salted_window = Window.partitionBy(key, "_heat", label_col)
        final_window = Window.partitionBy(
            key, expr(f"IF({label_col} IS NULL, NULL, _heat)")
        )
        for window in (
            (salted_window, final_window) if find_hot_keys(df, key) else (final_window,)
        ):
            duplicate_label = when(row_number().over(window.orderBy(*order)) > 1, label)
            labelled_df = labelled_df.withColumn(
                label_col, coalesce(label_col, duplicate_label)
            )
    return labelled_df.drop("_heat")
