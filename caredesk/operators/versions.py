"""Select the top row, or the top N rows, for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of each key's highest-sorting row, plus any aggregates.

    Columns are compared left to right, with nulls lowest. Because this is an aggregation, it
    shuffles at most one row per key per task, and it also works on streaming DataFrames.
    """
    max_struct = expr(
        f"max(struct({', '.join(f'`{name}`' for name in order_by)})) AS _greatest"
    )
    aggregated_df = df.groupBy(*keys).agg(max_struct, *aggregates)
    return aggregated_df.selectExpr("*", "_greatest.*").drop("_greatest")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each key, numbered from 1 in `rank_col`.

    Spark limits each task's output to `n` rows per key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n:d}")
