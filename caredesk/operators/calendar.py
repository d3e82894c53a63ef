"""Fill missing dates in daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from caredesk.storage.scratch import checkpoint


def fill_calendar(
    counts_df: DataFrame, date_col: str, series_col: str, series_names: Sequence[str]
) -> DataFrame:
    """Return one row per named series and day, covering the date range of all series combined.

    `counts_df` has one row per series and day, and its other columns are filled with 0 on missing
    days. It is small but expensive to compute, so it is checkpointed to avoid recomputation.
    """
    counts_df = checkpoint(counts_df)
    date_spine = (
        counts_df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days"))
        .select(explode("days").alias(date_col))
        .withColumn(series_col, explode(lit(list(series_names))))
    )
    return date_spine.join(counts_df, [series_col, date_col], "left").fillna(0)
