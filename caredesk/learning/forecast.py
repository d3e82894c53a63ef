"""Forecast daily complaints per channel as weekday seasonality times a linear trend.

Both are fitted on all non-outlier days in the history, weighted by recency. A day far above the
rolling median for its weekday is treated as an outage. Dates before a channel first approached its
current volume are also excluded as outliers.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    lit,
    sort_array,
    sqrt,
    try_divide,
    weekday,
    when,
)

from caredesk.feeds import CHANNELS
from caredesk.models.current import read_complaints
from caredesk.operators.calendar import fill_calendar
from caredesk.reports.volume import count_daily_complaints
from caredesk.session import create_local_df

FORECAST_FROM = date(2025, 11, 16)
HORIZON_DAYS = 14
HALF_LIFE_DAYS = 42
MIN_DAYS_FOR_TREND = 21
OUTAGE_RATIO = 1.3
WINDOW_RADIUS_WEEKS = 6
OUTLIER_RATIO = 0.25


def forecast(
    counts: DataFrame, first_day: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast `complaints` per channel from the history before `first_day`, alongside actuals."""
    boundary_rows = [
        (CHANNELS[0], first_day + timedelta(days), 0) for days in (0, horizon_days)
    ]
    schema = "channel string, request_day date, complaints bigint"
    padded_counts = (
        counts.select("channel", "request_day", "complaints")
        .where(col("request_day") < boundary_rows[-1][1])
        .union(create_local_df(counts.sparkSession, boundary_rows, schema))
        .groupBy("channel", "request_day")
        .agg(F.sum("complaints").alias("actual"))
    )
    calendar = fill_calendar(padded_counts, "request_day", "channel", CHANNELS)

    by_channel = Window.partitionBy("channel")
    by_weekday = Window.partitionBy("channel", weekday("request_day"))
    has_ramped_up = F.max("past").over(by_channel.orderBy("day")) > OUTLIER_RATIO * col(
        "volume"
    )
    rolling_window = by_weekday.orderBy("day").rowsBetween(
        -WINDOW_RADIUS_WEEKS, WINDOW_RADIUS_WEEKS
    )
    median = expr("get(neighbours, INT((size(neighbours) - 1) / 2))")
    # The square root term allows for Poisson noise in small counts.
    is_inlier = col("known") <= OUTAGE_RATIO * median + 2 * sqrt(median + 1)
    inliers, ratio = col("ordinary"), col("ratio")
    with_seasonality = (
        calendar.withColumn("day", datediff("request_day", lit(first_day)))
        .withColumn("past", expr("IF(day < 0, actual, NULL)"))
        .withColumn("volume", _exponential_weighted_mean(col("past"), by_channel))
        .withColumn("known", when(has_ramped_up, col("past")))
        .withColumn(
            "neighbours", sort_array(collect_list("known").over(rolling_window))
        )
        .withColumn("ordinary", when(is_inlier, col("known")))
        .withColumn(
            "usual",
            coalesce(
                _exponential_weighted_mean(inliers, by_weekday),
                _exponential_weighted_mean(inliers, by_channel),
            ),
        )
        .withColumn("ratio", try_divide("ordinary", "usual"))
        .withColumn(
            "lead",
            col("day")
            - _exponential_weighted_mean(
                when(ratio.isNotNull(), col("day")), by_channel
            ),
        )
    )
    day_variance = _exponential_weighted_mean(
        when(ratio.isNotNull(), col("lead") ** 2), by_channel
    )
    slope = try_divide(
        _exponential_weighted_mean(ratio * col("lead"), by_channel), day_variance
    )
    has_enough_history = count("ratio").over(by_channel) >= MIN_DAYS_FOR_TREND
    trend = when(
        has_enough_history,
        _exponential_weighted_mean(ratio, by_channel) + slope * col("lead"),
    ).otherwise(1.0)
    return (
        with_seasonality.withColumn("trend", trend)
        .where(col("day").between(0, horizon_days - 1))
        .selectExpr(
            "channel",
            "request_day AS forecast_day",
            "greatest(usual * trend, 0D) AS forecast",
            "actual",
        )
    )


def complaint_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Return a two-week forecast of daily complaints per channel, alongside actuals."""
    complaints = read_complaints(spark, data_dir, through="request_date")
    return forecast(count_daily_complaints(complaints, "channel"), first_day)


def _exponential_weighted_mean(value: Column, window: WindowSpec) -> Column:
    """Average the non-null values, halving a day's weight for every `HALF_LIFE_DAYS` of age."""
    weight = when(value.isNotNull(), F.pow(2.0, col("day") / HALF_LIFE_DAYS))
    return try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))
