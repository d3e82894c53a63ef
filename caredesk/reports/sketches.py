"""Approximate aggregations over all loaded rows, using bounded-size sketches."""

from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, expr, lit

from caredesk.feeds import CALLS, CHANNELS
from caredesk.functions.times import elapsed_seconds, month_start
from caredesk.models.current import read_deliveries
from caredesk.storage.warehouse import Warehouse

# 2**14 registers or retained hashes give a standard error of about 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# The maximum count error is about 3.5 * total calls / TRACKED_CALLERS.
TRACKED_CALLERS = 10_000
# Partial sketches are first merged in this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 256


def daily_customer_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of complaining customers per request day and channel."""
    return (
        deliveries.where("customer_id IS NOT NULL")
        .groupBy(expr("DATE(request_date) AS request_day"), "channel")
        .agg(expr(f"hll_sketch_agg(xxhash64(customer_id), {SKETCH_BITS}) AS customers"))
    )


def estimate_monthly_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and channel, with subtotals and a grand total."""
    return (
        sketches.where("request_day IS NOT NULL")
        .withColumn("request_month", month_start("request_day"))
        .cube("request_month", "channel")
        .agg(expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"))
        .fillna("all", ["channel"])
    )


def estimate_channel_overlap(deliveries: DataFrame) -> DataFrame:
    """Estimate customer union and intersection sizes per channel pair using theta sketches."""

    def channel_sketch(channel: str) -> Column:
        customer_hash = f"IF(channel = '{channel}', xxhash64(customer_id), NULL)"
        return expr(f"theta_sketch_agg({customer_hash}, {SKETCH_BITS}) AS {channel}")

    def overlap_sql(a: str, b: str) -> str:
        either = f"theta_sketch_estimate(theta_union({a}, {b}, {SKETCH_BITS}))"
        both = f"theta_sketch_estimate(theta_intersection({a}, {b}))"
        return f"""struct('{a}' AS channel_a, '{b}' AS channel_b,
                          {either} AS approx_either, least({both}, {either}) AS approx_both)"""

    sketches = (
        _group_for_partial_merge(deliveries.where("customer_id IS NOT NULL"))
        .agg(*map(channel_sketch, CHANNELS))
        .selectExpr(
            *(f"theta_union_agg({name}, {SKETCH_BITS}) AS {name}" for name in CHANNELS)
        )
    )
    pairs = ", ".join(overlap_sql(a, b) for a, b in combinations(sorted(CHANNELS), 2))
    return sketches.selectExpr(f"inline(array({pairs}))")


def estimate_call_length_quantiles(calls: DataFrame) -> DataFrame:
    """Count each agent's calls with a valid duration and estimate their p50, p90 and p99."""
    quantiles = (
        f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        calls.withColumn("length", elapsed_seconds("request_date", "resolution_date"))
        .withColumn("seconds", expr("IF(length >= 0, length, NULL)"))
        .groupBy("agent_id")
        .agg(expr("count(seconds) AS calls"), expr(f"{quantiles} AS quantiles"))
        .where("calls > 0")
        .selectExpr(
            "agent_id",
            "calls",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def estimate_heavy_callers(calls: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find customers whose share of calls is at least `min_share`, using approximate top-k."""
    top_k_sql = f"approx_top_k_estimate(callers, {ceil(2 / min_share)})"
    return (
        _group_for_partial_merge(calls.where("customer_id IS NOT NULL"))
        .agg(
            expr(f"approx_top_k_accumulate(customer_id, {TRACKED_CALLERS}) AS callers"),
            expr("count(1) AS calls"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(callers, {TRACKED_CALLERS}) AS callers"),
            expr("sum(calls) AS total_calls"),
        )
        .selectExpr(
            f"inline({top_k_sql}) AS (customer_id, approx_calls)", "total_calls"
        )
        .where(col("approx_calls") >= col("total_calls") * min_share)
    )


def approx_distinct_complainants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches and estimate monthly and overall distinct counts from them."""
    sketches = daily_customer_sketches(read_deliveries(spark, data_dir))
    stored = Warehouse.at(spark, warehouse_dir).replace(
        "gold", "daily_customer_sketches", sketches
    )
    return estimate_monthly_customers(stored)


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many customers use both channels of each pair."""
    return estimate_channel_overlap(read_deliveries(spark, data_dir))


def approx_call_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agent's call duration percentiles over the full call history."""
    return estimate_call_length_quantiles(read_deliveries(spark, data_dir, [CALLS]))


def approx_heavy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers who account for a large share of all calls."""
    return estimate_heavy_callers(read_deliveries(spark, data_dir, [CALLS]))


def _group_for_partial_merge(rows: DataFrame) -> GroupedData:
    merge_group = expr(f"pmod(spark_partition_id(), {MERGE_GROUPS})")
    return rows.withColumn("merge_group", merge_group).groupBy("merge_group")
