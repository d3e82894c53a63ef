"""The gold layer: two dimensions, one fact table covering all channels, and two reports.

This layer does not deduplicate. A duplicate customer or agent id fans out the fact rows that
reference it, which is why the curated data quality checks run first.
"""

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from caredesk.defaults import AS_OF, RESOLUTION_TARGET_HOURS
from caredesk.feeds import AGENTS, COMPLAINT_FEEDS, CUSTOMERS, WEB_FORMS, Feed
from caredesk.functions.segments import segment_columns
from caredesk.functions.text import proper_case
from caredesk.functions.times import count_hour_boundaries, day_start
from caredesk.models.curated import curate, curate_all
from caredesk.operators.lookup import lookup_join
from caredesk.session import run_concurrently
from caredesk.sources.tables import FeedRows, read_feed, read_feeds
from caredesk.storage.scratch import materialize_with_metrics
from caredesk.storage.warehouse import Warehouse, sql_string_literal

LAYER = "gold"
FACT_TABLE = "fct_all_complaints"
FACT_SCHEMA = """
    channel string, complaint_id string, customer_id string, agent_id bigint,
    complaint_category string, request_date timestamp_ntz, resolution_date timestamp_ntz,
    resolution_status string, customer_name string, customer_email string, customer_gender string,
    customer_address string, signup_date date, date_of_birth date, customer_segment string,
    agent_name string, agent_experience string, agent_state string, resolved_flag boolean,
    resolution_hours bigint, request_day timestamp_ntz"""
DAILY_REPORT_SCHEMA = """
    request_day timestamp_ntz, channel string, total_complaints bigint, total_resolved bigint,
    avg_resolution_hours double, total_unresolved bigint"""

_PARTITION_KEYS = ("complaint_id",)


def build_agent_dimension(agents: DataFrame) -> DataFrame:
    """Select the curated agent columns and rename them for reporting."""
    return agents.selectExpr(
        "id AS agent_id", "experience", "state", "name AS agent_name"
    )


def build_customer_dimension(customers: DataFrame, as_of: date) -> DataFrame:
    """Normalize curated customer names and emails, and add segments as of a date."""
    cleaned_df = customers.select(
        "customer_id",
        proper_case("name").alias("customer_name"),
        expr("lower(email) AS email"),
        "gender",
        "address",
        "date_of_birth",
        "signup_date",
    )
    return cleaned_df.withColumns(
        segment_columns("date_of_birth", "signup_date", f"DATE'{as_of}'")
    )


def union_curated_complaints(curated: FeedRows) -> DataFrame:
    """Union the three channels' curated complaints into a common schema, keeping duplicates."""

    def standardize_channel(feed: Feed) -> DataFrame:
        request_col, resolution_col = feed.time_columns
        return curated[feed].selectExpr(
            f"'{feed.channel}' AS channel",
            f"{feed.id_column} AS complaint_id",
            "customer_id",
            "agent_id",
            "complaint_category",
            f"{request_col} AS request_date",
            f"{resolution_col} AS resolution_date",
            "resolution_status",
        )

    return functools.reduce(
        DataFrame.unionByName, map(standardize_channel, COMPLAINT_FEEDS)
    )


def with_resolution_measures(complaints: DataFrame) -> DataFrame:
    """Add the fact measures. `resolved_flag` depends on `resolution_date`, not on the status."""
    return complaints.withColumns(
        {
            "resolved_flag": expr("resolution_date IS NOT NULL"),
            "resolution_hours": count_hour_boundaries(
                "request_date", "resolution_date"
            ),
            "request_day": day_start("request_date"),
        }
    )


def fact_partition() -> Column:
    """Return the fact table's partition key: channel and request month, e.g. `website-2025-11`."""
    month = "coalesce(left(STRING(DATE(request_date)), 7), 'undated')"
    return expr(f"concat(channel, '-', {month})")


def build_complaint_fact(
    curated: FeedRows,
    customer_dimension: DataFrame,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Join complaints to customers and agents and add measures, optionally only for `partitions`.

    Complaints with a null or unmatched customer or agent id are kept, with null attributes.
    """
    complaints = union_curated_complaints(curated)
    if partitions is not None:
        complaints = complaints.where(fact_partition().isin(*partitions))
    customers = customer_dimension.selectExpr(
        "customer_id",
        "customer_name",
        "email AS customer_email",
        "gender AS customer_gender",
        "address AS customer_address",
        "signup_date",
        "date_of_birth",
        "customer_segment",
    )
    agents = _select_agent_details(curated[AGENTS])
    with_customers = lookup_join(complaints, customers, "customer_id", _PARTITION_KEYS)
    joined_df = lookup_join(with_customers, agents, "agent_id", _PARTITION_KEYS)
    columns = [*complaints.columns, *customers.columns[1:], *agents.columns[1:]]
    return with_resolution_measures(joined_df.selectExpr(*columns))


def with_fact_row_count(
    complaints: DataFrame,
    dimensions: FeedRows,
    through: Sequence[Feed] = (CUSTOMERS, AGENTS),
) -> DataFrame:
    """Add `fact_rows`, the number of rows each complaint would fan out to in the dimension joins.

    Weighting by this column reproduces the fact table's totals without building it. Only duplicate
    dimension ids are joined. They are materialized first so the join is planned on their actual
    size, and the join is skipped in the normal case where there are none.
    """
    join_keys = {CUSTOMERS: "customer_id", AGENTS: "agent_id"}

    def find_duplicate_ids(feed: Feed) -> tuple[DataFrame, dict]:
        ids = (
            dimensions[feed]
            .selectExpr(f"{feed.id_column} AS {join_keys[feed]}")
            .dropna()
        )
        return materialize_with_metrics(
            ids.groupBy(join_keys[feed]).count().where("count > 1")
        )

    weighted_df = complaints.withColumn("fact_rows", expr("1L"))
    for feed, (ids, metrics) in run_concurrently(
        complaints.sparkSession, find_duplicate_ids, through
    ).items():
        if metrics["row_count"]:
            weighted_df = (
                lookup_join(weighted_df, ids, join_keys[feed], _PARTITION_KEYS)
                .withColumn("fact_rows", expr("fact_rows * coalesce(count, 1)"))
                .drop("count")
            )
    return weighted_df


def build_daily_report(fact: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate complaint counts and average resolution hours by request day and channel."""
    return fact.groupBy("request_day", "channel").agg(
        *_resolution_totals(weight),
        expr(f"sum(IF(resolved_flag, 0, {weight})) AS total_unresolved"),
    )


def build_agent_report(fact: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate total, resolved and within-target counts and average resolution hours by agent."""
    within_target = f"resolution_hours <= {RESOLUTION_TARGET_HOURS}"
    return fact.groupBy(
        "agent_id", "agent_name", "agent_experience", "agent_state"
    ).agg(
        *_resolution_totals(weight),
        expr(f"sum(IF({within_target}, {weight}, 0)) AS cases_resolved_within_24h"),
    )


def create_open_complaints_view(warehouse: Warehouse, channel: str) -> str:
    """Create a view of one channel's unresolved rows in the fact table and return its name."""
    query = f"""
        SELECT complaint_id, customer_id, customer_name, customer_email, customer_segment,
               agent_id, agent_name, complaint_category, request_date, resolution_status
        FROM {warehouse.catalog_name(LAYER, FACT_TABLE)}
        WHERE channel = {sql_string_literal(channel)} AND NOT resolved_flag"""
    return warehouse.define_view(LAYER, f"open_{channel}_complaints", query)


def dim_agents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the agent dimension from the loaded roster."""
    agents = curate(read_feed(spark, data_dir, AGENTS), AGENTS)
    return Warehouse.at(spark, warehouse_dir).replace(
        LAYER, "dim_agents", build_agent_dimension(agents)
    )


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the customer dimension, with age, tenure and segments as of a date."""
    customers = curate(read_feed(spark, data_dir, CUSTOMERS), CUSTOMERS)
    dimension = build_customer_dimension(customers, as_of)
    return Warehouse.at(spark, warehouse_dir).replace(LAYER, "dim_customers", dimension)


def union_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed complaints from all channels, without customer or agent attributes."""
    return union_curated_complaints(
        curate_all(read_feeds(spark, data_dir, COMPLAINT_FEEDS))
    )


def fct_all_complaints(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the fact table of all complaints from the loaded feeds."""
    return _store_fact(Warehouse.at(spark, warehouse_dir), data_dir, as_of)


def agg_daily_complaints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the daily report directly from the loaded feeds. Totals match the fact table."""
    curated = curate_all(read_feeds(spark, data_dir))
    complaints = with_resolution_measures(
        with_fact_row_count(union_curated_complaints(curated), curated)
    )
    report = build_daily_report(complaints, weight="fact_rows")
    return Warehouse.at(spark, warehouse_dir).replace(
        LAYER, "agg_daily_complaints", report
    )


def agg_agent_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the agent report directly from the loaded feeds. Totals match the fact table."""
    curated = curate_all(read_feeds(spark, data_dir))
    counts_df = (
        with_resolution_measures(
            with_fact_row_count(union_curated_complaints(curated), curated, [CUSTOMERS])
        )
        .groupBy("agent_id", "resolved_flag", "resolution_hours")
        .agg(expr("sum(fact_rows) AS fact_rows"))
    )
    with_agents = counts_df.join(
        _select_agent_details(curated[AGENTS]), "agent_id", "left"
    )
    report = build_agent_report(with_agents, weight="fact_rows")
    return Warehouse.at(spark, warehouse_dir).replace(
        LAYER, "agg_agent_performance", report
    )


def open_complaints_view(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    channel: str = WEB_FORMS.channel,
) -> DataFrame:
    """Write the fact table, then create and read a view of one channel's unresolved complaints."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    _store_fact(warehouse, data_dir, as_of)
    return spark.table(create_open_complaints_view(warehouse, channel))


def preview_complaints(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    limit: int = 10,
) -> DataFrame:
    """Return up to `limit` rows of the fact table, building it first if it does not exist."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    if not warehouse.table(LAYER, FACT_TABLE).exists():
        _store_fact(warehouse, data_dir, as_of)
    return warehouse.preview(LAYER, FACT_TABLE, limit)


def _store_fact(warehouse: Warehouse, data_dir: str, as_of: date) -> DataFrame:
    curated = curate_all(read_feeds(warehouse.spark, data_dir))
    fact = build_complaint_fact(
        curated, build_customer_dimension(curated[CUSTOMERS], as_of)
    )
    return warehouse.replace(LAYER, FACT_TABLE, fact, fact_partition())


def _select_agent_details(agents: DataFrame) -> DataFrame:
    return agents.selectExpr(
        "id AS agent_id",
        "name AS agent_name",
        "experience AS agent_experience",
        "state AS agent_state",
    )


def _resolution_totals(weight: str) -> list[Column]:
    duration_count = f"sum(IF(resolution_hours IS NULL, NULL, {weight}))"
    return [
        expr(f"sum({weight}) AS total_complaints"),
        expr(f"sum(IF(resolved_flag, {weight}, 0)) AS total_resolved"),
        expr(
            f"sum(resolution_hours * {weight}) / {duration_count} AS avg_resolution_hours"
        ),
    ]
