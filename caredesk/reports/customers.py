"""Complaint reports by customer, segment and signup cohort.

Complaints are aggregated per customer before any join to avoid skew from large accounts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from caredesk.defaults import AS_OF
from caredesk.feeds import CALLS, CUSTOMERS, SOCIAL, WEB_FORMS
from caredesk.functions.text import proper_case
from caredesk.functions.times import month_start
from caredesk.models.current import (
    get_current_rows,
    read_complaints,
    read_customer_rows,
    get_segmented_customers,
    with_customer_dates,
)
from caredesk.operators.lookup import lookup_join
from caredesk.operators.versions import top_n_per_key
from caredesk.storage.scratch import materialize

_PROFILE_COUNTS = {
    "calls": f"channel = '{CALLS.channel}'",
    "social_posts": f"channel = '{SOCIAL.channel}'",
    "web_forms": f"channel = '{WEB_FORMS.channel}'",
    "unresolved": "NOT resolved",
}


def build_customer_profiles(
    complaints: DataFrame, customer_rows: DataFrame, as_of: date
) -> DataFrame:
    """Return one row of complaint metrics per customer, including customers with no complaints."""
    per_category = complaints.groupBy("customer_id", "category").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _PROFILE_COUNTS.items()
        ),
        expr("count(1) AS complaints"),
        expr("min(request_date) AS first_request"),
        expr("max(request_date) AS last_request"),
        expr("sum(resolution_hours) AS hours"),
        expr("count(resolution_hours) AS timed"),
    )
    most_frequent = (
        "min(IF(category IS NULL, NULL, struct(-complaints, category))).category"
    )
    per_customer = per_category.groupBy("customer_id").agg(
        *(expr(f"sum({name}) AS {name}") for name in _PROFILE_COUNTS),
        expr("min(first_request) AS first_request"),
        expr("max(last_request) AS last_request"),
        expr(f"BIGINT(datediff(DATE'{as_of}', max(last_request))) AS days_since_last"),
        expr("try_divide(sum(hours), sum(timed)) AS avg_resolution_hours"),
        expr(f"{most_frequent} AS top_category"),
    )
    customers = customer_rows.select("customer_id").dropna().distinct()
    return customers.join(per_customer, "customer_id", "left").fillna(
        0, list(_PROFILE_COUNTS)
    )


def compute_segment_rates(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer counts and complaint rates by age and tenure segment."""
    per_customer = complaints.groupBy("customer_id").agg(
        expr("count(1) AS complaints"), expr("count_if(NOT resolved) AS unresolved")
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .groupBy("age_segment", "tenure_segment")
        .agg(
            expr("count(1) AS customers"),
            expr("count(complaints) AS complainants"),
            expr("coalesce(sum(complaints), 0) AS complaints"),
            expr("coalesce(sum(unresolved), 0) AS unresolved"),
        )
        .withColumn("complaints_per_1000", expr("1000 * complaints / customers"))
    )


def rank_monthly_complainants(
    complaints: DataFrame, customer_rows: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each month's top customers by complaint count, with their share of the monthly total."""
    counts = (
        complaints.where("request_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy(month_start("request_date").alias("request_month"), "customer_id")
        .agg(expr("count(1) AS complaints"))
    )
    totals = counts.groupBy("request_month").agg(expr("sum(complaints) AS month_total"))
    order = [desc("complaints"), "customer_id"]
    ranked = materialize(
        top_n_per_key(counts, ["request_month"], order, top_n, "place").join(
            totals, "request_month"
        )
    )
    matched_rows = lookup_join(
        customer_rows,
        ranked.select("customer_id"),
        "customer_id",
        ["name"],
        "left_semi",
    )
    names = get_current_rows(matched_rows, CUSTOMERS, through="name")
    return ranked.join(names, "customer_id", "left").select(
        "request_month",
        "place",
        "customer_id",
        proper_case("name").alias("customer_name"),
        "complaints",
        expr("complaints / month_total AS share"),
    )


def build_signup_cohorts(complaints: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Compute complaint counts and complainant share by signup month and month of tenure."""
    customer_cohorts = materialize(
        with_customer_dates(
            get_current_rows(customer_rows, CUSTOMERS, through="signup_date")
        ).select("customer_id", month_start("signup_date").alias("signup_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("signup_month").agg(
        expr("count(1) AS cohort_size")
    )
    tenure = "INT(months_between(request_month, signup_month)) AS months_since_signup"
    return (
        complaints.where("request_date IS NOT NULL")
        .groupBy("customer_id", month_start("request_date").alias("request_month"))
        .agg(expr("count(1) AS complaints"))
        .join(customer_cohorts, "customer_id")
        .groupBy("signup_month", expr(tenure))
        .agg(expr("sum(complaints) AS complaints"), expr("count(1) AS complainants"))
        .join(cohort_sizes, "signup_month")
        .selectExpr(
            "signup_month",
            "months_since_signup",
            "cohort_size",
            "complaints",
            "complainants",
            "complainants / cohort_size AS complainant_share",
        )
    )


def customer_complaint_profile(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each customer's complaints across all channels in one row."""
    return build_customer_profiles(
        read_complaints(spark, data_dir), read_customer_rows(spark, data_dir), as_of
    )


def segment_complaint_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare age and tenure segments by complaints per 1,000 customers."""
    customers = get_segmented_customers(read_customer_rows(spark, data_dir), as_of)
    return compute_segment_rates(read_complaints(spark, data_dir), customers)


def top_complainants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's top ten customers by complaint count, for account outreach."""
    complaints = read_complaints(spark, data_dir, through="request_date")
    return rank_monthly_complainants(complaints, read_customer_rows(spark, data_dir))


def signup_cohort_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many customers in each signup cohort complain in each month of tenure."""
    complaints = read_complaints(spark, data_dir, through="request_date")
    return build_signup_cohorts(complaints, read_customer_rows(spark, data_dir))
