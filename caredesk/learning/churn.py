"""Predict customer churn from complaint history, age and tenure."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from caredesk.defaults import AS_OF, RESOLUTION_TARGET_HOURS
from caredesk.feeds import CALLS, SOCIAL
from caredesk.learning.binary import (
    fit_logistic_regression,
    evaluate_probabilities,
    with_probability,
)
from caredesk.learning.store import report_model_metrics, save_model
from caredesk.models.current import (
    read_complaints,
    read_customer_rows,
    get_segmented_customers,
)
from caredesk.sources.tables import read_table
from caredesk.storage.scratch import materialize
from caredesk.storage.warehouse import Warehouse

MODEL_NAME = "churn"

# Cap and log-scale counts so that outliers, such as large business accounts, do not dominate the fit.
_CAPPED_LOG_SQL = "log1p(least({}, 50))"
FEATURES = {
    "has_complained": "complaints > 0",
    "volume": _CAPPED_LOG_SQL.format("complaints"),
    "unresolved_volume": _CAPPED_LOG_SQL.format("unresolved"),
    "slow_volume": _CAPPED_LOG_SQL.format("slow"),
    "recent_volume": _CAPPED_LOG_SQL.format("recent"),
    "unresolved_share": "unresolved / (complaints + 1)",
    "call_share": "calls / (complaints + 1)",
    "social_share": "posts / (complaints + 1)",
    "is_youth": "age_segment = 'Youth'",
    "is_adult": "age_segment = 'Adult'",
    "is_middle_aged": "age_segment = 'Middle-Aged'",
    "is_new": "tenure_segment = 'New'",
    "in_first_year": "(days_since_signup < 365) IS TRUE",
    "is_regular": "tenure_segment = 'Regular'",
}


def build_churn_features(
    complaints: DataFrame, customer_rows: DataFrame, as_of: date
) -> DataFrame:
    """Build one feature row per current customer from the history before `as_of`."""
    cutoff = f"TIMESTAMP_NTZ'{as_of}'"
    is_resolved = f"resolution_date < {cutoff}"
    history = (
        complaints.where(f"(request_date >= {cutoff}) IS NOT TRUE")
        .groupBy("customer_id")
        .agg(
            expr("count(1) AS complaints"),
            expr(f"count_if(({is_resolved}) IS NOT TRUE) AS unresolved"),
            expr(
                f"count_if({is_resolved} AND resolution_hours > {RESOLUTION_TARGET_HOURS}) AS slow"
            ),
            expr(f"count_if(request_date >= {cutoff} - INTERVAL 30 DAYS) AS recent"),
            expr(f"count_if(channel = '{CALLS.channel}') AS calls"),
            expr(f"count_if(channel = '{SOCIAL.channel}') AS posts"),
        )
    )
    return (
        get_segmented_customers(customer_rows, as_of)
        .join(history, "customer_id", "left")
        .fillna(0, history.columns[1:])
        .selectExpr(
            "customer_id",
            *(f"DOUBLE({sql}) AS {name}" for name, sql in FEATURES.items()),
        )
    )


def train_churn(
    warehouse: Warehouse, features: DataFrame, labels: DataFrame
) -> PipelineModel | None:
    """Fit the model on the training set, save it, and evaluate it on the holdout set."""
    outcomes = labels.selectExpr(
        "customer_id", "holdout", "DOUBLE(churned = 1) AS outcome"
    )
    examples = materialize(features.join(outcomes, "customer_id")).withColumn(
        "weight", lit(1.0)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = fit_logistic_regression(examples.where("NOT holdout"), assembler)
    if model:
        model = save_model(warehouse, MODEL_NAME, model)
    scored_holdout = with_probability(
        model, examples.where("holdout"), "churn_probability"
    )
    report_model_metrics(
        warehouse,
        MODEL_NAME,
        evaluate_probabilities(scored_holdout, "churn_probability"),
    )
    return model


def score_churn(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Return `(customer_id, churn_probability)` using a fitted or loaded model."""
    scored = with_probability(model, features, "churn_probability")
    return scored.select("customer_id", "churn_probability")


def churn_propensity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train the churn model and score every current customer."""
    features = materialize(
        build_churn_features(
            read_complaints(spark, data_dir), read_customer_rows(spark, data_dir), as_of
        )
    )
    labels = read_table(spark, data_dir, "churn_labels")
    return score_churn(
        train_churn(Warehouse.at(spark, warehouse_dir), features, labels), features
    )
