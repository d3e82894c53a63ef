"""Predict which written complaints will miss the resolution target, using arrival-time features."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from caredesk.defaults import RESOLUTION_TARGET_HOURS
from caredesk.feeds import TEXT_COMPLAINT_FEEDS
from caredesk.functions.times import time_literal
from caredesk.learning.binary import (
    fit_logistic_regression,
    evaluate_probabilities,
    with_probability,
)
from caredesk.learning.store import report_model_metrics, save_model
from caredesk.models.current import read_agents, read_complaints
from caredesk.operators.lookup import lookup_join
from caredesk.storage.scratch import materialize
from caredesk.storage.warehouse import Warehouse

MODEL_NAME = "lateness"
SCORE_FROM = datetime(2025, 11, 1)

# Feature hashing avoids a pass to build a vocabulary, and also handles null and unseen values.
HASH_BUCKETS = 2**14
FEATURES = (
    "channel",
    "category",
    "weekday",
    "day_part",
    "agent_id",
    "experience",
    "state",
)


def build_arrival_features(complaints: DataFrame, agents: DataFrame) -> DataFrame:
    """Build features for each dated complaint, with `outcome` labelling whether it was late."""
    dated_complaints = complaints.where("request_date IS NOT NULL")
    return lookup_join(
        dated_complaints, agents, "agent_id", spread_by=["complaint_id"]
    ).selectExpr(
        "channel",
        "complaint_id",
        "request_date",
        "category",
        "weekday(request_date) AS weekday",
        "hour(request_date) div 3 AS day_part",
        "agent_id",
        "experience",
        "state",
        f"DOUBLE(NOT resolved OR resolution_hours > {RESOLUTION_TARGET_HOURS}) AS outcome",
    )


def train_lateness(warehouse: Warehouse, examples: DataFrame) -> PipelineModel | None:
    """Fit and save the model. Identical examples become one weighted row to keep training cheap."""
    weighted_examples = examples.groupBy(*FEATURES, "outcome").agg(
        expr("count(1) AS weight")
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        numFeatures=HASH_BUCKETS,
        outputCol="features",
    )
    model = fit_logistic_regression(weighted_examples, hasher)
    if model:
        model = save_model(warehouse, MODEL_NAME, model)
    return model


def score_lateness(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add `late_probability` using a fitted or loaded model."""
    return with_probability(model, features, "late_probability")


def late_resolution_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    score_from: datetime = SCORE_FROM,
) -> DataFrame:
    """Train on written complaints before `score_from` and score those at or after it."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    complaints = read_complaints(spark, data_dir, TEXT_COMPLAINT_FEEDS)
    features = materialize(
        build_arrival_features(complaints, read_agents(spark, data_dir))
    )
    is_training = col("request_date") < time_literal(score_from)
    model = train_lateness(warehouse, features.where(is_training))
    scored = score_lateness(model, features.where(~is_training))
    report_model_metrics(
        warehouse, MODEL_NAME, evaluate_probabilities(scored, "late_probability")
    )
    return scored.select("channel", "complaint_id", "late_probability")
