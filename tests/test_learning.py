"""Tests for the ML models: holdout performance, data leakage and small or empty inputs.

The posts and people in this file are synthetic.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from caredesk.defaults import AS_OF
from caredesk.learning import behavior, churn, forecast, lateness, sentiment, themes
from caredesk.learning.store import load_model
from caredesk.models.current import read_complaints, read_customer_rows
from caredesk.session import create_local_df
from caredesk.sources.tables import read_table
from caredesk.storage.scratch import materialize
from tests.support import assert_rows_equal, run_sql_definition, run_sql, write_tables


def held_out(data_dir: str, table: str) -> pd.DataFrame:
    return run_sql(data_dir, f"SELECT * FROM {table} WHERE holdout").to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def read_model_metrics(spark, model_name: str) -> dict:
    return dict(spark.table(f"quality.{model_name}").collect())


def test_churn_scores_meet_holdout_auc_and_calibration_targets(
    spark, large_dir, warehouse
):
    scores_pdf = churn.churn_propensity(spark, large_dir, warehouse.root).toPandas()
    holdout_pdf = scores_pdf.merge(held_out(large_dir, "churn_labels"))
    auc = area_under_curve(holdout_pdf.churn_probability, holdout_pdf.churned == 1)
    assert len(scores_pdf) == len(run_sql_definition(large_dir, "current_customers"))
    assert auc >= 0.60
    assert holdout_pdf.churn_probability.mean() == pytest.approx(
        holdout_pdf.churned.mean(), abs=0.04
    )
    assert read_model_metrics(spark, "churn")["area_under_curve"] == pytest.approx(
        auc, abs=0.001
    )


def test_holdout_labels_do_not_leak_into_churn_scores(spark, sample_dir, warehouse):
    inputs = read_complaints(spark, sample_dir), read_customer_rows(spark, sample_dir)
    features_df = materialize(churn.build_churn_features(*inputs, AS_OF))
    labels_df = read_table(spark, sample_dir, "churn_labels")
    scores = churn.score_churn(
        churn.train_churn(warehouse, features_df, labels_df), features_df
    ).collect()
    flipped_labels_df = labels_df.withColumn(
        "churned", expr("IF(holdout, 1 - churned, churned)")
    )
    churn.train_churn(warehouse, features_df, flipped_labels_df)
    assert_rows_equal(
        churn.score_churn(load_model(warehouse, churn.MODEL_NAME), features_df), scores
    )


def test_single_class_labels_produce_constant_churn_score(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers_raw=[
            {"customer_id": "C1"},
            {"customer_id": "C2", "signup_date": "2025-11-01"},
        ],
        churn_labels=[{"customer_id": "C1", "churned": 0, "holdout": False}],
    )
    assert_rows_equal(
        churn.churn_propensity(spark, data_dir), [("C1", 0.5), ("C2", 0.5)]
    )


def test_late_resolution_risk_meets_auc_target(spark, large_dir):
    scores_pdf = lateness.late_resolution_risk(spark, large_dir).toPandas()
    eval_pdf = scores_pdf.merge(
        pd.DataFrame(run_sql_definition(large_dir, "current_complaints"))
    )
    assert area_under_curve(eval_pdf.late_probability, ~(eval_pdf.hours <= 24)) >= 0.68


def test_every_recent_written_complaint_has_valid_risk_score(spark, odd_dir):
    scores_df = lateness.late_resolution_risk(spark, odd_dir)
    expected = [
        (row["channel"], row["complaint_id"], True)
        for row in run_sql_definition(odd_dir, "current_complaints")
        if row["channel"] != "call_center"
        and row["request_date"]
        and row["request_date"] >= lateness.SCORE_FROM
    ]
    range_check_df = scores_df.withColumn(
        "late_probability", expr("late_probability BETWEEN 0 AND 1")
    )
    assert_rows_equal(range_check_df, expected)


def test_sentiment_meets_holdout_accuracy_target(spark, large_dir, warehouse):
    predictions_pdf = sentiment.post_sentiment(
        spark, large_dir, warehouse.root
    ).toPandas()
    holdout_pdf = predictions_pdf.merge(held_out(large_dir, "sentiment_labels"))
    accuracy = (holdout_pdf.predicted_sentiment == holdout_pdf.sentiment).mean()
    assert accuracy >= 0.75
    assert read_model_metrics(spark, "sentiment")["accuracy"] == pytest.approx(accuracy)


def test_sentiment_uses_full_text_and_only_valid_training_labels(spark, tmp_path):
    texts = [
        "not good",
        "not bad",
        " NOT BAD ",
        "not, " * 5000 + "bad",
        "not bad",
        "  ",
    ]
    posts = [
        {"complaint_id": str(n), "post_text": text} for n, text in enumerate(texts)
    ]
    labels = [
        {"complaint_id": "0", "sentiment": "negative", "holdout": False},
        {"complaint_id": "1", "sentiment": "positive", "holdout": False},
        {"complaint_id": "2", "sentiment": "negative", "holdout": True},
        {"complaint_id": "4", "sentiment": "unsure", "holdout": False},
    ]
    labeled_dir = write_tables(
        tmp_path / "taught", social_media_raw=posts, sentiment_labels=labels
    )
    unlabeled_dir = write_tables(tmp_path / "untaught", social_media_raw=posts)
    expected = zip("01234", ["negative"] + ["positive"] * 4)
    assert_rows_equal(sentiment.post_sentiment(spark, labeled_dir), expected)
    assert_rows_equal(
        sentiment.post_sentiment(spark, unlabeled_dir), zip("01234", ["neutral"] * 5)
    )


def test_forecast_wape_is_within_fifteen_percent(spark, large_dir):
    daily_pdf = forecast.complaint_volume_forecast(spark, large_dir).toPandas()
    assert len(daily_pdf) == 42
    assert (
        daily_pdf.forecast - daily_pdf.actual
    ).abs().sum() <= 0.15 * daily_pdf.actual.sum()


def test_forecast_ignores_spikes_outlier_dates_and_future_data(spark):
    start = forecast.FORECAST_FROM
    history = {start - timedelta(lag): 10 for lag in range(1, 43)}
    history |= {start - timedelta(3): 500, start - timedelta(400): 1, start: 77}
    rows = [("website", day, count) for day, count in history.items()]
    counts_df = create_local_df(
        spark, rows, "channel string, request_day date, complaints bigint"
    )
    zero_forecasts = [
        (channel, start, 0.0, 0) for channel in ("call_center", "social_media")
    ]
    assert_rows_equal(
        forecast.forecast(counts_df, start, 1),
        [("website", start, 10.0, 77), *zero_forecasts],
    )


def test_forecast_uses_older_history(spark):
    start = forecast.FORECAST_FROM
    rows = [
        ("website", start - timedelta(lag), 100 if lag < 140 else 90)
        for lag in range(1, 200)
    ]
    counts_df = create_local_df(
        spark, rows, "channel string, request_day date, complaints bigint"
    )
    assert (
        100
        < forecast.forecast(counts_df, start, 1).agg(F.max("forecast")).first()[0]
        < 103
    )


def test_behavior_clusters_are_compact_and_converged(spark, sample_dir, warehouse):
    customers_pdf = behavior.customer_behavior_clusters(
        spark, sample_dir, warehouse.root
    ).toPandas()
    points = customers_pdf[list(behavior.SHARE_CONDITIONS)]
    cluster_ids = customers_pdf.cluster_no
    centroids = points.groupby(cluster_ids).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    inertia = squared_distances[np.arange(len(points)), cluster_ids].sum()
    assert inertia <= 0.45 * ((points - points.mean()) ** 2).to_numpy().sum()
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    expected = [
        (n, (cluster_ids == n).sum().item(), *centroids.loc[n].tolist())
        for n in range(5)
    ]
    assert_rows_equal(spark.table("models.behavior_clusters"), expected)


def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, tmp_path):
    calls = [
        {"call_id": customer_id, "customer_id": customer_id} for customer_id in "ab"
    ]
    forms = [{"request_id": "W", "customer_id": "c"}]
    data_dir = write_tables(tmp_path, call_logs_raw=calls, web_forms_raw=forms)
    clusters_df = behavior.customer_behavior_clusters(spark, data_dir)
    assert_rows_equal(
        clusters_df.select("customer_id", "cluster_no"), [("a", 1), ("b", 1), ("c", 0)]
    )


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    shares = [(0.0, 0.0, 0.0), (0.1, 0.0, 0.0), (0.0, 0.0, 1.0)]
    points_df = create_local_df(
        spark, shares, ", ".join(f"{name} double" for name in behavior.SHARE_CONDITIONS)
    )
    centroids = behavior.reseed_empty_clusters(
        points_df, [shares[0], (9.0, 9.0, 9.0)], segments=2
    )
    assert centroids == [shares[0], shares[2]]


def test_all_qualifying_themes_are_returned(spark, tmp_path):
    texts = [f"{a}{b}first {a}{b}second" for a in "klmnopq" for b in "klmnopq"] * 5
    posts = [
        {"complaint_id": str(n), "request_date": "2025-11-04", "post_text": text}
        for n, text in enumerate(texts)
    ]
    themes_df = themes.post_theme_discovery(
        spark, write_tables(tmp_path, social_media_raw=posts)
    )
    assert themes_df.count() == 49


def test_themes_are_full_phrases_shared_across_categories(spark, tmp_path):
    subjects = {
        "billing": "card charge",
        "network": "phone mast",
        "tv": "sports channel",
    }
    phrases = {
        "2025-11-04": "keeps cutting out badly",
        "2025-11-13": "was listed twice",
    }
    posts = [
        {
            "complaint_id": f"{category}{day}{i}",
            "complaint_category": category,
            "request_date": day,
            "post_text": f"Hello team, my {subject} {phrase}. {phrase.upper()}!",
        }
        for category, subject in subjects.items()
        for day, phrase in phrases.items()
        for i in range(4)
    ]
    themes_df = themes.post_theme_discovery(
        spark, write_tables(tmp_path, social_media_raw=posts)
    )
    assert_rows_equal(
        themes_df,
        [
            ("keeps cutting out badly", 12, 3, date(2025, 11, 3), 12, 1.0),
            ("listed twice", 12, 3, date(2025, 11, 10), 12, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        churn.churn_propensity,
        lateness.late_resolution_risk,
        sentiment.post_sentiment,
        behavior.customer_behavior_clusters,
        themes.post_theme_discovery,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
