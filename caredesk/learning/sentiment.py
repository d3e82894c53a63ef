"""Classify the sentiment of social posts with a model trained on manually labelled posts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from caredesk.feeds import SOCIAL
from caredesk.learning.posts import get_current_posts, extract_ngrams
from caredesk.learning.store import report_model_metrics, save_model
from caredesk.sources.tables import read_feed, read_table
from caredesk.storage.scratch import materialize
from caredesk.storage.warehouse import Warehouse

MODEL_NAME = "sentiment"
SENTIMENTS = ("negative", "neutral", "positive")
DEFAULT_SENTIMENT = "neutral"
HASH_BUCKETS = 2**15


def train_sentiment(
    warehouse: Warehouse, posts: DataFrame, labels: DataFrame
) -> PipelineModel | None:
    """Fit the model on the training set, save it, and evaluate it on the holdout set.

    Naive Bayes trains in a single pass and sums counts, so the fit does not depend on row order.
    """
    valid_labels = labels.where(col("sentiment").isin(*SENTIMENTS))
    examples = materialize(posts.join(valid_labels, "complaint_id"))
    model = _fit_naive_bayes(examples.where("NOT holdout"))
    if model:
        model = save_model(warehouse, MODEL_NAME, model)
    metrics = predict_sentiment(model, examples.where("holdout")).selectExpr(
        "DOUBLE(count(1)) AS examples",
        "avg(DOUBLE(predicted_sentiment = sentiment)) AS accuracy",
    )
    report_model_metrics(warehouse, MODEL_NAME, metrics.first().asDict())
    return model


def predict_sentiment(model: PipelineModel | None, posts: DataFrame) -> DataFrame:
    """Add `predicted_sentiment`, based only on each post's full normalized `text`."""
    if model is None:
        return posts.withColumn("predicted_sentiment", lit(DEFAULT_SENTIMENT))
    return model.transform(_with_terms(posts)).select(
        *posts.columns, "predicted_sentiment"
    )


def post_sentiment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on the labelled social posts and predict the sentiment of every post."""
    social_rows = read_feed(spark, data_dir, SOCIAL)
    posts = materialize(get_current_posts(social_rows).select("complaint_id", "text"))
    labels = read_table(spark, data_dir, "sentiment_labels")
    model = train_sentiment(Warehouse.at(spark, warehouse_dir), posts, labels)
    return predict_sentiment(model, posts).drop("text")


def _fit_naive_bayes(examples: DataFrame) -> PipelineModel | None:
    classes = examples.selectExpr("sort_array(collect_set(sentiment))").first()[0]
    if not classes:
        return None
    label = array_position(lit(classes), col("sentiment")) - 1
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS),
        NaiveBayes(probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_sentiment", labels=classes
        ),
    ]
    return Pipeline(stages=stages).fit(_with_terms(examples).withColumn("label", label))


def _with_terms(posts: DataFrame) -> DataFrame:
    """Add unigrams and bigrams as `terms`; bigrams distinguish `not good` from `good`."""
    return posts.withColumn("terms", extract_ngrams("text", max_words=2))
