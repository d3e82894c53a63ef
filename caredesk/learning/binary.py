"""Train and evaluate binary classifiers on a 0/1 `outcome` label."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

RIDGE_PENALTY = 10.0
DEFAULT_PROBABILITY = 0.5
PROBABILITY_DIGITS = 6
SCORE_BINS = 10_000


def fit_logistic_regression(
    examples: DataFrame, featurizer: Transformer
) -> PipelineModel | None:
    """Fit a logistic regression on the featurizer's output, or return None if a class is missing.

    The `weight` column holds frequency weights. Features are assumed to be on a similar scale. The
    L2 penalty does not grow with the training set, so it mainly regularizes rare features.
    """
    has_both_classes, total_weight = examples.selectExpr(
        "min(outcome) < max(outcome)", "sum(weight)"
    ).first()
    if not has_both_classes:
        return None
    regression = LogisticRegression(
        labelCol="outcome",
        weightCol="weight",
        regParam=RIDGE_PENALTY / total_weight,
        standardization=False,
        maxIter=30,
        tol=1e-5,
    )
    return PipelineModel([featurizer, regression.fit(featurizer.transform(examples))])


def with_probability(
    model: PipelineModel | None, df: DataFrame, output_column: str
) -> DataFrame:
    """Add the positive-class probability, or `DEFAULT_PROBABILITY` if there is no model.

    Probabilities are rounded to remove floating-point noise from the order in which task results
    were summed during training.
    """
    if model is None:
        return df.withColumn(output_column, lit(DEFAULT_PROBABILITY))
    probability = F.round(vector_to_array("probability")[1], PROBABILITY_DIGITS)
    return model.transform(df).select(*df.columns, probability.alias(output_column))


def evaluate_probabilities(
    predictions: DataFrame, score_column: str
) -> dict[str, float | None]:
    """Return the example count, predicted and actual positive rates, and ROC AUC.

    AUC is computed from a histogram of the scores to avoid sorting the examples.
    """
    bins = predictions.groupBy(expr(f"INT({score_column} * {SCORE_BINS}) AS bin")).agg(
        expr("sum(outcome) AS yes"),
        expr("sum(1D - outcome) AS no"),
        expr(f"sum({score_column}) AS predicted"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("bin")) - col("no") / 2
    metrics = bins.withColumn("outscored", negatives_below).selectExpr(
        "coalesce(sum(yes + no), 0) AS examples",
        "sum(predicted) / sum(yes + no) AS predicted_rate",
        "sum(yes) / sum(yes + no) AS actual_rate",
        "try_divide(sum(yes * outscored), sum(yes) * sum(no)) AS area_under_curve",
    )
    return metrics.first().asDict()
