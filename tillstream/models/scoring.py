"""Logistic regression over feature columns, shared by the fraud and order propensity models."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, exp, lit

from tillstream import files
from tillstream.operators.ordered import union_by_name

log = logging.getLogger(__name__)

# Scores are rounded to this many decimals, since further digits depend on summation order.
_SCORE_DECIMALS = 6

_PRIOR_WEIGHT = 1e-3


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into a vector, replacing nulls with 0."""
    return array_to_vector(array(*map(_to_double_or_zero, features)))


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


def fit(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the probability that ``label`` is true.

    A weak prior gives both classes some weight, so training succeeds even without labeled rows.
    """
    observed_df = train_df.select(
        build_feature_vector(features).alias("features"),
        label.cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        build_feature_vector([lit(0)] * len(features)).alias("features"),
        col("id").cast("double").alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.05, tol=1e-4, family="binomial"
    )
    return estimator.fit(union_by_name(observed_df, prior_df))


def with_score(
    df: DataFrame,
    model: LogisticRegressionModel,
    features: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add the predicted probability as ``output_col``, sending only the weights to the executors.

    ``model.transform`` would also serialize the training summary and its SparkSession, which cannot
    be serialized once it has observed a metric.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (
        _to_double_or_zero(feature) * weight
        for feature, weight in zip(features, weights, strict=True)
    )
    margin = sum(terms, lit(0.0)) + model.intercept
    return df.withColumn(output_col, F.round(1 / (1 + exp(-margin)), _SCORE_DECIMALS))


@dataclass(frozen=True)
class ModelMetrics:
    """Class counts and ROC AUC on held-out data. The AUC is None unless both classes are present."""

    n_true: int
    n_false: int
    area_under_roc: float | None

    def report(self, spark: SparkSession, path: str) -> None:
        """Write the metrics to a JSON file and log them."""
        files.write_text(spark, path, json.dumps(asdict(self)))
        log.info("%s: %s", path, self)


def evaluate_scores(
    scored_df: DataFrame, score_col: str, label_col: str
) -> ModelMetrics:
    n_true, n_false = scored_df.agg(
        count_if(label_col), count_if(~col(label_col))
    ).first()
    if not (n_true and n_false):
        return ModelMetrics(n_true, n_false, None)
    labeled_df = scored_df.select(
        score_col, col(label_col).cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labeled_df)
    return ModelMetrics(n_true, n_false, auc)
