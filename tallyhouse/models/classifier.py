"""Logistic regression helpers shared by the fraud and churn models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, isnotnull, lit

from tallyhouse.functions.measures import or_zero
from tallyhouse.sources.scratch import materialize


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble the given columns into a `features` array of doubles, replacing nulls with 0."""
    values = (or_zero(value.cast("double")) for value in features.values())
    return array(*values).alias("features")


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def fit_classifier(
    training_data: DataFrame, feature_count: int
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean `label` from `features`.

    One all-zero example per class acts as a prior, keeping the fit defined when a class is absent.
    """
    prior = training_data.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), feature_count), col("id").cast("double")
    )
    labelled = materialize(
        training_data.select("features", col("label").cast("double"))
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, tol=1e-4, maxIter=50
    )
    return estimator.fit(_with_vector(labelled.union(prior)))


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Replace `features` with the positive-class probability in `output_col`."""
    passthrough_cols = (column for column in df.columns if column != "features")
    scored = model.transform(_with_vector(df))
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias(output_col)
    )


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the ROC AUC of the labelled rows, or None if either class is absent."""
    labelled = scored.filter(isnotnull(label_col)).select(
        col(label_col).cast("double"), probability_col
    )
    if labelled.select(label_col).distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        labelCol=label_col, rawPredictionCol=probability_col
    )
    return evaluator.evaluate(labelled)
