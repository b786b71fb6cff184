"""Shared helpers to fit, save and apply linear models.

Features are hashed, so nulls and values not seen in training contribute nothing to a prediction.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillbook.storage import materialize, temporary_scratch

_ESTIMATOR_PARAMS = {"weightCol": "weight", "regParam": 1e-3, "maxIter": 40}
_NUM_HASH_FEATURES = 2**14


def fit_classifier(
    df: DataFrame, features: Sequence[str], label_col: str, path: str
) -> None:
    """Fit and save a logistic regression for a boolean label.

    Identical examples are aggregated into one weighted row. This leaves the fit unchanged, and
    with low-cardinality features the solver iterates over thousands of rows instead of billions.
    """
    grouped = df.groupBy(*features, col(label_col).cast("double").alias("label"))
    weighted = grouped.agg(count("*").alias("weight"))
    _fit(LogisticRegression(tol=1e-3, **_ESTIMATOR_PARAMS), weighted, features, path)


def fit_regression(df: DataFrame, features: Sequence[str], path: str) -> None:
    """Fit and save a least-squares regression on rows with ``label`` and ``weight`` columns."""
    _fit(
        LinearRegression(solver="l-bfgs", tol=1e-5, **_ESTIMATOR_PARAMS),
        df,
        features,
        path,
    )


def with_probability(df: DataFrame, path: str) -> DataFrame:
    """Add ``probability`` from a saved classifier."""
    scored = PipelineModel.load(path).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def with_prediction(df: DataFrame, path: str) -> DataFrame:
    """Add ``prediction`` from a saved regression model."""
    return PipelineModel.load(path).transform(df).select(*df.columns, "prediction")


def _fit(
    estimator: LogisticRegression | LinearRegression,
    df: DataFrame,
    features: Sequence[str],
    path: str,
) -> None:
    # A weak prior for both labels keeps the fit defined when one of them never occurs.
    prior = df.sparkSession.range(2, numPartitions=1)
    prior = prior.selectExpr("double(id) AS label", "0.01D AS weight")
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    with temporary_scratch(df.sparkSession):
        # Materialize because the estimator evaluates its input several times, shuffles included.
        materialized = materialize(df.select(*features, "label", "weight"), "examples")
        train_df = materialized.unionByName(prior, True)
        Pipeline(stages=[hasher, estimator]).fit(train_df).write().overwrite().save(
            path
        )
