"""Shared helpers for fitting and scoring linear models."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, cos, exp, lit, sin, when, zeroifnull


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble a feature array. Features are differences or sinusoids, so nulls default to 0."""
    return array(*[zeroifnull(feature).cast("double") for feature in features])


def vectorize_features(df: DataFrame) -> DataFrame:
    """Convert the `features` array to an MLlib vector."""
    return df.withColumn("features", array_to_vector(col("features")))


def clip(value: Column, bound: float) -> Column:
    """Clip `value` to [-bound, bound] so that outliers cannot dominate a fit."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def daily_fourier_terms(hour_col: str = "timek", harmonics: int = 2) -> list[Column]:
    """Return sine and cosine terms of the hour of day for each harmonic."""
    angles = [col(hour_col) * (2 * math.pi * n / 24) for n in range(1, harmonics + 1)]
    return [trig_fn(angle) for angle in angles for trig_fn in (sin, cos)]


def fit_ridge(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression on `features` and `label` in one pass. Return None for empty input."""
    if examples.isEmpty():
        return None
    return LinearRegression(solver="normal", regParam=0.001).fit(
        vectorize_features(examples)
    )


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel | None,
) -> Column:
    """Return the model's linear predictor over `features`, or 0 if the model is None.

    A native expression is compiled into the scan, whereas `transform` would call a UDF per row.
    """
    if model is None:
        return lit(0.0)
    weights = model.coefficients.toArray().tolist()
    return (
        sum(col("features")[i] * weight for i, weight in enumerate(weights))
        + model.intercept
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
