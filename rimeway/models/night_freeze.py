"""Predict overnight freezing at each station from data available in the early evening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, unix_date, when

from rimeway.functions.timekeys import key_to_date
from rimeway.models.linear import (
    clip,
    feature_vector,
    fit_ridge,
    linear_score,
    logistic,
)

DECISION_HOUR = 17
LAST_NIGHT_HOUR = 7

_MAX_PLAUSIBLE_DROP = 15.0
_HISTORY_NIGHTS = 14

# With this slope, the logistic function approximates the standard normal CDF to within 0.01.
_PROBIT_SLOPE = 1.702


def night_examples(series: DataFrame) -> DataFrame:
    """Build one example per station and night, with the prior `evening` value and a `froze` flag.

    The `label` is the overnight low minus the evening value. Features only use data up to the
    decision hour: the station's mean drop, the afternoon trend, and the changes since the previous
    night and the previous evening.
    """

    def value_at_hour(hour: int) -> Column:
        return F.max(when(col("timek") == hour, col("value")))

    station_window = Window.partitionBy("sourceid").orderBy(
        unix_date(key_to_date("datek"))
    )

    def lag_days(column: str, days: int) -> Column:
        return F.max(column).over(station_window.rangeBetween(-days, -days))

    daily_df = series.groupBy("sourceid", "datek").agg(
        F.min(when(col("timek") <= LAST_NIGHT_HOUR, col("value"))).alias("low"),
        value_at_hour(DECISION_HOUR - 3).alias("afternoon"),
        value_at_hour(DECISION_HOUR).alias("at_decision"),
    )
    evening = col("evening")
    lags = [lag_days("afternoon", 1), lag_days("low", 1), lag_days("at_decision", 2)]
    mean_drop = avg("label").over(station_window.rangeBetween(-_HISTORY_NIGHTS, -1))
    features = [
        mean_drop,
        *[clip(evening - value, _MAX_PLAUSIBLE_DROP) for value in lags],
    ]
    null_indicators = [feature.isNull().cast("int") for feature in features]
    return (
        daily_df.withColumn("evening", lag_days("at_decision", 1))
        .withColumn("label", clip(col("low") - evening, _MAX_PLAUSIBLE_DROP))
        .withColumn("features", feature_vector(features + null_indicators))
        .filter(col("label").isNotNull())
        .selectExpr(
            "sourceid", "datek", "low < 0 as froze", "evening", "label", "features"
        )
    )


def predict_freeze_probabilities(train_df: DataFrame, nights: DataFrame) -> DataFrame:
    """Fit a model on `train_df` and add the `probability` of freezing to `nights`.

    The model is a regression on the overnight low, so it works even if the training data has only
    one class. Its RMSE is used to convert the predicted margin from 0 degrees into a probability.
    """
    model = fit_ridge(train_df)
    rmse = max(model.summary.rootMeanSquaredError, 0.1) if model else 1.0
    predicted_low = col("evening") + linear_score(model)
    return nights.withColumn(
        "probability", logistic(-predicted_low * (_PROBIT_SLOPE / rmse))
    )
