"""Model queries that train on the days before `scored_from` and score the days from then on."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rimeway.functions.timekeys import python_date_to_key
from rimeway.models.climate import assign_zones, build_daily_profiles
from rimeway.models.forecast import forecast, forecast_examples
from rimeway.models.linear import fit_ridge
from rimeway.models.night_freeze import predict_freeze_probabilities, night_examples
from rimeway.models.quality_flags import (
    build_flag_examples,
    predict_suspect_probabilities,
)
from rimeway.models.surface import TemperatureSurface
from rimeway.plans.inputs import Inputs
from rimeway.scratch import materialize, new_scratch_path
from rimeway.transforms.readings import PAYLOAD_ORDER
from rimeway.transforms.stations import filter_allowlisted

TEST_START_DATE = date(2025, 1, 6)


def _train_test_split(
    examples_df: DataFrame, scored_from: date
) -> tuple[DataFrame, DataFrame]:
    examples_df = materialize(examples_df)
    is_train = col("datek") < python_date_to_key(scored_from)
    return examples_df.filter(is_train), examples_df.filter(~is_train)


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = TEST_START_DATE,
    model_location: str | None = None,
) -> DataFrame:
    """Forecast each station's temperature three hours ahead, alongside the observed value.

    The model is saved, to `model_location` if given, and then reloaded for scoring.
    """
    train_df, test_df = _train_test_split(
        forecast_examples(Inputs(spark, data_dir).series), scored_from
    )
    if model := fit_ridge(train_df):
        model_path = model_location or new_scratch_path(spark, "forecast")
        model.save(model_path)
        model = LinearRegressionModel.load(model_path)
    return forecast(model, test_df)


def night_freeze_classifier(
    spark: SparkSession, data_dir: str, scored_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the freeze probability for each station and night, as of the preceding evening."""
    train_df, test_df = _train_test_split(
        night_examples(Inputs(spark, data_dir).series), scored_from
    )
    predictions_df = predict_freeze_probabilities(train_df, test_df)
    return predictions_df.select("sourceid", "datek", "froze", "probability")


def quality_flag_classifier(
    spark: SparkSession, data_dir: str, scored_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the probability that each temperature observation, quality-coded or not, is suspect."""
    train_df, test_df = _train_test_split(
        build_flag_examples(Inputs(spark, data_dir).entries), scored_from
    )
    return predict_suspect_probabilities(train_df, test_df).select(
        *PAYLOAD_ORDER, "suspect", "probability"
    )


def station_climate_zones(
    spark: SparkSession, data_dir: str, zones: int = 4
) -> DataFrame:
    """Cluster stations by their daily temperature profile."""
    profiles_df = materialize(build_daily_profiles(Inputs(spark, data_dir).series))
    return assign_zones(profiles_df, zones).select("sourceid", "swing", "zone")


def spatial_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly temperatures for stops whose station is not allowlisted or has no readings.

    All stations contribute, allowlisted or not; `stations` is the number used for each estimate.
    """
    inputs = Inputs(spark, data_dir)
    readings_df = materialize(inputs.readings.drop("unit"))
    reporting_stations_df = filter_allowlisted(
        readings_df.select("sourceid").distinct(), inputs.allowlist
    )
    uncovered_stops_df = inputs.assignments.join(
        reporting_stations_df.hint("rebalance"), "sourceid", "left_anti"
    )
    surface = TemperatureSurface(inputs.stations, readings_df)
    estimates_df = surface.estimate(
        inputs.stops.join(uncovered_stops_df, "bkey", "left_semi"), "bkey"
    )
    return estimates_df.selectExpr(
        "bkey",
        "datek as kdate",
        "timek as ktime",
        "stations",
        "round(value, 6) as temperatur",
    )
