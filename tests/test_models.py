"""Test that models score the expected rows, beat baselines on held-out days and avoid leakage."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit, transform

from rimeway.models.forecast import forecast_examples
from rimeway.models.night_freeze import night_examples
from rimeway.models.quality_flags import build_flag_examples
from rimeway.plans.inputs import Inputs
from tests.support.compare import (
    grouped,
    sort_rows,
    collect_sorted_rows,
    specified_table,
)
from tests.support.worlds import build_station_fallback_dataset, write_raw_tables

SCORING_START_DATE_KEY = 20250106
MODEL_QUERIES = [
    "spatial_temperature_model",
    "quality_flag_classifier",
    "temperature_forecast",
    "night_freeze_classifier",
    "station_climate_zones",
]


@pytest.fixture
def result(results, data_dir):
    results.prepare(MODEL_QUERIES, data_dir)
    return lambda name: results.rows(name, data_dir)


@pytest.fixture
def held_out(results, sample_dir):
    return lambda name: results.table(name, sample_dir).to_pandas()


def get_lagged_key(station: str, datek: int, timek: int, hours: int) -> tuple:
    timestamp = datetime(datek // 10000, datek // 100 % 100, datek % 100, timek)
    timestamp -= timedelta(hours=hours)
    return station, int(f"{timestamp:%Y%m%d}"), timestamp.hour


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_forecast_beats_persistence_baseline(held_out):
    predictions = held_out("temperature_forecast")
    mae = (
        predictions[["predicted", "baseline"]]
        .sub(predictions.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted <= 0.85 * mae.baseline


def test_night_freeze_classifier_meets_auc_threshold(held_out):
    predictions = held_out("night_freeze_classifier")
    assert area_under_curve(predictions.froze, predictions.probability) >= 0.8


def test_quality_flag_classifier_scores_every_temperature_observation(result, data_dir):
    expected = {
        (
            row["payload_id"],
            row["entry_pos"],
            row["obs_pos"],
            None if code is None else code != 0,
        )
        for row in specified_table("flat_observations", data_dir).to_pylist()
        for code in [row["quality_code"]]
        if (row["datek"] or 0) >= SCORING_START_DATE_KEY
        and row["element_id"] == "air_temperature"
        if row["value"] is not None and math.isfinite(row["value"])
    }
    rows = result("quality_flag_classifier")
    assert [row[:-1] for row in rows] == sort_rows(expected)
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_quality_flag_classifier_meets_auc_threshold(held_out):
    labelled = held_out("quality_flag_classifier").dropna()
    assert area_under_curve(labelled.suspect.astype(bool), labelled.probability) >= 0.75


def test_spatial_model_covers_hours_without_nearby_readings(results, tmp_path):
    data_dir = write_raw_tables(
        tmp_path, **build_station_fallback_dataset(stop_latitude=60.5)
    )
    rows = results.rows("spatial_temperature_model", data_dir)
    assert [row[2:] for row in rows] == [(hour, 1, float(hour)) for hour in range(8)]


@pytest.mark.parametrize(
    "examples, target, first_unknown",
    [
        (forecast_examples, "datek = 20250112 and timek = 9", (20250112, 7)),
        (night_examples, "datek = 20250112", (20250111, 18)),
    ],
)
def test_features_do_not_leak_future_values(
    spark, awkward_dir, examples, target, first_unknown
):
    series_df = Inputs(spark, awkward_dir).series
    perturbed_value = expr(f"if((datek, timek) >= {first_unknown}, value - 2.5, value)")
    before, after = (
        collect_sorted_rows(examples(df).where(target), "sourceid", "features")
        for df in (series_df, series_df.withColumn("value", perturbed_value))
    )
    assert before and before == after


def test_features_do_not_leak_quality_codes(spark, awkward_dir):
    entries_df = Inputs(spark, awkward_dir).entries
    recoded_observations = transform(
        "observations", lambda obs: obs.withField("quality_code", lit(3.0))
    )
    before, after = (
        collect_sorted_rows(
            build_flag_examples(df), "payload_id", "entry_pos", "obs_pos", "features"
        )
        for df in (
            entries_df,
            entries_df.withColumn("observations", recoded_observations),
        )
    )
    np.testing.assert_allclose(
        [row[-1] for row in before], [row[-1] for row in after], atol=1e-9
    )
