"""Test that full-history reports store and shuffle station-day rows, never individual readings."""

import random
from datetime import datetime, timedelta

import pytest

from rimeway.models.forecast import forecast_examples
from rimeway.plans.inputs import Inputs
from rimeway.transforms.readings import hourly_readings
from tests.support.compare import create_entries_df, collect_sorted_rows
from tests.support.results import QUERIES
from tests.support.work import NO_BROADCAST, watching_writes
from tests.support.worlds import (
    entry,
    build_small_dataset,
    make_temperature_observation,
    write_raw_tables,
)


def generate_month_entries() -> list[tuple]:
    """Generate entries near 0 degrees across a year boundary, with missing days, hours and values."""
    rng = random.Random(1)
    start = datetime(2024, 12, 20)
    return [
        entry(
            100 * station + day,
            hour,
            f"WX{station}",
            f"{start + timedelta(days=day, hours=hour):%Y-%m-%dT%H:%M}",
            make_temperature_observation(
                rng.choice([None, -2.5, -1.0, -0.5, 0.0, 0.5, 4.0])
            ),
        )
        for station in range(1, 21)
        for day in range(30)
        for hour in range(24)
        if (station + day) % 11 and rng.random() < 0.95
    ]


MONTH_ENTRIES = generate_month_entries()


@pytest.fixture(scope="module")
def month_dir(tmp_path_factory) -> str:
    tables = build_small_dataset() | {"observation_entries": MONTH_ENTRIES}
    return write_raw_tables(tmp_path_factory.mktemp("month"), **tables)


def test_deduplicating_by_day_returns_same_readings(spark, awkward_dir):
    entries_df = Inputs(spark, awkward_dir).entries
    assert collect_sorted_rows(
        hourly_readings(entries_df, by_day=True)
    ) == collect_sorted_rows(hourly_readings(entries_df))


def test_deduplication_follows_payload_order_across_units_and_extreme_positions(spark):
    kelvin_observation = ("air_temperature", 270.0, "K", 0.0)
    max_int = 2**31 - 1
    entries_df = create_entries_df(
        spark,
        entry(
            5,
            0,
            "WX1",
            "2025-01-01T00:00",
            kelvin_observation,
            make_temperature_observation(1.0),
        ),
        entry(5, max_int, "WX1", "2025-01-01T01:00", kelvin_observation),
        entry(
            5,
            -max_int,
            "WX1",
            "2025-01-01T01:30",
            make_temperature_observation(None),
            make_temperature_observation(2.0),
        ),
        entry(
            2**63 - 1, 0, "WX1", "2025-01-01T02:00", make_temperature_observation(3.0)
        ),
        entry(
            -(2**63),
            max_int,
            "WX1",
            "2025-01-01T02:30",
            ("air_temperature", 4.0, None, 0.0),
        ),
        entry(
            5,
            -max_int - 1,
            "WX1",
            "2025-01-01T23:00",
            make_temperature_observation(5.0),
        ),
        entry(5, None, "WX1", "2025-01-01T23:30", make_temperature_observation(6.0)),
    )
    assert collect_sorted_rows(
        hourly_readings(entries_df, by_day=True), "timek", "value", "unit"
    ) == [
        (0, 270.0, "K"),
        (1, None, "degC"),
        (2, 4.0, None),
        (23, 6.0, "degC"),
    ]


def test_forecast_lag_features_span_day_boundaries_and_missing_days(spark, month_dir):
    series_df = Inputs(spark, month_dir).series
    readings = collect_sorted_rows(
        series_df, "sourceid", "hour", "datek", "timek", "value"
    )
    values = {(station, hour): value for station, hour, *_, value in readings}

    def clipped_change(station, start_hour, end_hour):
        return max(-5, min(5, values[station, end_hour] - values[station, start_hour]))

    expected, labels = {}, {}
    for station, hour, datek, timek, _ in readings:
        base_hour = hour - 3
        if (station, base_hour) in values:
            past_labels = labels.setdefault((station, timek), [])
            rolling_mean = (
                sum(past_labels[-14:]) / len(past_labels[-14:]) if past_labels else 0
            )
            lag_hours = (base_hour - 1, base_hour - 3, base_hour - 24)
            trends = [
                (
                    clipped_change(station, lag_hour, base_hour)
                    if (station, lag_hour) in values
                    else 0
                )
                for lag_hour in lag_hours
            ]
            expected[station, datek, timek] = [
                values[station, base_hour],
                rolling_mean,
                *trends,
            ]
            past_labels.append(clipped_change(station, base_hour, hour))
    assert expected == {
        (row.sourceid, row.datek, row.timek): [
            row.baseline,
            row.features[0],
            *row.features[-3:],
        ]
        for row in forecast_examples(series_df).collect()
    }


def test_allowlist_too_large_to_broadcast_is_joined_to_daily_rows(
    spark, configure, month_dir
):
    configure(NO_BROADCAST)
    with watching_writes() as metrics:
        QUERIES["approx_freezing_stops"](spark, month_dir)
    assert 0 < sum(metrics.shuffled) < len(MONTH_ENTRIES) / 2
