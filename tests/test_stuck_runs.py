"""Tests that stuck-sensor detection avoids creating a group for every reading."""

from rimeway.analytics import sensors
from tests.support.compare import create_df, collect_sorted_rows


def test_only_repeated_values_are_grouped(spark, monkeypatch):
    input_row_counts = []
    original_group_runs = sensors.group_runs

    def spy_group_runs(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return original_group_runs(df, *args, **kwargs)

    monkeypatch.setattr(sensors, "group_runs", spy_group_runs)
    values = [*range(10, 100), 1, 1, 1, 2, 1, 1, 1, *[3] * 6]
    readings = [("WX1", hour, float(value)) for hour, value in enumerate(values)]
    series_df = create_df(spark, "sourceid string, hour int, value double", readings)
    assert collect_sorted_rows(
        sensors.find_stuck_runs(series_df), "hours", "value"
    ) == [(6, 3.0)]
    assert input_row_counts == [12]
    assert sensors.find_stuck_runs(series_df, min_hours=1).count() == 94
