"""Test the training examples for the temperature quality flag classifier."""

from itertools import product

from rimeway.models.quality_flags import build_flag_examples
from tests.support.compare import create_entries_df, collect_sorted_rows
from tests.support.work import NO_BROADCAST, count_shuffled_rows, watching_writes
from tests.support.worlds import entry, make_temperature_observation


def test_observations_are_shuffled_as_daily_rows(spark, configure):
    configure(NO_BROADCAST)
    entries = [
        entry(
            day,
            hour,
            "WX1",
            f"2025-01-{day:02}T{hour:02}:00",
            make_temperature_observation(1.0),
        )
        for day, hour in product(range(1, 21), range(24))
    ]
    with watching_writes() as metrics:
        examples_df = build_flag_examples(create_entries_df(spark, *entries, *entries))
    assert (
        sum(metrics.shuffled) + count_shuffled_rows(examples_df)
        < examples_df.count()
        == len(entries)
    )


def test_context_window_spans_midnight_but_not_missing_days(spark):
    values = {
        "2024-12-31T23": 1,
        "2025-01-01T00": 3,
        "2025-01-01T23": 4,
        "2025-01-03T00": 5,
    }
    entries = [
        entry(
            1, position, "WX1", f"{hour}:00", make_temperature_observation(float(value))
        )
        for position, (hour, value) in enumerate(values.items())
    ]
    examples_df = build_flag_examples(create_entries_df(spark, *entries))
    deviations_df = examples_df.selectExpr("entry_pos", "features[3] as nearest_miss")
    assert collect_sorted_rows(deviations_df) == [
        (0, 2.0),
        (1, 2.0),
        (2, 0.0),
        (3, 0.0),
    ]
