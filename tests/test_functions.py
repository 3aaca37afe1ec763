"""Test column expressions against pure-Python reference implementations."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rimeway.functions import geo, ids, numbers, timekeys
from tests.support import feeds
from tests.support.compare import create_df

batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def text_lists(alphabet: str):
    return st.lists(st.none() | st.text(alphabet, max_size=6), min_size=60, max_size=80)


def evaluate(spark, expression, data_type: str, values) -> list:
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


@batch_settings
@given(values=text_lists("007:: _aø٣²\n"))
def test_short_id_extracts_trailing_ascii_number(spark, values):
    assert evaluate(spark, ids.short_id("x"), "string", values) == list(
        map(feeds.digits, values)
    )


@batch_settings
@given(values=text_lists("0199.-+ed "))
def test_only_plain_decimals_are_parsed(spark, values):
    parsed = evaluate(spark, numbers.parse_decimal("x"), "string", values)
    assert parsed == list(map(feeds.coordinate, values))


def test_fast_round_matches_builtin_round(spark):
    values = [
        None,
        0.0,
        -1e-12,
        1 / 3,
        -2 / 3,
        1 / 1024,
        -1 / 1024,
        1e6 / 7,
        1e300,
        float("inf"),
    ]
    fast_expr = numbers.fast_round("x", 9)
    builtin_expr = F.round("x", 9)
    assert evaluate(spark, fast_expr, "double", values) == evaluate(
        spark, builtin_expr, "double", values
    )


@pytest.mark.parametrize(
    "expression, cases",
    [
        (
            ids.station_of,
            {"WX1:0": "WX1", "WX1:12:3": "WX1", "WX1": "WX1", ":0": "", None: None},
        ),
        (
            geo.geometry_decimals,
            {"[-8.5, 70.25]": [-8.5, 70.25], "[10, 60.5]": [60.5], "": []},
        ),
        (
            timekeys.service_second,
            {
                "7:05:09": 25509,
                "25:00:00": 90000,
                "7:5:09": None,
                "07:60:00": None,
                "": None,
            },
        ),
        (
            timekeys.is_calendar_stamp,
            {
                "2000-01-01T00": True,
                "2024-02-29T23:59:00+01:00": True,
                "2079-12-31T23~": True,
                "2025-02-29T00": False,
                "2025-01-01T24": False,
                "1999-12-31T23": False,
                "2080-01-01T00": False,
                "2025-01-01": False,
            },
        ),
    ],
)
def test_string_parsing_expressions(spark, expression, cases):
    assert evaluate(spark, expression("x"), "string", cases) == list(cases.values())


def test_epoch_hours_round_trip_across_days_and_years(spark):
    hours = [-1, 0, *range(262_968, 964_000, 4999)]
    timestamps = [datetime(1970, 1, 1) + timedelta(hours=hour) for hour in hours]
    keys_df = create_df(spark, "hour int", zip(hours)).select(
        *timekeys.epoch_hour_to_keys("hour")
    )
    assert keys_df.select("*", timekeys.keys_to_epoch_hour()).collect() == [
        (timekeys.python_date_to_key(timestamp), timestamp.hour, hour)
        for timestamp, hour in zip(timestamps, hours)
    ]
