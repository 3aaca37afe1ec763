"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from rimeway.analytics import sketches
from rimeway.analytics.star import Star
from tests.support.compare import create_df, grouped, read_raw_rows, collect_sorted_rows


def assert_percentiles(rows: list[tuple], values_by_route: dict) -> None:
    assert [row[0] for row in rows] == sorted(values_by_route)
    for route, fact_count, *estimates in rows:
        values = sorted(values_by_route[route])
        assert fact_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= math.ceil(quantile * fact_count) <= max_rank


def test_route_percentiles_with_all_distinct_readings(spark):
    rng = random.Random(1)
    lengths = [1, 2, 7, *range(240, 1300, 23), 9000]
    series = {
        f"s{n}": [rng.gauss(n, 5) for _ in range(hours)]
        for n, hours in enumerate(lengths)
    }
    station_by_stop = {
        f"{station}-{n}": station for station in series for n in range(3)
    }
    bridge = [(route, f"{station}-0") for route, station in enumerate(series)]
    bridge += [
        (-n, stop)
        for n in (2, 3, 5, 9, 150)
        for stop in rng.sample([*station_by_stop], n)
    ]
    star = Star()
    star.bridge = create_df(spark, "routekey bigint, bkey string", bridge)
    star.assignments = create_df(
        spark, "bkey string, sourceid string", station_by_stop.items()
    )
    readings = [
        (station, value) for station, values in series.items() for value in values
    ]
    star.temperatures = create_df(spark, "sourceid string, value double", readings)
    values_by_route = grouped(
        (route, value)
        for route, stop in bridge
        for value in series[station_by_stop[stop]]
    )
    assert_percentiles(
        collect_sorted_rows(sketches.route_percentiles(star)), values_by_route
    )


def assert_heavy_hitters(rows: list[tuple], call_counts: Counter) -> None:
    total = call_counts.total()
    reported_stops = [row[0] for row in rows]
    assert len(reported_stops) == len(set(reported_stops))
    assert {
        stop for stop, count in call_counts.items() if count >= 0.0005 * total
    } <= set(reported_stops)
    for stop, estimate, total_calls in rows:
        assert total_calls == total and call_counts[stop] >= 0.0003 * total
        assert abs(estimate - call_counts[stop]) <= 0.0002 * total


def test_busiest_stops(results, data_dir):
    stops = read_raw_rows(data_dir, "feed_stop_times", "stop_id")
    call_counts = Counter(stop for (stop,) in stops if stop is not None)
    assert_heavy_hitters(results.rows("approx_busiest_stops", data_dir), call_counts)


def test_busiest_stops_when_cardinality_exceeds_sketch_capacity(spark):
    call_counts = Counter({f"quiet {n}": 1 for n in range(200_000)})
    call_counts.update(
        {f"busy {count}": count for count in range(60, 260, 2)}, hub=100_000
    )
    stops = list(call_counts.elements())
    random.Random(2).shuffle(stops)
    stop_times_df = create_df(spark, "stop_id string", zip([*stops, None])).coalesce(2)
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_busiest_stops(stop_times_df)), call_counts
    )
