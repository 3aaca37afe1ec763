"""Tests comparing the spatial joins with brute-force reference implementations."""

import random
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from rimeway.analytics.neighbours import find_spatial_outliers
from rimeway.operators.clusters import cluster_by_distance
from rimeway.operators.nearest import JoinLimits, nearest_join
from rimeway.operators.nearest.boxtree import BoxTree
from rimeway.operators.radius import radius_join
from rimeway.operators.skew import FanOutJoin
from tests.support.compare import create_df, sort_rows, collect_sorted_rows
from tests.support.geometry import (
    great_circle_km,
    group_nodes_by_label,
    walkable_components,
)

STRATEGIES = {
    "broadcast": JoinLimits(),
    "blocks": JoinLimits(broadcast_sites=0, sites_per_block=16, points_per_task=40),
}
POINT_SCHEMA = "point int, x double, y double, team bigint"
SITE_SCHEMA = "site int, x double, y double, team bigint"


@pytest.fixture(params=STRATEGIES)
def sizes(request) -> JoinLimits:
    return STRATEGIES[request.param]


def generate_skewed_points(count: int, seed: int, teams: list[int]) -> list[tuple]:
    """Generate points: a third identical, a third on a coarse grid with many ties, the rest widely spread."""
    rng = random.Random(seed)
    samplers = [
        lambda: (1.0, 1.0),
        lambda: (rng.randrange(12) / 2, rng.randrange(12) / 2),
        lambda: (rng.gauss(0, 10) ** 3, rng.gauss(0, 10)),
    ]
    ids = rng.sample(range(count), count)
    return [(key, *samplers[n % 3](), rng.choice(teams)) for n, key in enumerate(ids)]


def rank_sites_by_distance(
    point: tuple, sites: list[tuple], by: str | None = None
) -> list[tuple]:
    _, x, y, team = point
    candidates = [site for site in sites if not by or site[3] == team]
    return sorted(
        ((x - a) * (x - a) + (y - b) * (y - b), key) for key, a, b, _ in candidates
    )


def run_nearest_join(spark, points, sites, **options) -> list[tuple]:
    sites_df = create_df(spark, SITE_SCHEMA, sites)
    sites_df = sites_df if options.get("by") else sites_df.drop("team")
    matched_df = nearest_join(
        create_df(spark, POINT_SCHEMA, points),
        sites_df,
        ["x", "y"],
        ["site"],
        **options,
    )
    return collect_sorted_rows(matched_df, "point", "place", "distance", "site")


@pytest.mark.parametrize("neighbours, by", [(1, None), (5, None), (3, "team")])
def test_nearest_join_is_exact_and_breaks_ties_by_lowest_key(
    spark, sizes, neighbours, by
):
    points = generate_skewed_points(400, 1, [-1, 0, 2**40, 7, 8])
    sites = generate_skewed_points(300, 2, [-1, 0, 2**40]) + [(300, 5.0, 5.0, 7)]
    expected = []
    for point in points:
        nearest_sites = rank_sites_by_distance(point, sites, by)[:neighbours]
        matches = [
            (point[0], rank, *match) for rank, match in enumerate(nearest_sites, 1)
        ]
        expected += matches or [(point[0], None, None, None)]
    actual = run_nearest_join(
        spark, points, sites, neighbours=neighbours, by=by, sizes=sizes
    )
    assert actual == sort_rows(expected)


@pytest.mark.parametrize("remote", [1e130, 1e300])
def test_nearest_join_matches_within_group_at_extreme_distances(spark, sizes, remote):
    points = [(team, remote, 0.0, team) for team in range(4)]
    sites = [*generate_skewed_points(200, 4, [0, 1, 2]), (200, remote, 1.0, 1)]
    expected = [
        (point[0], 1, *rank_sites_by_distance(point, sites, "team")[0])
        for point in points[:3]
    ]
    assert run_nearest_join(spark, points, sites, by="team", sizes=sizes) == [
        *expected,
        (3, *[None] * 3),
    ]


def test_nearest_join_leaves_null_and_non_finite_coordinates_unmatched(spark, sizes):
    invalid_rows = [
        (1, None, 0.0, 0),
        (2, float("nan"), 0.0, 0),
        (3, 0.0, float("inf"), 0),
    ]
    points = [*invalid_rows, (4, 0.0, 0.0, 0)]
    sites = [*invalid_rows, (9, 3.0, 4.0, 0)]
    actual = run_nearest_join(spark, points, sites, sizes=sizes)
    assert actual == [(key, None, None, None) for key in (1, 2, 3)] + [(4, 1, 25.0, 9)]


def test_nearest_join_handles_empty_input_on_either_side(spark, sizes):
    single_row = [(1, 0.0, 0.0, 0)]
    assert run_nearest_join(spark, single_row, [], sizes=sizes) == [
        (1, None, None, None)
    ]
    assert run_nearest_join(spark, [], single_row, sizes=sizes) == []


def test_nearest_join_does_not_broadcast_oversized_site_rows(spark):
    points_df = create_df(spark, "x double, y double", [(0.0, 0.0)])
    sites_df = create_df(
        spark, "site string, x double, y double", [("long" * 200, 1.0, 0.0)]
    )
    matched_df = nearest_join(points_df, sites_df, ["x", "y"], ["site"])
    assert collect_sorted_rows(matched_df, "site") == [("long" * 200,)]
    assert matched_df.inputFiles()


coordinates = st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6)
point_lists_3d = st.lists(st.tuples(*[coordinates] * 3), min_size=1, max_size=70)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(points=point_lists_3d, sites=point_lists_3d, neighbours=st.integers(1, 7))
def test_box_tree_matches_brute_force_search(points, sites, neighbours):
    point_coords = np.array(points).T
    site_coords = np.array(sites * 3).T
    squared_distances = sum(
        (a[:, None] - b) ** 2 for a, b in zip(point_coords, site_coords)
    )
    expected = squared_distances.argsort(axis=1, kind="stable")[:, :neighbours]
    _, actual, _ = BoxTree(site_coords, site_coords, neighbours).nearest(point_coords)
    assert actual.tolist() == expected.ravel().tolist()


def generate_global_points(count: int, seed: int, spread: float) -> list[tuple]:
    """Generate points near a town, both poles and the antimeridian, many with identical coordinates."""
    rng = random.Random(seed)
    points = []
    for key in range(count):
        centres = [(60, 0), (90, rng.uniform(-180, 180)), (-90, 0), (0, 180)]
        latitude, longitude = rng.choice(centres)
        lat_offset, lon_offset = (
            rng.gauss(0, spread) * (key % 5 > 0) for _ in range(2)
        )
        latitude = (
            latitude - abs(lat_offset) if latitude > 0 else latitude + abs(lat_offset)
        )
        points.append((key, latitude, (longitude + lon_offset + 180) % 360 - 180))
    return points


def test_radius_join_returns_each_pair_once_including_poles_and_antimeridian(spark):
    left = generate_global_points(200, 1, 0.04)
    right = generate_global_points(120, 2, 0.04)
    pairs_df = radius_join(
        create_df(spark, "a int, lat_a double, lon_a double", left),
        ("lat_a", "lon_a"),
        create_df(spark, "b int, lat_b double, lon_b double", right),
        ("lat_b", "lon_b"),
        km=3,
    )
    all_pairs = [
        (a[0], b[0], great_circle_km(a[1:], b[1:])) for a in left for b in right
    ]
    expected = [
        (a, b, pytest.approx(km, abs=1e-9)) for a, b, km in all_pairs if km <= 3
    ]
    assert collect_sorted_rows(pairs_df, "a", "b", "distance_km") == expected


@pytest.mark.parametrize("spread", [0.003, 0.008])
def test_clusters_match_connected_components_including_long_chains(spark, spread):
    points = generate_global_points(600, 5, spread)
    points += [(1000 + n, 10 + 0.00134 * n, 20.0) for n in range(80)]
    points_df = create_df(spark, "id int, latitude double, longitude double", points)
    clustered_df = cluster_by_distance(points_df, 0.15)
    expected = walkable_components({key: coords for key, *coords in points}, 0.15)
    assert (
        group_nodes_by_label(collect_sorted_rows(clustered_df, "id", "cluster"))
        == expected
    )


def test_spatial_outlier_prefilter_has_no_false_negatives_in_dense_areas(spark):
    rng = random.Random(6)
    locations = {
        f"s{key}": coords for key, *coords in generate_global_points(900, 7, 0.03)
    }
    neighbours_by_station = {
        a: [
            b
            for b in locations
            if a != b and great_circle_km(locations[a], locations[b]) <= 5
        ]
        for a in locations
    }
    # One scenario per hour: Gaussian noise, a sharp front through each area, and bimodal values.
    scenarios = [
        lambda coords: rng.gauss(0, 3),
        lambda coords: 5.5 * (coords[0] % 0.08 < 0.04) + rng.random(),
        lambda coords: rng.choice([0, 5.2]),
    ]
    readings, expected = [], []
    for hour, sample_temperature in enumerate(scenarios):
        values = {
            station: round(sample_temperature(coords), 1)
            for station, coords in locations.items()
        }
        for station, value in values.items():
            readings.append((station, 20250101, hour, value))
            neighbour_values = [
                values[neighbour] for neighbour in neighbours_by_station[station]
            ]
            if (
                len(neighbour_values) >= 3
                and round(abs(value - median(neighbour_values)), 6) > 5
            ):
                expected.append(
                    (
                        *readings[-1],
                        len(neighbour_values),
                        pytest.approx(median(neighbour_values)),
                    )
                )

    stations = [(station, *coords) for station, coords in locations.items()]
    outliers_df = find_spatial_outliers(
        create_df(
            spark, "sourceid string, datek int, timek int, value double", readings
        ),
        create_df(
            spark, "weatherskey string, latitude double, longitude double", stations
        ),
    )
    assert len(expected) > 100 and collect_sorted_rows(outliers_df) == sorted(expected)


def test_neighbour_join_spreads_skewed_hour_across_tasks(spark, monkeypatch):
    pairs_per_task = []
    original_join = FanOutJoin.join

    def spy_join(self, rows, others, on, spread_by):
        pairs_df = original_join(self, rows, others, on, spread_by)
        if "timek" in on:
            pairs_per_task.extend(
                collect_sorted_rows(
                    pairs_df.groupBy(spark_partition_id()).count(), "count"
                )
            )
        return pairs_df

    monkeypatch.setattr(FanOutJoin, "join", spy_join)
    ids_df = spark.range(20_000)
    readings_df = ids_df.selectExpr("string(id)", "20250101", "0", "if(id < 2, 9d, 0)")
    stations_df = ids_df.selectExpr("string(id)", "60 + id / 1e9", "9d")
    outliers_df = find_spatial_outliers(
        readings_df.toDF("sourceid", "datek", "timek", "value"),
        stations_df.toDF("weatherskey", "latitude", "longitude"),
    )
    assert collect_sorted_rows(outliers_df) == [
        (station, 20250101, 0, 9.0, 19_999, 0.0) for station in "01"
    ]
    assert max(pairs_per_task) < (20_000,)
