"""Single-linkage clustering of locations with a distance threshold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, sqrt

from rimeway.functions.geo import (
    CUBE_COLUMNS,
    LAT_LON_COLUMNS,
    XYZ_COLUMNS,
    chord_length,
    cube,
    haversine_km,
    unit_vector,
)
from rimeway.operators.components import connected_components
from rimeway.operators.integrity import union_all
from rimeway.operators.nearest import nearest_join
from rimeway.operators.radius import aggregate_by_cube, radius_join
from rimeway.scratch import materialize

_RIGHT_COORDINATES = ("latitude_b", "longitude_b")


def cluster_by_distance(locations: DataFrame, km: float) -> DataFrame:
    """Add a `cluster` id shared by locations connected through hops of at most `km`.

    To avoid enumerating all close pairs, space is divided into cubes small enough that any two
    points in a cube are within `km`. The occupied cubes are the graph's nodes, each with a bounded
    number of neighbours. Two cubes share an edge if their sample points are within `km`. If only
    their bounding boxes are, a nearest-neighbour search between the cubes decides.
    """
    cube_size = chord_length(km) / math.sqrt(3) * (1 - 1e-9)
    points = locations.withColumns(unit_vector() | cube(cube_size))
    cubes = materialize(
        aggregate_by_cube(points).withColumn("a", monotonically_increasing_id())
    )
    points = points.join(cubes.select(*CUBE_COLUMNS, "a"), list(CUBE_COLUMNS))

    candidate_pairs = materialize(_find_nearby_cube_pairs(cubes, km))
    unresolved_pairs = candidate_pairs.filter(col("distance_km") > km).select("a", "b")
    edge_dfs = [
        cubes.selectExpr("a", "a as b"),
        candidate_pairs.filter(col("distance_km") <= km).select("a", "b"),
        _filter_connected_pairs(
            unresolved_pairs, points.select("a", *LAT_LON_COLUMNS, *XYZ_COLUMNS), km
        ),
    ]
    labels = connected_components(union_all(edge_dfs)).toDF("a", "cluster")
    return points.join(labels, "a").select(*locations.columns, "cluster")


def _find_nearby_cube_pairs(cubes: DataFrame, km: float) -> DataFrame:
    """Return cube pairs with bounding boxes within `km`, and the distance between their samples."""
    right_cubes = cubes.select("a", *LAT_LON_COLUMNS, "low", "high").toDF(
        "b", *_RIGHT_COORDINATES, "low_b", "high_b"
    )
    gaps = [
        f"greatest(low[{i}] - high_b[{i}], low_b[{i}] - high[{i}], 0)" for i in range(3)
    ]
    box_distance = sqrt(expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)))
    return (
        radius_join(cubes, LAT_LON_COLUMNS, right_cubes, _RIGHT_COORDINATES, 3 * km)
        .filter((col("a") < col("b")) & (box_distance <= chord_length(km) * (1 + 1e-9)))
        .select("a", "b", "distance_km")
    )


def _filter_connected_pairs(
    pairs: DataFrame, points: DataFrame, km: float
) -> DataFrame:
    """Keep the cube pairs where some point in `a` is within `km` of some point in `b`."""
    targets = points.toDF("b", *_RIGHT_COORDINATES, *XYZ_COLUMNS).join(
        pairs, "b", "left_semi"
    )
    closest = nearest_join(
        points.join(pairs, "a"), targets, XYZ_COLUMNS, _RIGHT_COORDINATES, by="b"
    )
    return closest.filter(
        haversine_km(LAT_LON_COLUMNS, _RIGHT_COORDINATES) <= km
    ).select("a", "b")
