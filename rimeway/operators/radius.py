"""Spatial join on great-circle distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, sequence, struct

from rimeway.functions.geo import (
    CUBE_COLUMNS,
    LAT_LON_COLUMNS,
    chord_length,
    haversine_km,
    unit_vector,
)
from rimeway.operators.skew import FanOutJoin


def radius_join(
    left_df: DataFrame,
    left_coords: tuple[str, str],
    right_df: DataFrame,
    right_coords: tuple[str, str],
    km: float,
    by: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join rows that are at most `km` apart and match on `by`, adding `distance_km`.

    `left_coords` and `right_coords` name (latitude, longitude) columns holding valid coordinates.
    This is an equi-join on the cubes of a 3D grid, so the poles and the antimeridian need no
    special handling. Each left row maps to one cube and each right row is exploded to the at most
    eight cubes within its radius, so no pair is duplicated. Pass the smaller side as `right_df`.
    If the left rows may be heavily skewed toward one cube, pass their key as `spread_by` to salt
    the hot cubes, at the cost of one more scan of `left_df`.
    """
    chord_radius = chord_length(km) * (1 + 1e-9) + 1e-12
    cube_size = 2 * chord_radius
    cube_cols = {
        f"_{axis}": floor(coord / cube_size)
        for axis, coord in unit_vector(left_coords).items()
    }
    for axis, coord in unit_vector(right_coords).items():
        cube_range = sequence(
            floor((coord - chord_radius) / cube_size),
            floor((coord + chord_radius) / cube_size),
        )
        right_df = right_df.withColumn(f"_{axis}", explode(cube_range))
    left_df = left_df.withColumns(cube_cols)
    join_keys = [*cube_cols, *by]
    if spread_by:
        candidates_df = FanOutJoin(left_df, *join_keys).join(
            left_df, right_df, join_keys, spread_by
        )
    else:
        candidates_df = left_df.join(right_df, join_keys)
    return (
        candidates_df.drop(*cube_cols)
        .withColumn("distance_km", haversine_km(left_coords, right_coords))
        .filter(col("distance_km") <= km)
    )


def aggregate_by_cube(points_df: DataFrame) -> DataFrame:
    """Aggregate points by `CUBE_COLUMNS`, so that a dense cluster can be joined as a single row.

    Returns the coordinates of one representative point per cube, and the `low` and `high` corners
    of the bounding box of all its points' unit vectors.
    """
    components = unit_vector().values()
    return (
        points_df.groupBy(*CUBE_COLUMNS)
        .agg(
            F.min(struct(*LAT_LON_COLUMNS)).alias("sample"),
            array(*map(F.min, components)).alias("low"),
            array(*map(F.max, components)).alias("high"),
        )
        .select(*CUBE_COLUMNS, "sample.*", "low", "high")
    )
