"""Geospatial helpers for coordinates and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    regexp_extract_all,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0

LAT_LON_COLUMNS = ("latitude", "longitude")
XYZ_COLUMNS = ("x", "y", "z")
CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")


def geometry_decimals(geometry: Column | str) -> Column:
    """Extract the signed decimals from a geometry string. Points are (longitude, latitude)."""
    return regexp_extract_all(geometry, lit(r"-?[0-9]+\.[0-9]+"), 0).cast(
        "array<double>"
    )


def haversine_km(from_cols: tuple[str, str], to_cols: tuple[str, str]) -> Column:
    """Compute the great-circle distance in km between two pairs of (lat, lon) columns."""
    sin_dlat, sin_dlon = (
        sin(radians(col(a) - col(b)) / 2) for a, b in zip(from_cols, to_cols)
    )
    cos_lat_product = cos(radians(from_cols[0])) * cos(radians(to_cols[0]))
    haversine = least(
        sin_dlat * sin_dlat + cos_lat_product * sin_dlon * sin_dlon, lit(1.0)
    )
    has_coordinates = (sin_dlat + sin_dlon).isNotNull()
    return when(has_coordinates, 2 * EARTH_RADIUS_KM * asin(sqrt(haversine)))


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def unit_vector(lat_lon_cols: tuple[str, str] = LAT_LON_COLUMNS) -> dict[str, Column]:
    """Convert a (lat, lon) point to `x`, `y`, `z` columns on the unit sphere.

    Euclidean distance between these vectors increases with great-circle distance and has no
    discontinuity at the poles or the antimeridian. Equivalent coordinates give the same vector.
    """
    latitude, longitude = map(col, lat_lon_cols)
    longitude = (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def cube(
    cell_size: float, lat_lon_cols: tuple[str, str] = LAT_LON_COLUMNS
) -> dict[str, Column]:
    """Return the `CUBE_COLUMNS` indices of the 3D grid cell containing a point's unit vector."""
    return {
        name: floor(coord / cell_size)
        for name, coord in zip(CUBE_COLUMNS, unit_vector(lat_lon_cols).values())
    }


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between unit vectors."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
