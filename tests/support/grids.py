"""Synthetic stations, stops and readings on regular grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def make_grid(
    spark: SparkSession, grid_size: int, key_col: str, extent_degrees: float = 0.1
) -> DataFrame:
    """Create `grid_size` by `grid_size` points spanning `extent_degrees`, in row-major order."""
    return spark.range(0, grid_size * grid_size, 1, 2).selectExpr(
        f"string(id) as {key_col}",
        f"60 + (id div {grid_size}) * {extent_degrees}d / {grid_size} as latitude",
        f"10 + id % {grid_size} * {extent_degrees}d / {grid_size} as longitude",
    )


def make_station_grid(spark: SparkSession, grid_size: int) -> DataFrame:
    stations_df = make_grid(spark, grid_size, "weatherskey")
    return stations_df.selectExpr(
        "*", "0L as list_no", "bigint(weatherskey) as entry_no"
    )


def make_grid_readings(
    spark: SparkSession, num_stations: int, days: int, hours: int = 1
) -> DataFrame:
    """Create readings for the first `hours` of January's first `days`, with value = station id."""
    return spark.range(0, num_stations * days * hours, 1, 2).selectExpr(
        f"string(id % {num_stations}) as sourceid",
        f"int(20250101 + id div {num_stations} % {days}) as datek",
        f"int(id div {num_stations * days}) as timek",
        f"double(id % {num_stations}) as value",
    )
