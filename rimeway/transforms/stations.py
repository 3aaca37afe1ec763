"""Extract weather stations and assign each stop to its nearest station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, get, lit, struct, when

from rimeway.functions.geo import LAT_LON_COLUMNS, geometry_decimals
from rimeway.operators.integrity import ValidationResult, any_null
from rimeway.operators.nearest import nearest_join
from rimeway.operators.skew import first_per_key, lookup_join

STATION_COLUMNS = ("weatherskey", "name", "latitude", "longitude")

# A station's catalog position: its source list and its index within that list.
POSITION_COLUMNS = ("list_no", "entry_no")

# Break distance ties by catalog position. Stations added in the same refresh share a position, so
# they are ordered by ID.
TIEBREAK_COLUMNS = (*POSITION_COLUMNS, "sourceid")


def _validate_and_deduplicate(entries: DataFrame, order_by: list) -> ValidationResult:
    reason = when(col("weatherskey").isNull(), "missing_id").when(
        any_null(LAT_LON_COLUMNS), "missing_coordinates"
    )
    validated = entries.withColumn("reason", reason)
    valid_entries = validated.filter(col("reason").isNull()).drop("reason", "geometry")
    return ValidationResult(
        first_per_key(valid_entries, ["weatherskey"], order_by),
        validated.filter(col("reason").isNotNull()),
    )


def extract_catalog_stations(
    catalog: DataFrame, county: str | None = None
) -> ValidationResult:
    """Keep the first valid catalog entry per station ID, optionally filtered to one county."""
    if county is not None:
        catalog = catalog.filter(col("county") == county)
    coordinates = geometry_decimals("geometry")
    entries = catalog.withColumnRenamed("id", "weatherskey").withColumns(
        {
            "latitude": get(coordinates, 1),
            "longitude": get(coordinates, 0),
            "list_no": lit(0).cast("bigint"),
        }
    )
    return _validate_and_deduplicate(entries, ["entry_no"])


def extract_downloaded_stations(entries: DataFrame) -> ValidationResult:
    """Keep the first valid entry per station ID, preferring the latest downloaded list."""
    return _validate_and_deduplicate(entries, [desc("list_no"), "entry_no"])


def merge_stations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by ID without deleting. Existing stations keep their position; new ones sort last."""
    next_list_no = (existing.agg(F.max("list_no")).first()[0] or 0) + 1
    attributes = struct("name", *LAT_LON_COLUMNS)
    old = existing.select("weatherskey", attributes.alias("old"), *POSITION_COLUMNS)
    new = incoming.select("weatherskey", attributes.alias("new"))
    return (
        old.join(new, "weatherskey", "full")
        .withColumn("details", coalesce("new", "old"))
        .select("weatherskey", "details.*", *POSITION_COLUMNS)
        .fillna({"list_no": next_list_no, "entry_no": 0})
    )


def to_station_candidates(stations: DataFrame, *extra_columns) -> DataFrame:
    """Select the station columns needed for the candidate side of a nearest-neighbor join."""
    return stations.select(
        col("weatherskey").alias("sourceid"),
        *LAT_LON_COLUMNS,
        *POSITION_COLUMNS,
        *extra_columns,
    )


def assign_stations(
    stops: DataFrame,
    stations: DataFrame,
    extra_columns: Sequence[str] = (),
    **join_options,
) -> DataFrame:
    """Assign each stop to its nearest station, measuring distance in squared degrees.

    Returns `bkey`, `sourceid`, `distance`, `place` and any stop coordinates in `extra_columns`.
    A stop is kept with nulls if it has no coordinates or there are no stations. `join_options`
    are passed to `nearest_join`.
    """
    points = stops.select("bkey", *LAT_LON_COLUMNS)
    matched = nearest_join(
        points,
        to_station_candidates(stations),
        LAT_LON_COLUMNS,
        TIEBREAK_COLUMNS,
        **join_options,
    )
    return matched.select("bkey", "sourceid", "distance", "place", *extra_columns)


def filter_allowlisted(
    df: DataFrame, allowlist: DataFrame, station_column: str = "sourceid"
) -> DataFrame:
    """Keep rows whose station ID exactly matches an allowlist entry."""
    return df.join(
        allowlist.select(col("station_id").alias(station_column)),
        station_column,
        "left_semi",
    )


def flag_allowlisted(
    df: DataFrame, allowlist: DataFrame, station_column: str = "sourceid"
) -> DataFrame:
    """Add a boolean `listed` column indicating whether the row's station is on the allowlist."""
    flags = allowlist.select(
        col("station_id").alias(station_column), lit(True).alias("listed")
    )
    return lookup_join(df, flags.distinct(), station_column, "left").fillna(
        {"listed": False}
    )
