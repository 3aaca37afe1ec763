"""Spatial joins between stops and stations, and station catchment summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from rimeway.functions.geo import (
    LAT_LON_COLUMNS,
    XYZ_COLUMNS,
    haversine_km,
    has_valid_coordinates,
    unit_vector,
)
from rimeway.operators.nearest import nearest_join
from rimeway.operators.radius import radius_join
from rimeway.operators.skew import lookup_join
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.transforms.stations import (
    TIEBREAK_COLUMNS,
    flag_allowlisted,
    to_station_candidates,
)

_STATION_COORDINATES = ("station_latitude", "station_longitude")


def with_assigned_station(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each stop's `bkey` and coordinates, with its warehouse-assigned station as `own`."""
    matched = nearest_join(
        stops.select("bkey", *LAT_LON_COLUMNS),
        to_station_candidates(stations),
        LAT_LON_COLUMNS,
        TIEBREAK_COLUMNS,
    )
    return matched.select("bkey", *LAT_LON_COLUMNS, col("sourceid").alias("own"))


def _get_valid_station_locations(stations: DataFrame) -> DataFrame:
    locations = to_station_candidates(stations).filter(has_valid_coordinates())
    return locations.withColumnsRenamed(
        dict(zip(LAT_LON_COLUMNS, _STATION_COORDINATES))
    )


def find_nearest_stations(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Find each stop's nearest station by great-circle distance.

    `differs` is true if that is not the stop's assigned station. Ties between co-located stations
    are broken by catalogue order. Ties between different locations that are equidistant within
    double precision are broken arbitrarily.
    """
    stop_vectors = with_assigned_station(
        stops.filter(has_valid_coordinates()), stations
    ).withColumns(unit_vector())
    station_vectors = _get_valid_station_locations(stations).withColumns(
        unit_vector(_STATION_COORDINATES)
    )
    return nearest_join(
        stop_vectors, station_vectors, XYZ_COLUMNS, TIEBREAK_COLUMNS
    ).select(
        "bkey",
        "sourceid",
        haversine_km(LAT_LON_COLUMNS, _STATION_COORDINATES).alias("distance_km"),
        expr("sourceid is distinct from own").alias("differs"),
    )


def find_stations_within(
    stops: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Find all stop-station pairs with a great-circle distance of at most `radius_km`."""
    stop_locations = materialize(
        stops.filter(has_valid_coordinates()).select("bkey", *LAT_LON_COLUMNS)
    )
    pairs = radius_join(
        stop_locations,
        LAT_LON_COLUMNS,
        _get_valid_station_locations(stations),
        _STATION_COORDINATES,
        radius_km,
        spread_by=["bkey"],
    )
    return pairs.select("bkey", "sourceid", "distance_km")


def summarize_catchments(
    stations: DataFrame, assignments: DataFrame, bridge: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Count the stops and routes that depend on each station. `assignments` must include `distance`."""
    materialized_bridge, assigned_stops = run_concurrently(
        stations.sparkSession,
        lambda: materialize(bridge),
        lambda: materialize(assignments.filter("sourceid is not null")),
    )
    served_stops = materialized_bridge.select(
        "bkey", lit(True).alias("served")
    ).distinct()
    stop_stats = (
        assigned_stops.join(served_stops, "bkey", "left")
        .groupBy("sourceid")
        .agg(
            count("*").alias("stops"),
            count("served").alias("served_stops"),
            F.max("distance").alias("max_distance"),
        )
    )
    route_stations = (
        materialized_bridge.join(assigned_stops, "bkey")
        .select("routekey", "sourceid")
        .distinct()
    )
    station_counts = route_stations.groupBy("routekey").agg(
        count("*").alias("stations")
    )
    route_stats = (
        lookup_join(route_stations, station_counts, "routekey")
        .groupBy("sourceid")
        .agg(
            count("*").alias("routes"),
            count_if(col("stations") == 1).alias("sole_routes"),
        )
    )
    count_cols = ["stops", "served_stops", "routes", "sole_routes"]
    return (
        flag_allowlisted(to_station_candidates(stations), allowlist)
        .join(stop_stats, "sourceid", "left")
        .join(route_stats, "sourceid", "left")
        .fillna(0, count_cols)
        .select(
            col("sourceid").alias("weatherskey"), "listed", *count_cols, "max_distance"
        )
    )
