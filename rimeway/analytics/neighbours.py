"""Spatial outlier detection and error estimates based on neighbouring stations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    bit_or,
    col,
    collect_list,
    expr,
    inline,
    percentile,
    rint,
    sort_array,
    sqrt,
    struct,
    when,
)

from rimeway.functions.geo import (
    CUBE_COLUMNS,
    EARTH_RADIUS_KM,
    LAT_LON_COLUMNS,
    chord_length,
    cube,
    haversine_km,
    has_valid_coordinates,
)
from rimeway.functions.timekeys import HOURS
from rimeway.operators.nearest import nearest_join
from rimeway.operators.radius import aggregate_by_cube, radius_join
from rimeway.operators.skew import first_per_key, lookup_join
from rimeway.operators.tiles import Tiles
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.session import get_shuffle_partitions
from rimeway.transforms.readings import pack_station_days
from rimeway.transforms.stations import TIEBREAK_COLUMNS, to_station_candidates

_HOUR_KEYS = ["datek", "timek"]
_LOCATION_COLUMNS = ("spot_latitude", "spot_longitude")

# Grid cube diagonal as a fraction of the search radius. The prefilter aggregates stations per cube.
_CUBE_SIZE_RATIO = 1 / 3

# Target station-days per histogram task. Each one expands to as many as 24 aggregation groups.
_DAYS_PER_TASK = 20_000


def find_spatial_outliers(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = 5.0,
    threshold_degrees: float = 5.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find readings over `threshold_degrees` from the median of other stations within `radius_km`.

    The median can be far from a reading only if at least half of the neighbours are. A majority-vote
    prefilter uses this to rule out nearly all readings, at a cost independent of station density.
    Only the remaining candidates are joined to their neighbours to compute the exact median. Until
    then, readings are shuffled as packed station-days.
    """
    locations = (
        stations.filter(has_valid_coordinates())
        .select(col("weatherskey").alias("sourceid"), *LAT_LON_COLUMNS)
        .withColumns(cube(chord_length(radius_km * _CUBE_SIZE_RATIO) / math.sqrt(3)))
    )
    valid_readings = readings.filter("value is not null").select(
        "sourceid", *_HOUR_KEYS, "value"
    )
    station_days, tiles = run_concurrently(
        readings.sparkSession,
        lambda: materialize(
            pack_station_days(valid_readings).join(locations, "sourceid")
        ),
        lambda: Tiles(_find_nearby_cubes(locations, radius_km), "cube"),
    )
    candidate_masks = materialize(
        _find_outlier_candidates(station_days, tiles, threshold_degrees)
    )
    candidates = _explode_candidate_hours(
        station_days.join(candidate_masks, ["sourceid", "datek"])
    )
    cube_masks = (
        candidate_masks.join(tiles.places, "sourceid")
        .select(inline("near.cube"), "datek", "doubted")
        .groupBy(*CUBE_COLUMNS, "datek")
        .agg(bit_or("doubted").alias("doubted"))
    )
    neighbour_readings = _explode_candidate_hours(
        lookup_join(station_days, cube_masks, [*CUBE_COLUMNS, "datek"])
    )
    value_counts = neighbour_readings.groupBy(
        *LAT_LON_COLUMNS, *_HOUR_KEYS, "value"
    ).count()
    neighbour_values = materialize(
        value_counts.toDF(*_LOCATION_COLUMNS, *_HOUR_KEYS, "other", "count")
    )
    is_self_match = (
        struct(*LAT_LON_COLUMNS, "value") == struct(*_LOCATION_COLUMNS, "other")
    ).cast("int")
    return (
        radius_join(
            neighbour_values,
            _LOCATION_COLUMNS,
            candidates,
            LAT_LON_COLUMNS,
            radius_km,
            by=_HOUR_KEYS,
            spread_by=[*_LOCATION_COLUMNS, "other"],
        )
        .withColumn("count", col("count") - is_self_match)
        .groupBy("sourceid", *_HOUR_KEYS, "value")
        .agg(
            F.sum("count").cast("int").alias("neighbours"),
            percentile("other", 0.5, col("count")).alias("neighbour_median"),
        )
        .filter(col("neighbours") >= min_neighbours)
        .filter(
            F.round(F.abs(col("value") - col("neighbour_median")), 6)
            > threshold_degrees
        )
    )


def _explode_hours(station_days: DataFrame) -> DataFrame:
    return station_days.selectExpr("*", "posexplode(temps) as (timek, value)").filter(
        "value is not null"
    )


def _explode_candidate_hours(station_days: DataFrame) -> DataFrame:
    candidate_hours = _explode_hours(station_days).filter("getbit(doubted, timek) = 1")
    return candidate_hours.select("sourceid", *_HOUR_KEYS, "value", *LAT_LON_COLUMNS)


def _find_nearby_cubes(locations: DataFrame, radius_km: float) -> DataFrame:
    """List each station's candidate cubes in `near`; `inside` means all their stations are in range."""
    diagonal = sqrt(expr(" + ".join(f"pow(high[{i}] - low[{i}], 2)" for i in range(3))))
    width_km = 2 * EARTH_RADIUS_KM * asin(diagonal / 2) + 1e-6
    cubes = aggregate_by_cube(locations).withColumnsRenamed(
        dict(zip(LAT_LON_COLUMNS, _LOCATION_COLUMNS))
    )
    distance = col("distance_km")
    search_radius_km = radius_km * (1 + _CUBE_SIZE_RATIO) + 1e-6
    nearby_cube = struct(
        struct(*CUBE_COLUMNS).alias("cube"),
        (distance + width_km <= radius_km).alias("inside"),
    )
    return (
        radius_join(
            locations.drop(*CUBE_COLUMNS),
            LAT_LON_COLUMNS,
            cubes,
            _LOCATION_COLUMNS,
            search_radius_km,
            spread_by=["sourceid"],
        )
        .filter(distance - width_km <= radius_km)
        .groupBy("sourceid", *LAT_LON_COLUMNS)
        .agg(sort_array(collect_list(nearby_cube)).alias("near"))
    )


def _build_temperature_histograms(station_days: DataFrame) -> DataFrame:
    """Bin each cube's daily values by hour and degree, stored as parallel arrays in `bands`."""
    num_partitions = max(
        get_shuffle_partitions(station_days.sparkSession),
        math.ceil(station_days.count() / _DAYS_PER_TASK),
    )
    bin_fields = ["timek", "voters", "low", "high"]
    return (
        _explode_hours(station_days.repartition(num_partitions, *CUBE_COLUMNS, "datek"))
        .groupBy(*CUBE_COLUMNS, *_HOUR_KEYS, rint("value"))
        .agg(
            *map(
                expr, ["count(*) as voters", "min(value) as low", "max(value) as high"]
            )
        )
        .groupBy(*CUBE_COLUMNS, "datek")
        .agg(collect_list(struct(*bin_fields)).alias("bands"))
        .select(
            struct(*CUBE_COLUMNS).alias("cube"),
            "datek",
            struct(*[col("bands")[name].alias(name) for name in bin_fields]).alias(
                "bands"
            ),
        )
    )


def _find_outlier_candidates(
    station_days: DataFrame, tiles: Tiles, threshold_degrees: float
) -> DataFrame:
    """Flag the hours in which at least half of the neighbours may differ by more than the threshold.

    Returns a `doubted` bitmask per station and day. Votes are counted per cube and one-degree bin.
    The filter is conservative: any uncertainty counts towards keeping the reading as a candidate.
    """
    bin_diffs_sql = "temps[timek] - bands.low[band], bands.high[band] - temps[timek]"
    may_exceed_threshold = expr(f"greatest({bin_diffs_sql})") > threshold_degrees
    vote = when(may_exceed_threshold, 1.0).when(col("inside"), -1.0).otherwise(0.0)
    # Add 1 to cancel out the vote from the station's own reading.
    hour_bit_exprs = (
        f"if(sum(if(timek = {hour}, votes, 0)) + 1 >= 0, {1 << hour}, 0)"
        for hour in HOURS
    )
    return (
        station_days.join(tiles.places.drop(*LAT_LON_COLUMNS), "sourceid")
        .join(
            tiles.gather(_build_temperature_histograms(station_days), "bands"),
            ["tile", "datek"],
        )
        .selectExpr("*", "inline(near)")
        .selectExpr("*", "nearby[cube] as bands")
        .selectExpr("*", "posexplode(bands.timek) as (band, timek)")
        .withColumn("votes", expr("bands.voters[band]") * vote)
        .groupBy("tile", "datek", "sourceid", "hours")
        .agg(expr(f"hours & ({' | '.join(hour_bit_exprs)}) as doubted"))
        .filter("doubted != 0")
        .select("sourceid", "datek", "doubted")
    )


def compute_nearest_station_errors(
    readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Estimate the error of using the nearest station's temperature, bucketed by whole `km`.

    This is leave-one-out validation: each station is treated as a stop and predicted from its
    nearest other station. Over the `hours` in which both have a value, it reports the mean absolute
    error (`mean_error`) and the fraction of hours on opposite sides of 0 degrees.
    """
    valid_stations = stations.filter(has_valid_coordinates())
    targets = valid_stations.select(
        col("weatherskey").alias("borrower"), *LAT_LON_COLUMNS
    )
    candidates = to_station_candidates(
        valid_stations,
        *[
            col(axis).alias(name)
            for axis, name in zip(LAT_LON_COLUMNS, _LOCATION_COLUMNS)
        ],
    )
    nearest = nearest_join(
        targets, candidates, LAT_LON_COLUMNS, TIEBREAK_COLUMNS, neighbours=2
    )
    pairs = first_per_key(
        nearest.filter("sourceid != borrower"), ["borrower"], ["place"]
    )
    station_days = materialize(
        pack_station_days(readings).select("sourceid", "datek", "temps")
    )
    return (
        pairs.select(
            "borrower",
            "sourceid",
            haversine_km(LAT_LON_COLUMNS, _LOCATION_COLUMNS).cast("int").alias("km"),
        )
        .join(station_days.toDF("borrower", "datek", "own_temps"), "borrower")
        .join(station_days, ["sourceid", "datek"])
        .selectExpr(
            "km", "borrower", "inline(arrays_zip(own_temps, temps)) as (own, borrowed)"
        )
        .dropna()
        .groupBy("km")
        .agg(
            expr("count(distinct borrower) as stations"),
            expr("count(*) as hours"),
            expr("round(avg(abs(own - borrowed)), 9) as mean_error"),
            expr(
                "count_if((own < 0) != (borrowed < 0)) / count(*) as wrong_side_share"
            ),
        )
    )
