"""Spatial interpolation of temperature for locations without a station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from rimeway.analytics.surroundings import (
    search_by_hour,
    silent_hours,
    tile_surroundings,
    weighted_means,
)
from rimeway.functions.geo import (
    LAT_LON_COLUMNS,
    XYZ_COLUMNS,
    chord_length,
    has_valid_coordinates,
    unit_vector,
)
from rimeway.models.linear import clip, daily_fourier_terms, fit_ridge, linear_score
from rimeway.operators.nearest import nearest_join
from rimeway.operators.skew import top_per_key
from rimeway.scratch import materialize
from rimeway.transforms.readings import pack_station_days
from rimeway.transforms.stations import TIEBREAK_COLUMNS, to_station_candidates

NEIGHBOURS = 6
BANDWIDTHS_KM = (1.0, 4.0)

_LOCAL_MEAN_COLUMNS = [f"local{index}" for index in range(len(BANDWIDTHS_KM))]
_MAX_PLAUSIBLE_OFFSET = 8.0


class TemperatureSurface:
    """Interpolates the temperature at any location and hour from nearby stations.

    The base estimate is the unweighted mean of the nearest reporting stations. A linear model adds
    a correction from distance-weighted means at several bandwidths, varying by hour of day. It is
    trained leave-one-out, by predicting each station's readings from the other stations.
    """

    def __init__(self, stations: DataFrame, readings: DataFrame):
        station_days = materialize(
            pack_station_days(readings.filter("value is not null"))
        )
        reporting_stations = to_station_candidates(stations).join(
            station_days, "sourceid", "left_semi"
        )
        self._sites = materialize(
            reporting_stations.filter(has_valid_coordinates()).withColumns(
                unit_vector()
            )
        )
        self._days = materialize(
            station_days.join(self._sites.drop(*LAT_LON_COLUMNS), "sourceid")
        )

        label = clip(col("actual") - col("base"), _MAX_PLAUSIBLE_OFFSET).alias("label")
        train_df = materialize(
            _compute_offsets(self._means_of_others()).select(
                label, "timek", *_LOCAL_MEAN_COLUMNS
            )
        )
        self.model = fit_ridge(
            _features(train_df.dropna(subset="label")).select("label", "features")
        )

    def estimate(self, locations: DataFrame, key: str) -> DataFrame:
        """Return `key`, `datek`, `timek`, `stations` and `value` for each hour with any reading.

        If none of a location's neighbours reported in an hour, fall back to the nearest stations
        that did.
        """
        locations = materialize(
            locations.filter(has_valid_coordinates()).select(key, *LAT_LON_COLUMNS)
        )
        tiles = tile_surroundings(
            self._around(locations, NEIGHBOURS), locations.columns, **_weights()
        )
        fallback_means = self._stand_in_means(
            silent_hours(tiles, self._days, NEIGHBOURS), key
        )
        means = weighted_means(tiles, key, self._days, NEIGHBOURS, *_weights())
        features_df = _features(_compute_offsets(means.unionByName(fallback_means)))
        value = (col("base") + linear_score(self.model)).alias("value")
        return features_df.select(key, "datek", "timek", "stations", value)

    def _around(self, locations: DataFrame, neighbours: int) -> DataFrame:
        points = locations.withColumns(unit_vector())
        sites = self._sites.drop(*LAT_LON_COLUMNS)
        return nearest_join(
            points, sites, XYZ_COLUMNS, TIEBREAK_COLUMNS, neighbours=neighbours
        )

    def _means_of_others(self) -> DataFrame:
        """Return each station's `actual` readings with the leave-one-out means of its neighbours.

        Each station is appended as its own last neighbour, where it only contributes to `actual`.
        """
        targets = self._sites.select(col("sourceid").alias("target"), *LAT_LON_COLUMNS)
        candidates = self._around(targets, NEIGHBOURS + 1).filter("sourceid != target")
        self_pairs = targets.selectExpr(
            "*", "target as sourceid", f"{NEIGHBOURS + 1} as place"
        )
        nearest = top_per_key(candidates, ["target"], ["place"], NEIGHBOURS)
        is_self = col("sourceid") == col("target")
        weights = {name: when(~is_self, weight) for name, weight in _weights().items()}
        weights["actual"] = is_self.cast("int")
        neighbour_pairs = nearest.unionByName(self_pairs, allowMissingColumns=True)
        tiles = tile_surroundings(neighbour_pairs, targets.columns, **weights)
        return weighted_means(tiles, "target", self._days, NEIGHBOURS + 1, *weights)

    def _stand_in_means(self, location_hours: DataFrame, key: str) -> DataFrame:
        points = location_hours.withColumns(unit_vector())
        nearest_readings = search_by_hour(points, self._days, XYZ_COLUMNS, NEIGHBOURS)
        means = [
            try_divide(F.sum(weight * col("value")), F.sum(weight)).alias(name)
            for name, weight in _weights().items()
        ]
        station_count = count("*").cast("int").alias("stations")
        return nearest_readings.groupBy(key, "datek", "timek").agg(
            station_count, *means
        )


def _weights() -> dict[str, Column]:
    """Return uniform `base` weights and an exponential `distance` kernel for each bandwidth."""
    kernels = (exp(-sqrt("distance") / chord_length(km)) for km in BANDWIDTHS_KM)
    return {"base": lit(1), **dict(zip(_LOCAL_MEAN_COLUMNS, kernels))}


def _compute_offsets(hourly_df: DataFrame) -> DataFrame:
    for name in _LOCAL_MEAN_COLUMNS:
        offset = clip(zeroifnull(col(name) - col("base")), _MAX_PLAUSIBLE_OFFSET)
        hourly_df = hourly_df.withColumn(name, offset)
    return hourly_df


def _features(hourly_df: DataFrame) -> DataFrame:
    time_terms = [lit(1), *daily_fourier_terms(harmonics=1)]
    features = [col(name) * term for name in _LOCAL_MEAN_COLUMNS for term in time_terms]
    return hourly_df.withColumn("features", array(*features))
