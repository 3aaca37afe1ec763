"""Rollups and cubes over the date and time dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    grouping,
    grouping_id,
    lag,
    lit,
    struct,
)

from rimeway.analytics.star import Star
from rimeway.operators.skew import lookup_join
from rimeway.transforms.calendars import build_date_dimension, build_time_dimension
from rimeway.transforms.readings import explode_station_days, pack_station_days


def _sum_weighted_by_stops(measure: str) -> Column:
    """Sum a per-station measure, weighted by the station's `stops` count."""
    return expr(f"sum(stops * {measure})")


def _mean_temperature() -> Column:
    return F.round(
        _sum_weighted_by_stops("total") / _sum_weighted_by_stops("hours"), 9
    ).alias("mean_temperatur")


def _join_date_dimension(df: DataFrame) -> DataFrame:
    """Broadcast join the date dimension, which has one row per day of a fixed date range."""
    return df.join(broadcast(build_date_dimension(df.sparkSession)), "datek")


def _join_time_dimension(df: DataFrame) -> DataFrame:
    """Broadcast join the time dimension, which has only 25 rows."""
    return df.join(broadcast(build_time_dimension(df.sparkSession)), "timek")


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up stop temperatures by day, ISO week, ISO year and grand total.

    Each stop maps to one station, so the distinct stop count can be computed as a sum: a station
    contributes its stops only on its first day in each period. This avoids a distinct aggregation,
    so there is only one group per period.
    """
    levels = ["year_actual", "week_of_year", "datek"]
    daily_stats = star.temperatures.groupBy("sourceid", "datek").agg(
        count("*").alias("hours"),
        F.sum("value").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    station_window = Window.partitionBy("sourceid").orderBy("datek")
    period_keys = [struct("sourceid", *levels[:depth]) for depth in (3, 2, 1, 0)]
    period_start_flags = array(
        *[~lag(key).over(station_window).eqNullSafe(key) for key in period_keys]
    )
    stop_counts = array(
        *[expr(f"sum(if(opens[{i}], stops, 0))") for i in range(len(period_keys))]
    )
    level_index = bit_count(grouping_id())
    return (
        _join_date_dimension(daily_stats.join(star.station_stops, "sourceid"))
        .withColumn("opens", period_start_flags)
        .rollup(*levels)
        .agg(
            get(lit(["day", "week", "year", "all"]), level_index).alias("level"),
            _sum_weighted_by_stops("hours").alias("facts"),
            get(stop_counts, level_index).alias("stops"),
            F.min("low").alias("min_temperatur"),
            F.max("high").alias("max_temperatur"),
            _mean_temperature(),
        )
        .selectExpr("level", "* except (level)")
        .withColumnRenamed("datek", "kdate")
    )


def mode_period_cube(star: Star) -> DataFrame:
    """Build a temperature cube by transport mode, period of the day and weekend flag.

    `rolled_up` is a grouping ID with one bit set per rolled-up dimension. A stop may be served by
    several modes, so mode is rolled up at the stop level, where each stop counts once. Rolling up
    the measures instead would count a stop once per mode.
    """
    stop_counts = (
        lookup_join(star.bridge, star.routes, "routekey")
        .groupingSets([["bkey", "type"], ["bkey"]], "bkey", "type")
        .agg(grouping("type").alias("all_types"))
        .join(star.assignments, "bkey")
        .groupBy("sourceid", "all_types", "type")
        .agg(count("*").alias("stops"))
    )
    mode_cols = ["all_types", "type"]
    time_cols = ["time_period_abbrev", "weekend_indr"]
    # Repartition by station so partial aggregation yields 12 groups per station, not 6 per day.
    station_days = pack_station_days(star.temperatures).repartition("sourceid")
    station_stats = (
        _join_time_dimension(explode_station_days(_join_date_dimension(station_days)))
        .groupBy("sourceid", *time_cols)
        .agg(
            count("*").alias("hours"),
            count_if(col("value") < 0).alias("freezing"),
            F.sum("value").alias("total"),
        )
    )
    grouping_sets = [
        mode_cols + time_cols,
        mode_cols + time_cols[:1],
        mode_cols + time_cols[1:],
        mode_cols,
    ]
    return (
        stop_counts.join(station_stats, "sourceid")
        .groupingSets(grouping_sets, *mode_cols, *time_cols)
        .agg(
            grouping_id().alias("left_out"),
            _sum_weighted_by_stops("hours").alias("facts"),
            _sum_weighted_by_stops("freezing").alias("freezing_facts"),
            _mean_temperature(),
        )
        .selectExpr(
            "int(4 * all_types + left_out) as rolled_up",
            "* except (all_types, left_out)",
        )
    )


def calendar_hours(star: Star) -> DataFrame:
    """Return hourly network-wide temperature statistics with all date and time attributes.

    Readings are joined to stop counts as packed station-days and exploded to hours only afterwards.
    """
    hourly_stats = (
        explode_station_days(
            pack_station_days(star.temperatures).join(star.station_stops, "sourceid")
        )
        .groupBy("datek", "timek")
        .agg(
            F.sum("stops").alias("stops"),
            F.min("value").alias("min_temperatur"),
            F.max("value").alias("max_temperatur"),
        )
    )
    return _join_date_dimension(_join_time_dimension(hourly_stats))
