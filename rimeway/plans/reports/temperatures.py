"""Temperature queries by route, calendar and timetable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rimeway.analytics import cubes, routes, timetable
from rimeway.plans.inputs import Inputs
from rimeway.transforms.readings import (
    filter_entries_between,
    hourly_readings,
    to_hourly_series,
)
from rimeway.transforms.stations import filter_allowlisted

SERVICE_DAY = date(2025, 1, 11)


def warmest_stop_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report for all days, selecting the warmest stop within each day."""
    return routes.warmest_by_day(Inputs(spark, data_dir))


def coldest_stops_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's top three stops by freezing hours, to plan gritting and shelters."""
    return routes.coldest_stops(Inputs(spark, data_dir))


def route_period_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each route's daily mean temperature by the six periods of the day."""
    return routes.period_means(Inputs(spark, data_dir))


def route_temperature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour with the widest temperature spread for each route and day."""
    return routes.widest_spreads(Inputs(spark, data_dir))


def route_freeze_thaw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily freeze-thaw transitions at each route's stops, as a measure of ice risk."""
    return routes.freeze_thaw_counts(Inputs(spark, data_dir))


def route_freezing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which at least one stop of a route is below freezing."""
    return routes.freezing_spells(Inputs(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stop temperatures by day, ISO week, ISO year and overall."""
    return cubes.calendar_rollup(Inputs(spark, data_dir))


def mode_period_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube temperatures by transport mode, period of the day and weekend, counting each fact once."""
    return cubes.mode_period_cube(Inputs(spark, data_dir))


def calendar_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's hourly temperature range with all calendar attributes, for dashboards."""
    return cubes.calendar_hours(Inputs(spark, data_dir))


def _load_service_day(inputs: Inputs, day: date) -> timetable.ServiceDay:
    """Build the `ServiceDay` for `day`, reading only the observations around that date."""
    readings = hourly_readings(
        filter_entries_between(inputs.entries, *timetable.get_reading_date_range(day))
    )
    temperatures = filter_allowlisted(to_hourly_series(readings), inputs.allowlist)
    stop_stations = timetable.map_stop_ids_to_stations(
        inputs.network, inputs.assignments
    )
    return timetable.ServiceDay(day, temperatures, stop_stations)


def trip_temperature_exposure(
    spark: SparkSession, data_dir: str, service_day: date = SERVICE_DAY
) -> DataFrame:
    """Compute each trip's temperature exposure across its departures on one service day."""
    inputs = Inputs(spark, data_dir)
    return timetable.compute_trip_exposure(
        inputs.raw("feed_stop_times"), _load_service_day(inputs, service_day)
    )


def cold_waits(
    spark: SparkSession, data_dir: str, service_day: date = SERVICE_DAY
) -> DataFrame:
    """Compute how long passengers may wait below freezing at each stop on one service day."""
    inputs = Inputs(spark, data_dir)
    return timetable.cold_waits(
        inputs.raw("feed_stop_times"), _load_service_day(inputs, service_day)
    )
