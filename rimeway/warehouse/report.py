"""Daily report and fact lineage queries over the star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from rimeway.functions.timekeys import day_before, python_date_to_key
from rimeway.operators.bloom import apply_bloom_filter
from rimeway.operators.skew import lookup_join
from rimeway.scratch import materialize
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import (
    DIM_ROUTE,
    DIM_STOP,
    FACT_TEMPERATURE,
    ROUTE_STOP,
    STOP_STATION,
)


def join_route_stop_names(
    bridge: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Join the bridge table to the route and stop names used in reports."""
    with_route = lookup_join(
        bridge, routes.select("routekey", "route_long_name"), "routekey"
    )
    with_names = lookup_join(
        with_route, stops.select("bkey", "buss_stopp_name"), "bkey"
    )
    return with_names.select("route_long_name", "bkey", "buss_stopp_name")


def get_route_station_names(
    bridge: DataFrame, routes: DataFrame, stops: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the max stop name per route name and station, the only one a report can show."""
    joined = join_route_stop_names(bridge, routes, stops).join(assignments, "bkey")
    return joined.groupBy("route_long_name", "sourceid").agg(
        F.max("buss_stopp_name").alias("buss_stopp_name")
    )


def warmest_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's max `temperatur` and its stop name, breaking ties by max stop name."""
    warmest = df.groupBy(*group_cols).agg(
        F.max(struct("temperatur", "buss_stopp_name")).alias("best")
    )
    return warmest.select(*group_cols, "best.buss_stopp_name", "best.temperatur")


def build_daily_warmest_report(
    readings: DataFrame, route_stations: DataFrame
) -> DataFrame:
    """Build the same-day report for every day in `readings`.

    `route_stations` is the output of `get_route_station_names`.
    """
    max_temps = (
        readings.filter(col("value").isNotNull())
        .groupBy("sourceid", col("datek").alias("kdate"))
        .agg(F.max("value").alias("temperatur"))
    )
    return warmest_per_group(
        route_stations.join(max_temps, "sourceid"), "route_long_name", "kdate"
    )


def build_warmest_stops_report(
    warehouse: Warehouse, run_date: date, same_day: bool = False
) -> DataFrame:
    """Return each route's max temperature on the day before `run_date`, warmest route first.

    Routes are grouped by long name. The reported stop is the last by name among the route's stops
    that recorded exactly this temperature on any stored day, or on the report day if `same_day`.
    """
    snapshot = warehouse.snapshot()
    date_key = python_date_to_key(day_before(run_date))
    route_stops = join_route_stop_names(
        snapshot.read(ROUTE_STOP), snapshot.read(DIM_ROUTE), snapshot.read(DIM_STOP)
    )
    max_temps = (
        snapshot.read(FACT_TEMPERATURE, [date_key])
        .filter(col("temperatur").isNotNull())
        .groupBy("bkey")
        .agg(F.max("temperatur").alias("temperatur"))
    )
    report = warmest_per_group(
        lookup_join(route_stops, max_temps, "bkey"), "route_long_name"
    )

    other_days = set(snapshot.days(FACT_TEMPERATURE)) - {date_key}
    if other_days and not same_day:
        report = _apply_historical_tiebreak(
            report, route_stops, snapshot.read(FACT_TEMPERATURE, other_days)
        )
    return report.orderBy(desc("temperatur"), "route_long_name")


def _apply_historical_tiebreak(
    report: DataFrame, route_stops: DataFrame, history: DataFrame
) -> DataFrame:
    """Prefer a stop whose name sorts later if it recorded the route's temperature on another day.

    The history is never fanned out through the bridge table. A Bloom filter on the candidates'
    stops and temperatures is applied during the scan, so few non-matching facts are shuffled.
    """
    reported_stops = report.toDF("route", "holder", "temperatur")
    candidates = materialize(
        lookup_join(
            route_stops, reported_stops, col("route_long_name").eqNullSafe(col("route"))
        )
        .filter("buss_stopp_name >= holder")
        .drop("route")
    )
    later_stops = candidates.filter("buss_stopp_name > holder")
    join_keys = ["bkey", "temperatur"]
    filtered_history = apply_bloom_filter(
        history.select(join_keys), later_stops.select(join_keys)
    ).distinct()
    matched_stops = later_stops.join(filtered_history, join_keys, "left_semi")
    eligible_stops = candidates.filter("buss_stopp_name = holder").unionByName(
        matched_stops
    )
    return warmest_per_group(eligible_stops, "route_long_name")


def summarize_stop_stations(warehouse: Warehouse) -> DataFrame:
    """Summarize the facts per stop and source station, flagging the current assignment."""
    snapshot = warehouse.snapshot()
    fact_stats = (
        snapshot.read(FACT_TEMPERATURE)
        .groupBy("bkey", "weatherskey")
        .agg(
            F.min("kdate").alias("first_kdate"),
            F.max("kdate").alias("last_kdate"),
            count("*").alias("facts"),
            F.min("temperatur").alias("min_temperatur"),
            F.max("temperatur").alias("max_temperatur"),
        )
    )
    return fact_stats.join(snapshot.read(STOP_STATION), "bkey", "left").selectExpr(
        "bkey",
        "weatherskey",
        "weatherskey <=> sourceid as is_current",
        *fact_stats.columns[2:],
    )
