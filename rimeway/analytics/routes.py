"""Route-level temperature reports.

A route's facts are its stations' readings, counted once per route stop assigned to the station.
These reports therefore pre-aggregate per station and weight the result by that stop count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lag,
    shiftleft,
    shiftright,
    when,
)

from rimeway.analytics.star import Star
from rimeway.functions.numbers import fast_round
from rimeway.functions.timekeys import HOURS, hour_bit, epoch_hour_to_keys
from rimeway.operators.runs import group_runs
from rimeway.operators.skew import first_per_key, lookup_join, top_per_key
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.transforms.calendars import PERIOD_HOURS, TIME_PERIODS
from rimeway.transforms.readings import pack_station_days
from rimeway.warehouse.report import build_daily_warmest_report, get_route_station_names


def warmest_by_day(star: Star) -> DataFrame:
    """Return each route's daily maximum temperature and a stop that reached it on that day."""
    route_stations = get_route_station_names(
        star.bridge, star.routes, star.stops, star.assignments
    )
    return build_daily_warmest_report(star.temperatures, route_stations)


def coldest_stops(star: Star, places: int = 3) -> DataFrame:
    """Return each route's top `places` stops by freezing hours, then lowest temperature and key."""
    station_stats = (
        star.temperatures.filter("value < 0")
        .groupBy("sourceid")
        .agg(count("*").alias("freezing_hours"), F.min("value").alias("min_temperatur"))
    )
    freezing_stops = lookup_join(
        star.bridge.join(star.assignments, "bkey"), station_stats, "sourceid"
    )
    sort_order = [desc("freezing_hours"), "min_temperatur", "bkey"]
    ranked = top_per_key(freezing_stops, ["routekey"], sort_order, places)
    return lookup_join(ranked, star.stops, "bkey").select(
        "routekey",
        "place",
        "bkey",
        "buss_stopp_name",
        "freezing_hours",
        "min_temperatur",
    )


def period_means(star: Star) -> DataFrame:
    """Compute mean temperatures per route and day, pivoted to one column per period of the day."""
    partial_aggs, mean_aggs = [], []
    for index, (period, _) in enumerate(TIME_PERIODS):
        value_sql = f"if(timek div {PERIOD_HOURS} = {index}, value, null)"
        partial_aggs += [
            expr(f"sum({value_sql}) as sum_{index}"),
            expr(f"count({value_sql}) as n_{index}"),
        ]
        mean = expr(
            f"round(try_divide(sum(stops * sum_{index}), sum(stops * n_{index})), 9)"
        )
        mean_aggs.append(mean.alias(period.lower().replace(" ", "_")))
    station_stats = star.temperatures.groupBy(
        "sourceid", col("datek").alias("kdate")
    ).agg(*partial_aggs)
    route_station_stats = star.route_stations.join(station_stats, "sourceid")
    return route_station_stats.groupBy("routekey", "kdate").agg(*mean_aggs)


def widest_spreads(star: Star) -> DataFrame:
    """Find the hour with the largest temperature spread across stops for each route and day.

    The hour is selected from packed station-days using only the temperatures. The warmest and
    coldest stops are then looked up for that hour only.
    """
    station_days, route_stations = run_concurrently(
        star.bridge.sparkSession,
        lambda: materialize(
            pack_station_days(star.temperatures).withColumnRenamed("datek", "kdate")
        ),
        lambda: materialize(star.route_stations),
    )
    route_station_days = route_stations.join(station_days, "sourceid")
    route_day_keys = ["routekey", "kdate"]
    extremes_sql = ", ".join(
        f"struct(max(temps[{h}]) as high, min(temps[{h}]) as low)" for h in HOURS
    )
    route_hours = (
        route_station_days.groupBy(route_day_keys)
        .agg(expr(f"array({extremes_sql}) as extremes"))
        .selectExpr(*route_day_keys, "posexplode(extremes) as (ktime, extreme)")
        .selectExpr(
            *route_day_keys,
            "ktime",
            "extreme.*",
            "extreme.high - extreme.low as spread",
        )
        .withColumn("spread", fast_round("spread", 6))
    )
    max_spread_hours = first_per_key(
        route_hours, route_day_keys, [desc_nulls_last("spread"), "ktime"]
    )
    return (
        lookup_join(route_station_days, max_spread_hours, route_day_keys)
        .filter("temps[ktime] in (high, low)")
        .groupBy(*route_day_keys, "ktime", "spread")
        .agg(
            expr("min(if(temps[ktime] = high, least_bkey, null)) as warmest_bkey"),
            expr("min(if(temps[ktime] = low, least_bkey, null)) as coldest_bkey"),
        )
    )


def freeze_thaw_counts(star: Star) -> DataFrame:
    """Count how often each route's stops cross 0 degrees between consecutive hours, per day.

    Each station-day is encoded as two hourly bitmasks, `known` and `frozen`, so the window sorts
    daily rows instead of hourly ones.
    """
    station_window = Window.partitionBy("sourceid").orderBy("midnight")
    is_consecutive_day = lag("midnight").over(station_window) == col("midnight") - 24

    def lag_mask_one_hour(mask: str) -> Column:
        previous_day_mask = when(
            is_consecutive_day, lag(mask).over(station_window)
        ).otherwise(0)
        return shiftleft(mask, 1) + shiftright(previous_day_mask, 23)

    station_crossings = (
        star.temperatures.groupBy("sourceid", col("datek").alias("kdate"))
        .agg(
            expr("min(hour - timek) as midnight"),
            bit_or(hour_bit()).alias("known"),
            bit_or(when(col("value") < 0, hour_bit()).otherwise(0)).alias("frozen"),
        )
        .withColumns(
            {f"was_{mask}": lag_mask_one_hour(mask) for mask in ("known", "frozen")}
        )
        .withColumn("crossed", expr("known & was_known & (frozen ^ was_frozen)"))
        .filter("crossed != 0")
        .selectExpr(
            "sourceid",
            "kdate",
            "bit_count(crossed & frozen) as freezes",
            "bit_count(crossed & was_frozen) as thaws",
        )
    )
    return (
        lookup_join(star.route_stations, station_crossings, "sourceid")
        .groupBy("routekey", "kdate")
        .agg(
            expr("sum(stops * freezes) as freezes"),
            expr("sum(stops * thaws) as thaws"),
            expr("sum(stops) as stops_affected"),
        )
    )


def freezing_spells(star: Star) -> DataFrame:
    """Find runs of consecutive hours in which at least one stop on a route is below freezing."""
    route_hours = (
        star.route_stations.join(star.temperatures.filter("value < 0"), "sourceid")
        .groupBy("routekey", "hour")
        .agg(F.min("value").alias("lowest"), F.sum("stops").alias("stops"))
    )
    freezing_runs = group_runs(route_hours, ["routekey"], "hour").agg(
        *epoch_hour_to_keys(F.min("hour"), "start_kdate", "start_ktime"),
        count("*").cast("int").alias("hours"),
        F.min("lowest").alias("min_temperatur"),
        F.max("stops").alias("peak_stops"),
    )
    return freezing_runs.drop("run")
