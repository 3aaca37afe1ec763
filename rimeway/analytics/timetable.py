"""Timetable statistics and passenger temperature exposure for a single service day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    max_by,
    sequence,
    unix_date,
    zeroifnull,
)

from rimeway.functions.timekeys import service_second
from rimeway.operators.skew import lookup_join
from rimeway.transforms.transit import Feed, Network

# A reading is valid for its own hour and this many subsequent hours.
READING_VALIDITY_HOURS = 2


def get_reading_date_range(service_day: date) -> tuple[date, date]:
    """Return the end-exclusive date range of relevant readings. Timetable hours span 0 to 99."""
    return service_day - timedelta(days=1), service_day + timedelta(days=5)


def map_stop_ids_to_stations(network: Network, assignments: DataFrame) -> DataFrame:
    """Map each full `stop_id` to a `sourceid`, using the minimum key if it has several stops."""
    accepted_stops = network.stop_records().filter("accepted")
    stop_keys = accepted_stops.groupBy("stop_id").agg(F.min("bkey").alias("bkey"))
    return stop_keys.join(assignments, "bkey").select("stop_id", "sourceid")


@dataclass(frozen=True)
class ServiceDay:
    """A day on which all trips are assumed to run, with its hourly `temperatures`.

    `stations` is the output of `map_stop_ids_to_stations`.
    """

    day: date
    temperatures: DataFrame
    stations: DataFrame

    def with_temperature(self, departures: DataFrame) -> DataFrame:
        """Add the latest known `temperatur` at each departure's `stop_id` and `second`, if any.

        The as-of join runs as an equi-join by first exploding each reading into the few hours it
        is valid for.
        """
        start_hour = col("hour") - unix_date(lit(self.day)) * 24
        valid_hours = explode(sequence(start_hour, start_hour + READING_VALIDITY_HOURS))
        latest_readings = (
            self.temperatures.withColumn("service_hour", valid_hours)
            .filter("service_hour >= 0")
            .groupBy("sourceid", "service_hour")
            .agg(max_by("value", "hour").alias("temperatur"))
        )
        with_station = lookup_join(departures, self.stations, "stop_id", "left")
        with_hour = with_station.withColumn(
            "service_hour", expr("int(second div 3600)")
        )
        return lookup_join(
            with_hour, latest_readings, ["sourceid", "service_hour"], "left"
        )


def _extract_departures(stop_times: DataFrame) -> DataFrame:
    second = service_second("departure_time").alias("second")
    return stop_times.select("trip_id", "stop_id", second).dropna()


def compute_trip_exposure(stop_times: DataFrame, service_day: ServiceDay) -> DataFrame:
    """Compute each trip's number of departures below freezing and its temperature range."""
    departures = service_day.with_temperature(
        _extract_departures(stop_times).distinct()
    )
    return departures.groupBy("trip_id").agg(
        count("*").alias("calls"),
        count("temperatur").alias("matched_calls"),
        count_if(col("temperatur") < 0).alias("freezing_calls"),
        F.min("temperatur").alias("min_temperatur"),
        F.max("temperatur").alias("max_temperatur"),
    )


def cold_waits(stop_times: DataFrame, service_day: ServiceDay) -> DataFrame:
    """Count the waits between departures per stop and summarize those that end below freezing.

    Simultaneous departures are deduplicated, so even the busiest stop's window partition has at
    most one row per second of the service day.
    """
    prev_departure = lag("second").over(Window.partitionBy("stop_id").orderBy("second"))
    waits = (
        _extract_departures(stop_times)
        .select("stop_id", "second")
        .distinct()
        .withColumn("wait", col("second") - prev_departure)
        .filter("wait is not null")
    )
    cold_wait = expr("if(temperatur < 0, bigint(wait), null)")
    return (
        service_day.with_temperature(waits)
        .groupBy("stop_id")
        .agg(
            count("*").alias("waits"),
            count(cold_wait).alias("cold_waits"),
            zeroifnull(F.sum(cold_wait)).alias("cold_seconds"),
            F.max(cold_wait).alias("longest_cold_seconds"),
        )
    )


def compute_route_sizes(feed: Feed) -> DataFrame:
    """Count trips, calls, stops and stops missing from the feed for each full `route_id`."""
    route_keys, trip_keys, stop_keys = (
        [*feed.scope, key] for key in ("route_id", "trip_id", "stop_id")
    )
    trips = (
        feed.trips.select(*route_keys, "trip_id")
        .filter("route_id is not null")
        .distinct()
    )
    calls_per_stop = (
        feed.stop_times.join(trips, trip_keys).groupBy(*route_keys, "stop_id").count()
    )
    known_stops = feed.stops.select(*stop_keys, lit(True).alias("known")).distinct()
    call_counts = (
        lookup_join(calls_per_stop, known_stops, stop_keys, "left")
        .groupBy(route_keys)
        .agg(
            F.sum("count").alias("calls"),
            count("stop_id").alias("stops"),
            (count("stop_id") - count("known")).alias("unknown_stops"),
        )
    )
    trip_counts = trips.groupBy(route_keys).agg(count("trip_id").alias("trips"))
    return trip_counts.join(call_counts, route_keys, "left").fillna(0)
