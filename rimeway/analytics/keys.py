"""Key and required-value checks on the raw tables, before the load deduplicates or drops rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    isnull,
    lit,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from rimeway.functions.geo import geometry_decimals
from rimeway.functions.ids import short_id, parse_numeric_id
from rimeway.operators.integrity import find_orphans, repeated_keys, union_all
from rimeway.operators.skew import lookup_join
from rimeway.transforms.readings import STATION_HOUR_KEY, extract_good_observations
from rimeway.transforms.transit import Feed, Network, add_route_keys, add_stop_keys
from rimeway.warehouse.tables import DIM_ROUTE, DIM_STATION, DIM_STOP


def _latitude(geometry: str) -> Column:
    return get(geometry_decimals(geometry), 1)


# Required columns per raw table, each mapped to a conversion that must not return null.
REQUIRED_COLUMNS: dict[str, dict[str, Callable[[str], Column]]] = {
    "station_catalog": {"id": col, "geometry": _latitude},
    "feed_stops": {"stop_id": short_id, "stop_name": col},
    "feed_routes": {"route_id": short_id},
    "feed_trips": {"trip_id": col, "route_id": short_id},
    "feed_stop_times": {"trip_id": col, "stop_id": short_id},
}


def find_key_collisions(catalog: DataFrame, feed: Feed) -> DataFrame:
    """Find dimension keys shared by multiple raw rows. `source_ids` > 1 means distinct ids collided."""
    key_specs = [
        (DIM_STATION, catalog, "id", "id"),
        (DIM_STOP, add_stop_keys(feed), "bkey", "stop_id"),
        (DIM_ROUTE, add_route_keys(feed), "routekey", "route_id"),
    ]
    keys = union_all(
        df.select(
            lit(table.name).alias("table_name"),
            col(key_col).cast("string").alias("key_value"),
            col(source_id_col).alias("full_id"),
        )
        for table, df, key_col, source_id_col in key_specs
    )
    source_id_count = count_distinct("full_id").alias("source_ids")
    return repeated_keys(keys, ["table_name", "key_value"], source_id_count)


def find_orphan_keys(
    network: Network, stations: DataFrame, raw_readings: DataFrame
) -> DataFrame:
    """Find foreign keys in stop times, trips and readings that match no loaded row, with counts."""
    feed = network.feed
    loaded_stops = network.stop_records().filter("accepted")
    route_ids = feed.trips.select("route_id").distinct()
    route_keys = route_ids.withColumn("routekey", parse_numeric_id("route_id"))
    loaded_routes = lookup_join(
        route_keys, network.routes().accepted, "routekey", "left_semi"
    )
    station_hours = (
        extract_good_observations(raw_readings).select(*STATION_HOUR_KEY).distinct()
    )
    checks = {
        "call_trip": find_orphans(feed.stop_times, "trip_id", feed.trips, "trip_id"),
        "call_stop": find_orphans(feed.stop_times, "stop_id", loaded_stops, "stop_id"),
        "trip_route": find_orphans(feed.trips, "route_id", loaded_routes, "route_id"),
        "reading_station": find_orphans(
            station_hours, "sourceid", stations, "weatherskey"
        ),
    }
    return union_all(
        orphans.select(lit(name).alias("check_name"), "*")
        for name, orphans in checks.items()
    )


def _find_table_violations(table: str, df: DataFrame) -> DataFrame:
    violation_exprs = [
        when(isnull(column), "null").when(convert(column).isNull(), "unconvertible")
        for column, convert in REQUIRED_COLUMNS[table].items()
    ]
    violations_by_column = map_from_arrays(
        lit(list(REQUIRED_COLUMNS[table])), array(*violation_exprs)
    )
    return (
        df.filter(coalesce(*violation_exprs).isNotNull())
        .select(
            lit(table).alias("table_name"),
            explode(violations_by_column).alias("column_name", "problem"),
            to_json(struct(*df.columns)).alias("row_json"),
        )
        .filter("problem is not null")
    )


def value_violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per null or unconvertible required value, with the source row as JSON."""
    return union_all(
        _find_table_violations(table, df) for table, df in raw_tables.items()
    )


def count_violations(
    raw_tables: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Count the rows checked and the `violations` of each type for every required column."""
    row_counts = union_all(
        df.agg(count("*").alias("rows_checked")).select(
            lit(table).alias("table_name"),
            explode(lit(list(REQUIRED_COLUMNS[table]))).alias("column_name"),
            "rows_checked",
        )
        for table, df in raw_tables.items()
    )
    join_keys = ["table_name", "column_name"]
    violation_counts = violations.groupBy(join_keys).agg(
        expr("count_if(problem = 'null') as null_rows"),
        expr("count_if(problem = 'unconvertible') as unconvertible_rows"),
    )
    return row_counts.join(violation_counts, join_keys, "left").fillna(0)
