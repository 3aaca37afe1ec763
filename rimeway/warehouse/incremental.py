"""Incrementally maintained tables, where only the data affected by new entries is written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, struct

from rimeway.operators.skew import fan_out_join
from rimeway.scratch import materialize
from rimeway.transforms.readings import (
    PAYLOAD_ORDER,
    STATION_HOUR_KEY,
    first_per_hour,
    extract_good_observations,
)
from rimeway.transforms.stations import filter_allowlisted
from rimeway.warehouse.store import Transaction, Warehouse, collect_date_keys
from rimeway.warehouse.tables import STOP_STATION, Table

# Each reading stores its position in payload order, so late-arriving data can be compared with it.
HOURLY_READING = Table(
    "hourly_reading",
    """sourceid string, datek int, timek int, value double, unit string,
    payload_id bigint, entry_pos int, obs_pos int""",
    key=("sourceid", "datek", "timek"),
    day="datek",
    revisable=True,
)

STOP_DAILY_SUMMARY = Table(
    "stop_daily_summary",
    """bkey string, kdate int, hours int, freezing_hours int, min_temperatur double,
    max_temperatur double, mean_temperatur double, coldest_hour int""",
    key=("bkey", "kdate"),
    day="kdate",
)


class MergeResult(NamedTuple):
    """The readings a merge inserted or updated, their date keys, and whether any were updated."""

    readings: DataFrame
    days: list[int]
    overturned: bool = False


def merge_by_key(
    change: Transaction,
    table: Table,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert `df` into a revisable, day-partitioned table, writing only the affected keys.

    `df` must have one row per key. `combine` reduces each key's existing and incoming rows to one.
    """
    if not change.days(table):
        change.append(table, df)
        return
    incoming = materialize(table.conform(df))
    existing = change.read(
        table, collect_date_keys(incoming, table.day), among=incoming.select(*table.key)
    )
    change.revise(table, combine(existing.union(incoming)))


def readings_table_for(table: Table) -> Table:
    """Return the hourly readings table that backs a derived table.

    Each derived table needs its own, because a merge reports a reading as new only once.
    """
    return replace(HOURLY_READING, name=f"{table.name}_readings")


def merge_readings(
    change: Transaction, entries: DataFrame, table: Table = HOURLY_READING
) -> MergeResult:
    """Merge entries, which may arrive out of order, into a table of hourly readings.

    New hours are appended and refetched ones are ignored. An existing reading is updated only in
    the rare case that an incoming one precedes it in payload order.
    """
    incoming = first_per_hour(extract_good_observations(entries))
    if not change.days(table):
        change.append(table, incoming)
        return MergeResult(change.read(table), change.days(table))

    incoming = materialize(incoming)
    sort_key = struct(*PAYLOAD_ORDER)
    existing = change.read(
        table,
        collect_date_keys(incoming, "datek"),
        incoming.select("sourceid", "datek"),
    )
    upserts = materialize(
        incoming.join(
            existing.select(*STATION_HOUR_KEY, sort_key.alias("held")),
            [*STATION_HOUR_KEY],
            "left",
        )
        .filter(col("held").isNull() | (sort_key < col("held")))
        .selectExpr("* except (held)", "held is not null as overturns")
    )
    has_updates_by_day = dict(
        upserts.groupBy("datek").agg(bool_or("overturns")).collect()
    )
    result = MergeResult(
        upserts, sorted(has_updates_by_day), any(has_updates_by_day.values())
    )
    write = change.revise if result.overturned else change.append
    write(table, upserts)
    return result


def aggregate_station_daily_stats(readings: DataFrame) -> DataFrame:
    """Compute daily temperature statistics per station, ignoring null values."""
    non_null_readings = readings.filter("value is not null")
    return non_null_readings.groupBy("sourceid", col("datek").alias("kdate")).agg(
        count("*").alias("hours"),
        count_if(col("value") < 0).alias("freezing_hours"),
        F.min("value").alias("min_temperatur"),
        F.max("value").alias("max_temperatur"),
        F.round(avg("value"), 9).alias("mean_temperatur"),
        F.min(struct("value", "timek"))["timek"].alias("coldest_hour"),
    )


def refresh_daily_summary(
    warehouse: Warehouse, new_entries: DataFrame, allowlist: DataFrame
) -> list[int]:
    """Refresh the daily summary per stop and return the date keys of the overwritten partitions.

    Statistics are computed once per station and then fanned out to its stops.
    """
    readings_table = readings_table_for(STOP_DAILY_SUMMARY)
    with warehouse.begin() as txn:
        days = merge_readings(txn, new_entries, readings_table).days
        station_stats = aggregate_station_daily_stats(
            filter_allowlisted(txn.read(readings_table, days), allowlist)
        )
        stop_stats = fan_out_join(
            txn.read(STOP_STATION), station_stats, "sourceid", "bkey"
        )
        txn.replace_days(STOP_DAILY_SUMMARY, stop_stats, days)
    return days
