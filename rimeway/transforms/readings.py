"""Transform nested observation entries into one quality-checked reading per station and hour."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, datediff, desc, expr

from rimeway.functions.ids import station_of
from rimeway.functions.numbers import finite_or_null
from rimeway.functions.timekeys import (
    HOURS,
    collect_hourly_array,
    hour_bit,
    keys_to_epoch_hour,
    is_calendar_stamp,
    timestamp_to_date,
    timestamp_to_date_key,
    timestamp_to_hour_key,
)
from rimeway.operators.skew import first_per_key

# The element stored in the warehouse, and the weather service's quality code for a good value.
AIR_TEMPERATURE = "air_temperature"
GOOD_QUALITY = 0

STATION_HOUR_KEY = ("datek", "sourceid", "timek")
PAYLOAD_ORDER = ("payload_id", "entry_pos", "obs_pos")
READING_COLUMNS = ("sourceid", "datek", "timek", "value", "unit")

_STATION_DAY_KEY = ("sourceid", "datek")
# Packs (`entry_pos`, `obs_pos`) into a single sort key. A null `entry_pos` sorts first.
_PAYLOAD_POSITION_EXPR = (
    "shiftleft(coalesce(bigint(entry_pos), -2147483649), 31) + obs_pos"
)


def is_usable_entry() -> Column:
    """Check that an entry has a source ID and a valid reference timestamp."""
    return col("source_id").isNotNull() & is_calendar_stamp("reference_time")


def arrived_on_time(deadline_hour: int = 6) -> Column:
    """Check that an entry was fetched before `deadline_hour` on the day after it was measured."""
    delay_days = datediff(
        col("fetched_at").cast("date"), timestamp_to_date("reference_time")
    )
    return (delay_days < 1) | (
        (delay_days == 1) & (F.hour("fetched_at") < deadline_hour)
    )


def filter_entries_between(entries: DataFrame, start: date, end: date) -> DataFrame:
    """Return entries measured between `start` (inclusive) and `end` (exclusive).

    Comparing the raw string allows predicate pushdown to skip Parquet files and row groups.
    """
    reference_time = col("reference_time")
    return entries.filter(
        (reference_time >= start.isoformat()) & (reference_time < end.isoformat())
    )


def filter_usable_entries(entries: DataFrame) -> DataFrame:
    """Filter to usable entries and add the `sourceid`, `datek` and `timek` keys."""
    return entries.filter(is_usable_entry()).withColumns(
        {
            "sourceid": station_of("source_id"),
            "datek": timestamp_to_date_key("reference_time"),
            "timek": timestamp_to_hour_key("reference_time"),
        }
    )


def flatten(entries: DataFrame) -> DataFrame:
    """Explode to one row per observation, with the entry's columns and array index `obs_pos`."""
    entry_columns = [
        name for name in entries.columns if name not in (*PAYLOAD_ORDER, "observations")
    ]
    exploded = entries.selectExpr(
        "*", "posexplode(observations) as (obs_pos, observation)"
    )
    return exploded.selectExpr(*PAYLOAD_ORDER, *entry_columns, "observation.*")


def extract_good_observations(
    entries: DataFrame,
    element: str = AIR_TEMPERATURE,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return observations of `element` with a good quality code. Non-finite values become null.

    Each row includes the station-hour key, the payload order columns and any `extra_columns`.
    """
    return (
        flatten(filter_usable_entries(entries))
        .filter((col("element_id") == element) & (col("quality_code") == GOOD_QUALITY))
        .select(
            *STATION_HOUR_KEY,
            *PAYLOAD_ORDER,
            finite_or_null("value").alias("value"),
            "unit",
            *extra_columns,
        )
    )


def first_per_hour(observations: DataFrame) -> DataFrame:
    """Keep the first observation per station-hour in payload order (not necessarily time order).

    The input columns are preserved, so earlier results can be merged with new observations.
    """
    return first_per_key(observations, STATION_HOUR_KEY, PAYLOAD_ORDER)


def _first_per_hour_by_day(observations: DataFrame) -> DataFrame:
    """Select the same readings as `first_per_hour` without sorting individual observations.

    Observations are pre-aggregated into hourly arrays per station, day, payload and unit. Only
    these rows are buffered and shuffled; each hour then takes its first candidate in payload order.
    """

    def build_hourly_array(template: str) -> Column:
        return expr(f"array({', '.join(template.format(h=hour) for hour in HOURS)})")

    candidates = (
        observations.withColumn("place", expr(_PAYLOAD_POSITION_EXPR))
        .groupBy(*_STATION_DAY_KEY, "payload_id", "unit")
        .agg(
            build_hourly_array("min(place) filter (where timek = {h})").alias("places"),
            build_hourly_array("min_by(value, place) filter (where timek = {h})").alias(
                "temps"
            ),
        )
    )
    candidate_expr = (
        "struct(payload_id, places[{h}] as place, temps[{h}] as value, unit)"
    )
    return (
        candidates.repartition(*_STATION_DAY_KEY)
        .groupBy(*_STATION_DAY_KEY)
        .agg(
            build_hourly_array(
                "min(if(places[{h}] is null, null, " + candidate_expr + "))"
            ).alias("winners")
        )
        .selectExpr(*_STATION_DAY_KEY, "posexplode(winners) as (timek, winner)")
        .filter("winner is not null")
        .select(*STATION_HOUR_KEY, "winner.value", "winner.unit")
    )


def hourly_readings(
    entries: DataFrame, element: str = AIR_TEMPERATURE, by_day: bool = False
) -> DataFrame:
    """Return one reading per station and hour, filtering on quality before deduplicating.

    `by_day` returns the same rows and suits full-history loads. It costs an extra shuffle, but
    tasks buffer daily aggregates instead of observations, and each station-day ends up in a single
    partition.
    """
    deduplicate = _first_per_hour_by_day if by_day else first_per_hour
    return deduplicate(extract_good_observations(entries, element)).select(
        *READING_COLUMNS
    )


def get_revised_readings(entries: DataFrame) -> DataFrame:
    """Return each station-hour's non-null reading from the latest payload, for corrections."""
    non_null = extract_good_observations(entries).filter("value is not null")
    newest_first = [desc("payload_id"), "entry_pos", "obs_pos"]
    return first_per_key(non_null, STATION_HOUR_KEY, newest_first).select(
        *READING_COLUMNS
    )


def to_hourly_series(readings: DataFrame) -> DataFrame:
    """Return non-null readings with an epoch `hour` column for computing gaps and lags."""
    non_null = readings.filter("value is not null")
    return non_null.select(
        "sourceid", "datek", "timek", keys_to_epoch_hour().alias("hour"), "value"
    )


def pack_station_days(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per station and day, so joins to stops shuffle far fewer rows.

    `temps` holds the 24 hourly values, `hours` is a bitmask of the hours with a reading (even a
    null one), and `readings` is the row count. Readings are already unique per hour, so map-side
    aggregation would only widen the rows; repartitioning first avoids that.
    """
    group_keys = ["sourceid", "datek"]
    return (
        readings.repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(
            collect_hourly_array().alias("temps"),
            bit_or(hour_bit()).alias("hours"),
            count("*").alias("readings"),
        )
    )


def explode_station_days(station_days: DataFrame) -> DataFrame:
    """Explode `pack_station_days` output to one row per non-null hour, with `timek` and `value`."""
    exploded = station_days.selectExpr(
        "* except (temps)", "posexplode(temps) as (timek, value)"
    )
    return exploded.filter("value is not null")
