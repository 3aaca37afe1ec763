"""Load the fact table by fanning out each staged reading to every stop assigned to its station.

The fact table is by far the largest in the warehouse, so facts are never shuffled during a load.
Validation, conflict detection and surrogate key assignment run on one row per stop and day, with
the hours encoded as a bitmask; these rows are exploded into facts only in the write task. Every
step hash-partitions by stop key, so a station that serves most of the stops causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, count, expr

from rimeway.functions.timekeys import day_before, hour_bit, python_date_to_key
from rimeway.operators.numbering import RangeAllocator
from rimeway.operators.skew import FanOutJoin
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.session import get_shuffle_partitions
from rimeway.transforms.readings import (
    filter_entries_between,
    hourly_readings,
    pack_station_days,
)
from rimeway.transforms.stations import filter_allowlisted
from rimeway.warehouse.checks import IntegrityError, enforce_constraints
from rimeway.warehouse.store import Transaction, Snapshot, Warehouse, collect_date_keys
from rimeway.warehouse.tables import (
    FACT_TEMPERATURE,
    LOADED_HOURS,
    STG_TEMPERATURE,
    STOP_STATION,
    Table,
)

OnConflict = Literal["refuse", "skip"]

# Keys of the commit metadata (`marks`), which is committed atomically with the rows it describes.
LAST_SKEY = "last_skey"
STAGED_DAYS = "staged_days"
LOADED_DAYS = "loaded_days"
CHECKED_ASSIGNMENTS = "checked_assignments"

# Maps reading column names to fact table column names.
READING_TO_FACT_COLUMNS = {
    "sourceid": "weatherskey",
    "datek": "kdate",
    "timek": "ktime",
    "value": "temperatur",
}

# The fact table plus a column holding each fact's occurrence count before deduplication.
COUNTED_FACTS = FACT_TEMPERATURE.with_columns("multiplicity bigint")

_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class LoadCounts:
    """Counts of the incoming, already stored and inserted facts of a load."""

    offered: int = 0
    conflicts: int = 0
    added: int = 0

    def __str__(self) -> str:
        return f"{self.offered} facts offered, {self.conflicts} already stored, {self.added} added"


class FactConflictError(IntegrityError):
    """Raised when some incoming facts already exist. No facts are inserted."""

    def __init__(self, counts: LoadCounts):
        super().__init__(
            f"{counts.conflicts} of {counts.offered} facts are already stored"
        )
        self.counts = counts


def stage_readings(
    txn: Transaction,
    readings: DataFrame,
    allowlist: DataFrame,
    days: list[int] | None = None,
) -> None:
    """Overwrite the staging table with the readings of the allowlisted stations.

    Pass `days`, if known, to avoid a scan for the readings' date keys.
    """
    txn.replace(STG_TEMPERATURE, filter_allowlisted(readings, allowlist))
    txn.marks[STAGED_DAYS] = days or collect_date_keys(
        txn.read(STG_TEMPERATURE), "datek"
    )
    txn.marks[LOADED_DAYS] = []


def stage_day(
    txn: Transaction, entries: DataFrame, allowlist: DataFrame, run_date: date
) -> None:
    """Stage the readings of the day before `run_date`, regardless of when they were fetched."""
    day = day_before(run_date)
    readings = hourly_readings(filter_entries_between(entries, day, run_date))
    stage_readings(txn, readings, allowlist, [python_date_to_key(day)])


def load_day(
    warehouse: Warehouse,
    entries: DataFrame,
    allowlist: DataFrame,
    run_date: date,
    on_conflict: OnConflict = "refuse",
) -> LoadCounts:
    """Run the nightly load: stage the day before `run_date` and append its facts atomically."""
    with warehouse.begin() as txn:
        stage_day(txn, entries, allowlist, run_date)
        return append_facts(txn, on_conflict)


def last_skey(snapshot: Snapshot) -> int:
    """Return the highest stored surrogate key, or 0. The value is committed with the facts."""
    return snapshot.marks.get(LAST_SKEY, 0)


def staged_days(snapshot: Snapshot) -> list[int]:
    """Return the date keys of the readings in the staging table."""
    return snapshot.marks.get(STAGED_DAYS, [])


def get_pending_days(snapshot: Snapshot) -> list[int]:
    """Return the staged days whose facts have not been committed since they were staged."""
    return sorted(set(staged_days(snapshot)) - set(snapshot.marks.get(LOADED_DAYS, [])))


def load_pending(warehouse: Warehouse, days_per_commit: int | None = None) -> int:
    """Load the pending staged days and return the number of facts added.

    All days are loaded in one commit unless `days_per_commit` is given. All state is kept in the
    warehouse, so calling this again resumes an interrupted load.
    """
    added = 0
    while days := get_pending_days(warehouse.snapshot())[:days_per_commit]:
        with warehouse.begin() as txn:
            added += append_facts(txn, "skip", days).added
    return added


def backfill(
    warehouse: Warehouse,
    entries: DataFrame,
    allowlist: DataFrame,
    days_per_commit: int | None = None,
) -> int:
    """Insert missing facts from `entries`, which may span any days, and return the number added.

    Existing facts are never updated, so this also merges late-arriving entries that missed their
    nightly load.
    """
    with warehouse.begin() as txn:
        stage_readings(txn, hourly_readings(entries, by_day=True), allowlist)
    return load_pending(warehouse, days_per_commit)


def clear_facts(txn: Transaction) -> None:
    """Truncate the fact table and restart surrogate keys at 1."""
    txn.clear(FACT_TEMPERATURE)
    txn.clear(LOADED_HOURS)
    txn.marks.update({LAST_SKEY: 0, LOADED_DAYS: []})


def append_facts(
    txn: Transaction,
    on_conflict: OnConflict = "refuse",
    days: Collection[int] | None = None,
    target_table: Table = FACT_TEMPERATURE,
) -> LoadCounts:
    """Append facts for the staged readings, optionally limited to `days`.

    A fact conflicts if its stop and hour already have one, even if the stop has since been
    reassigned to another station. Conflicts raise `FactConflictError`, or are dropped with "skip".
    Surrogate keys continue from the highest stored key without gaps. Duplicate facts caused by
    duplicate assignments are stored once, and keys are assigned in ascending order of occurrence
    count; pass `COUNTED_FACTS` as `target_table` to store that count.
    """
    if on_conflict not in get_args(OnConflict):
        raise ValueError(
            f"on_conflict must be one of {get_args(OnConflict)}, not {on_conflict!r}"
        )
    if not txn.has(STOP_STATION):
        raise IntegrityError(
            f"{txn.warehouse.root} must be built before it can take facts"
        )
    days = sorted(staged_days(txn) if days is None else days)
    _backfill_loaded_hours(txn, days)
    _, (hour_masks, stop_days, counts) = run_concurrently(
        txn.spark, lambda: _check_foreign_keys(txn), lambda: _plan_load(txn, days)
    )
    if counts.conflicts and on_conflict == "refuse":
        raise FactConflictError(replace(counts, added=0))

    txn.create(FACT_TEMPERATURE)
    if counts.added:
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                target_table, _explode_to_facts(stop_days, last_skey(txn) + 1)
            ),
            lambda: txn.append(
                LOADED_HOURS, hour_masks.withColumn("hours", col("new_hours"))
            ),
        )
    txn.marks[LAST_SKEY] = last_skey(txn) + counts.added
    txn.marks[LOADED_DAYS] = sorted({*txn.marks.get(LOADED_DAYS, []), *days})
    return counts


def _check_foreign_keys(txn: Transaction) -> None:
    """Validate the fact table's four foreign keys on its two source tables.

    Hour and date come from the staged readings. Stop and station come from the assignments, which
    are revalidated only after they or their parent tables are rewritten. The source tables' primary
    keys only need a null check here, since duplicates are detected when the facts are counted.
    """
    folders = [
        txn.tables.get(t.name) for t in (STOP_STATION, *STOP_STATION.parents.values())
    ]
    is_validated = txn.marks.get(CHECKED_ASSIGNMENTS) == folders
    source_tables = (
        [STG_TEMPERATURE] if is_validated else [STG_TEMPERATURE, STOP_STATION]
    )
    enforce_constraints(
        txn, *[replace(table, key=(), required=table.key) for table in source_tables]
    )
    txn.marks[CHECKED_ASSIGNMENTS] = folders


def _backfill_loaded_hours(txn: Transaction, days: list[int]) -> None:
    """Backfill `LOADED_HOURS` for any of `days` that have facts but no hour bitmasks."""
    missing_days = (set(days) & set(txn.days(FACT_TEMPERATURE))) - set(
        txn.days(LOADED_HOURS)
    )
    if missing_days:
        grouped_facts = txn.read(FACT_TEMPERATURE, missing_days).groupBy(
            "bkey", "kdate"
        )
        txn.append(
            LOADED_HOURS, grouped_facts.agg(bit_or(hour_bit("ktime")).alias("hours"))
        )


def _plan_load(
    snapshot: Snapshot, days: list[int]
) -> tuple[DataFrame, DataFrame, LoadCounts]:
    """Return the stop-days with `new_hours`, those rows with `temps` and `offset`, and the counts.

    The narrow bitmask rows are materialized once; the temperatures are joined only at the end.
    """
    staged = snapshot.read(STG_TEMPERATURE).filter(col("datek").isin(days))
    station_days = materialize(pack_station_days(staged))
    stops = snapshot.read(
        STOP_STATION, among=station_days.select("sourceid")
    ).withColumnsRenamed(READING_TO_FACT_COLUMNS)
    readings = station_days.withColumnsRenamed(READING_TO_FACT_COLUMNS)
    fan_out = FanOutJoin(stops, "weatherskey")
    assignments = stops.groupBy("bkey", "weatherskey").agg(
        count("*").alias("multiplicity")
    )
    incoming = fan_out.join(
        assignments, readings.drop("temps"), ["weatherskey"], ["bkey"]
    )
    loaded = snapshot.read(LOADED_HOURS, days, among=stops.select("bkey")).groupBy(
        "bkey", "kdate"
    )
    joined = incoming.join(
        loaded.agg(bit_or("hours").alias("taken")), ["bkey", "kdate"], "left"
    )
    hour_masks = materialize(
        joined.withColumn("new_hours", expr("hours & ~coalesce(taken, 0)"))
    )

    allocator, counts = _reserve_surrogate_keys(hour_masks, len(days))
    hour_masks = hour_masks.filter("new_hours != 0")
    join_keys = ["weatherskey", "kdate"]
    with_temps = fan_out.join(
        hour_masks, readings.select(*join_keys, "temps"), join_keys, ["bkey"]
    )
    return hour_masks, allocator.apply(with_temps), counts


def _reserve_surrogate_keys(
    hour_masks: DataFrame, day_count: int
) -> tuple[RangeAllocator, LoadCounts]:
    """Reserve a surrogate key for each new hour, detecting duplicate fact keys in the same pass."""
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(hour_masks.sparkSession)
    allocator = RangeAllocator(
        hour_masks,
        bit_count("new_hours"),
        tiers=["multiplicity", "kdate"],
        key=["weatherskey", "bkey"],
        lanes=math.ceil(num_buckets / max(day_count, 1)),
        keys=bit_count("hours"),
        offered=col("readings"),
    )
    incoming_count, added_count, key_count = (
        allocator.totals[name] for name in ("offered", "size", "keys")
    )
    if incoming_count != key_count:
        raise IntegrityError(
            f"{incoming_count - key_count} offered facts repeat another's key"
        )
    return allocator, LoadCounts(
        incoming_count, incoming_count - added_count, added_count
    )


def _explode_to_facts(stop_days: DataFrame, first_skey: int) -> DataFrame:
    earlier_hour_count = bit_count(col("new_hours").bitwiseAND(hour_bit("ktime") - 1))
    return (
        stop_days.selectExpr("*", "posexplode(temps) as (ktime, temperatur)")
        .filter("getbit(new_hours, ktime) = 1")
        .withColumn("skey", col("offset") + earlier_hour_count + first_skey)
    )
