"""Operational recovery scenarios: reruns, interrupted loads and rebuilds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, count_distinct, lit

from rimeway.functions.numbers import position_mask
from rimeway.functions.timekeys import python_date_to_key
from rimeway.operators.integrity import union_all
from rimeway.plans.inputs import Inputs
from rimeway.plans.loading.facts import RUN_DATE
from rimeway.transforms.readings import filter_entries_between
from rimeway.warehouse import facts
from rimeway.warehouse.dimensions import build, count_star_rows
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import FACT_TEMPERATURE


def reset_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return row counts after a build plus nightly load, after a rebuild, and after a reset."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    counts = []
    for phase in ("loaded", "rebuilt", "reset"):
        with warehouse.begin() as txn:
            build(txn, inputs.catalog, inputs.network, reset=phase == "reset")
        if phase == "loaded":
            facts.load_day(warehouse, inputs.entries, inputs.allowlist, run_date)
        counts.append(
            count_star_rows(warehouse.snapshot()).select(lit(phase).alias("phase"), "*")
        )
    return union_all(counts)


def daily_load_rerun(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run four load attempts over the last two days and report each one's effect on the fact table.

    Attempt 1 loads only the first day. Attempt 2 loads both days and is rejected as a conflict.
    Attempt 3 skips conflicts and adds the second day. Attempt 4 repeats it and is a no-op.
    """
    inputs = Inputs(spark, data_dir)
    first_day = run_date - timedelta(days=2)
    second_day = run_date - timedelta(days=1)
    warehouse = inputs.staged_warehouse(
        filter_entries_between(inputs.entries, first_day, run_date)
    )
    date_keys = [python_date_to_key(first_day), python_date_to_key(second_day)]
    scenarios = [
        (date_keys[:1], "refuse"),
        (date_keys, "refuse"),
        (date_keys, "skip"),
        (date_keys, "skip"),
    ]

    attempts = []
    for attempt, (days, on_conflict) in enumerate(scenarios, 1):
        try:
            with warehouse.begin() as txn:
                outcome, counts = "loaded", facts.append_facts(txn, on_conflict, days)
        except facts.FactConflictError as error:
            outcome, counts = "refused", error.counts
        attempts.append(
            warehouse.read(FACT_TEMPERATURE).select(
                lit(attempt).alias("attempt"),
                lit(outcome).alias("outcome"),
                lit(counts.offered).cast("bigint").alias("facts_offered"),
                lit(counts.conflicts).cast("bigint").alias("conflicts"),
                lit(counts.added).cast("bigint").alias("facts_added"),
                count("*").alias("facts_stored"),
            )
        )
    return union_all(attempts)


def backfill_restart(
    spark: SparkSession, data_dir: str, stopped_at: date = date(2025, 1, 2)
) -> DataFrame:
    """Interrupt and restart a backfill; the daily totals show that no fact is lost or duplicated.

    The first run commits the days before `stopped_at`, then writes the next day without committing.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.staged_warehouse(inputs.entries)
    with warehouse.begin() as txn:
        early_days = [
            day
            for day in facts.get_pending_days(txn)
            if day < python_date_to_key(stopped_at)
        ]
        facts.append_facts(txn, days=early_days)
    uncommitted_txn = warehouse.begin()
    facts.append_facts(
        uncommitted_txn, days=facts.get_pending_days(uncommitted_txn)[:1]
    )

    restarted_warehouse = Warehouse(spark, warehouse.root)
    facts.load_pending(restarted_warehouse)
    return _daily_totals(restarted_warehouse.read(FACT_TEMPERATURE))


def _daily_totals(facts_df: DataFrame) -> DataFrame:
    totals = facts_df.groupBy("kdate").agg(
        count("*").alias("facts"),
        count_distinct("bkey").alias("stops"),
        F.min("temperatur").alias("min_temperatur"),
        F.max("temperatur").alias("max_temperatur"),
    )
    # Surrogate keys are consecutive, so bitmasks give a distinct count without shuffling every key.
    key_counts = (
        facts_df.withColumns(position_mask("skey"))
        .groupBy("kdate", "block")
        .agg(bit_count(bit_or("positions")).alias("keys"))
        .groupBy("kdate")
        .agg(F.sum("keys").alias("distinct_keys"))
    )
    return totals.join(key_counts, "kdate").select(
        "kdate", "facts", "stops", "distinct_keys", "min_temperatur", "max_temperatur"
    )
