"""Incremental loads that merge new and late-arriving data into existing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rimeway.parallel import run_concurrently
from rimeway.plans.inputs import Inputs
from rimeway.sources.landing import FEEDS, OBSERVATIONS, STATIONS
from rimeway.transforms.readings import arrived_on_time
from rimeway.transforms.releases import CombinedNetwork
from rimeway.warehouse import dimensions, facts, ingest
from rimeway.warehouse.corrections import FACT_CORRECTIONS, apply_revisions
from rimeway.warehouse.incremental import STOP_DAILY_SUMMARY, refresh_daily_summary
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import FACT_TEMPERATURE, ROUTE_STOP, STOP_STATION


def stop_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed releases into the stop dimension; `action` is each stop's outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.begin() as txn:
        releases, _ = run_concurrently(
            spark,
            lambda: ingest.read_releases(txn, inputs.downloads(FEEDS), ["stops.txt"]),
            lambda: dimensions.load_stops(txn, inputs.network),
        )
    with warehouse.begin() as txn:
        return dimensions.upsert_stops(txn, CombinedNetwork(releases).stops())


def route_bridge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed releases into the network and return the route-stop bridge table.

    Routes that appear in a release have their stops replaced; all other routes are unchanged.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.begin() as txn:
        releases, _ = run_concurrently(
            spark,
            lambda: ingest.read_releases(txn, inputs.downloads(FEEDS)),
            lambda: dimensions.load_network(txn, inputs.network),
        )
    with warehouse.begin() as txn:
        dimensions.upsert_network(txn, CombinedNetwork(releases))
    return warehouse.read(ROUTE_STOP)


def station_refresh_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly downloaded stations and return the stops whose assigned station changes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.begin() as txn:
        old_assignments, downloaded_stations = run_concurrently(
            spark,
            lambda: dimensions.load_stations_and_stops(
                txn, inputs.catalog, inputs.network
            ),
            lambda: ingest.read_stations(txn, inputs.downloads(STATIONS)),
        )
    with warehouse.begin() as txn:
        new_assignments = dimensions.refresh_stations(txn, downloaded_stations)
    return (
        old_assignments.toDF("bkey", "old_sourceid", "old_distance")
        .join(new_assignments.toDF("bkey", "new_sourceid", "new_distance"), "bkey")
        .filter("old_sourceid is distinct from new_sourceid")
    )


def late_reading_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time entries, backfill gaps from late-arriving ones, and count the facts from each."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.staged_warehouse(inputs.entries.filter(arrived_on_time()))
    on_time_count = facts.load_pending(warehouse)
    facts.backfill(
        warehouse, inputs.entries.filter(~arrived_on_time()), inputs.allowlist
    )

    is_late = col("skey") > on_time_count
    return (
        warehouse.read(FACT_TEMPERATURE)
        .groupBy("weatherskey", "kdate")
        .agg(
            count_if(~is_late).alias("on_time_facts"),
            count_if(is_late).alias("late_facts"),
            F.min("temperatur").alias("min_temperatur"),
            F.max("temperatur").alias("max_temperatur"),
        )
    )


def corrected_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply newly downloaded readings to the fact table and return the facts that change."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.staged_warehouse(inputs.entries)
    facts.load_pending(warehouse)
    with warehouse.begin() as txn:
        revisions = ingest.read_observations(txn, inputs.downloads(OBSERVATIONS))
        apply_revisions(txn, revisions, inputs.allowlist)
    return warehouse.read(FACT_CORRECTIONS)


def stop_daily_summary(
    spark: SparkSession, data_dir: str, refresh_from: date = date(2025, 1, 10)
) -> DataFrame:
    """Build daily temperature statistics per stop, refreshing only days affected by later entries.

    The initial load uses the entries fetched before `refresh_from`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.begin() as txn:
        txn.replace(STOP_STATION, inputs.assignments)
    is_initial_load = col("fetched_at") < lit(refresh_from).cast("timestamp_ntz")
    for batch_filter in (is_initial_load, ~is_initial_load):
        refresh_daily_summary(
            warehouse, inputs.entries.filter(batch_filter), inputs.allowlist
        )
    return warehouse.read(STOP_DAILY_SUMMARY)
