"""Queries over the weather service's JSON responses, and end-to-end runs from landed files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rimeway.operators.integrity import union_all
from rimeway.parallel import run_concurrently
from rimeway.plans.inputs import Inputs
from rimeway.plans.loading.facts import FACT_COLUMNS
from rimeway.sources.landing import FEEDS, OBSERVATIONS, STATIONS, Landing
from rimeway.sources.responses import (
    OBSERVATION_ENTRY_TYPE,
    STATION_ENTRY_TYPE,
    parse_responses,
)
from rimeway.transforms.readings import flatten
from rimeway.transforms.stations import STATION_COLUMNS
from rimeway.warehouse import ingest, tables
from rimeway.warehouse.report import summarize_stop_stations
from rimeway.warehouse.store import Warehouse

RUN_DATE = date(2025, 1, 14)


def json_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observation in the valid response files, with its position in payload order."""
    with Warehouse.temporary(spark).begin() as txn:
        entries_df = ingest.read_observations(
            txn, Inputs(spark, data_dir).downloads(OBSERVATIONS)
        )
    return flatten(entries_df).withColumnRenamed("payload_id", "file_id")


def json_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stations based on all downloaded station lists."""
    with Warehouse.temporary(spark).begin() as txn:
        stations = ingest.read_stations(
            txn, Inputs(spark, data_dir).downloads(STATIONS)
        )
        txn.replace(tables.REJECTED_STATIONS, stations.rejected)
    return stations.accepted.select(
        *STATION_COLUMNS, "county", col("list_no").alias("file_id")
    )


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed or unparseable downloads, with the service's error message and reason."""
    inputs = Inputs(spark, data_dir)
    endpoint_specs = [
        (OBSERVATIONS, OBSERVATION_ENTRY_TYPE, tables.FAILED_OBSERVATION_FILES),
        (STATIONS, STATION_ENTRY_TYPE, tables.FAILED_STATION_FILES),
    ]
    with Warehouse.temporary(spark).begin() as txn:
        for endpoint, entry_type, quarantine_table in endpoint_specs:
            parsed_df = parse_responses(inputs.downloads(endpoint), entry_type)
            ingest.quarantine_failures(txn, quarantine_table, parsed_df)
    return union_all(
        txn.read(quarantine_table)
        .select(lit(endpoint.name).alias("endpoint"), "*")
        .drop("body")
        for endpoint, _, quarantine_table in endpoint_specs
    )


def json_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly load from landed response files and return the stored facts."""
    inputs = Inputs(spark, data_dir)
    landing = Landing.temporary(spark)
    warehouse = inputs.warehouse_for_facts(
        lambda _: landing.land(OBSERVATIONS, inputs.downloads(OBSERVATIONS)),
        lambda _: landing.land_allowlist(inputs.allowlist),
    )
    ingest.load_landed_day(landing, warehouse, run_date)
    return warehouse.read(tables.FACT_TEMPERATURE).select(*FACT_COLUMNS)


def write_landing_files(inputs: Inputs, landing: Landing) -> Landing:
    """Write all download tables and the allowlist to the landing zone as files."""
    run_concurrently(
        inputs.spark,
        lambda: landing.land(OBSERVATIONS, inputs.downloads(OBSERVATIONS)),
        lambda: landing.land(STATIONS, inputs.downloads(STATIONS)),
        lambda: landing.land(FEEDS, inputs.downloads(FEEDS)),
        lambda: landing.land_allowlist(inputs.allowlist),
    )
    return landing


def files_to_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a warehouse from landed files, load the previous day and report the warmest stops."""
    landing = write_landing_files(Inputs(spark, data_dir), Landing.temporary(spark))
    return ingest.run_from_files(landing, Warehouse.temporary(spark), run_date)


def warehouse_refresh_cycle(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh a populated warehouse, load the next day, and list each stop's stations to date."""
    inputs = Inputs(spark, data_dir)
    warehouse, landing = run_concurrently(
        spark,
        inputs.loaded_warehouse,
        lambda: write_landing_files(inputs, Landing.temporary(spark)),
    )
    ingest.refresh_and_load(landing, warehouse, run_date)
    return summarize_stop_stations(warehouse)
