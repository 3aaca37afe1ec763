"""Streaming versions of the loads and the report. Each takes a stream and returns its writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from rimeway.functions.ids import station_of
from rimeway.functions.timekeys import is_calendar_stamp, timestamp_to_date_key
from rimeway.operators.bloom import apply_bloom_filter
from rimeway.operators.integrity import union_all
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.sources import responses
from rimeway.sources.landing import OBSERVATIONS, Landing
from rimeway.streaming.sink import create_warehouse_writer, with_shuffle_scaling
from rimeway.transforms.readings import flatten, hourly_readings
from rimeway.transforms.stations import filter_allowlisted
from rimeway.warehouse.facts import append_facts, stage_readings
from rimeway.warehouse.incremental import (
    MergeResult,
    merge_by_key,
    merge_readings,
    readings_table_for,
)
from rimeway.warehouse.ingest import quarantine_failures
from rimeway.warehouse.report import build_daily_warmest_report, warmest_per_group
from rimeway.warehouse.store import Transaction, Warehouse
from rimeway.warehouse.tables import FAILED_OBSERVATION_FILES, Table

# Partitioned by measurement date; observations with an invalid timestamp go to partition 0.
OBSERVATION = Table(
    "observation",
    """file_id bigint, entry_pos int, obs_pos int, source_id string, reference_time string,
    element_id string, value double, unit string, quality_code double, datek int""",
    key=("file_id", "entry_pos", "obs_pos"),
    day="datek",
)

INGESTED_FILE = Table(
    "ingested_file", "file_id bigint, subject string", key=("file_id",)
)

ROUTE_WARMEST = Table(
    "route_warmest",
    "route_long_name string, kdate int, buss_stopp_name string, temperatur double",
    key=("route_long_name", "kdate"),
    day="kdate",
    revisable=True,
)


def maintain_readings(entries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Keep the first reading per station-hour by payload order, regardless of arrival order."""
    return create_warehouse_writer(
        entries, warehouse, "hourly_readings", with_shuffle_scaling(merge_readings)
    )


def load_facts(
    entries: DataFrame, warehouse: Warehouse, allowlist: DataFrame
) -> DataStreamWriter:
    """Append each batch's facts, inserting late hours and leaving existing hours unchanged."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        station_ids = batch.select(station_of("source_id").alias("station_id"))
        stage_readings(
            txn, hourly_readings(batch), apply_bloom_filter(allowlist, station_ids)
        )
        append_facts(txn, "skip")

    return create_warehouse_writer(
        entries, warehouse, "facts", with_shuffle_scaling(process_batch)
    )


def ingest_responses(landing: Landing, warehouse: Warehouse) -> DataStreamWriter:
    """Ingest observations from valid response files and quarantine the invalid files."""
    date_key = when(
        is_calendar_stamp("reference_time"), timestamp_to_date_key("reference_time")
    ).otherwise(0)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        files = batch.union(landing.empty_files(OBSERVATIONS))
        parsed = materialize(
            responses.parse_responses(files, responses.OBSERVATION_ENTRY_TYPE)
        )
        observations = flatten(
            responses.observation_entries(parsed).withColumn("datek", date_key)
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                OBSERVATION, observations.withColumnRenamed("payload_id", "file_id")
            ),
            lambda: txn.append(INGESTED_FILE, parsed.filter(col("problem").isNull())),
            lambda: quarantine_failures(txn, FAILED_OBSERVATION_FILES, parsed),
        )

    return create_warehouse_writer(
        landing.watch(OBSERVATIONS), warehouse, "responses", process_batch
    )


def maintain_route_warmest(
    entries: DataFrame,
    warehouse: Warehouse,
    route_stations: DataFrame,
    allowlist: DataFrame,
) -> DataStreamWriter:
    """Maintain each route's warmest stop per day.

    `route_stations` is the output of `get_route_station_names`. New readings can only raise a daily
    maximum, so they are merged with the stored value.
    """
    allowed_links = materialize(filter_allowlisted(route_stations, allowlist))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        merge_result = merge_readings(txn, batch, readings_table_for(ROUTE_WARMEST))
        affected_links = apply_bloom_filter(
            allowed_links, merge_result.readings.select("sourceid")
        )
        if merge_result.overturned:
            txn.revise(
                ROUTE_WARMEST,
                _recompute_route_highs(
                    txn, merge_result, affected_links, allowed_links
                ),
            )
        else:
            merge_by_key(
                txn,
                ROUTE_WARMEST,
                build_daily_warmest_report(merge_result.readings, affected_links),
                _warmest_per_route_day,
            )

    return create_warehouse_writer(
        entries, warehouse, "route_warmest", with_shuffle_scaling(process_batch)
    )


def _warmest_per_route_day(rows: DataFrame) -> DataFrame:
    return warmest_per_group(rows, *ROUTE_WARMEST.key)


def _recompute_route_highs(
    txn: Transaction,
    merge_result: MergeResult,
    affected_links: DataFrame,
    allowed_links: DataFrame,
) -> DataFrame:
    """Recompute the batch's route-days, since a replaced reading may lower a daily maximum."""
    station_days = merge_result.readings.select(
        "sourceid", col("datek").alias("kdate")
    ).distinct()
    route_days = affected_links.join(station_days, "sourceid").select(
        *ROUTE_WARMEST.key
    )
    stale_keys = materialize(route_days.distinct())
    required_links = apply_bloom_filter(
        allowed_links, stale_keys.select("route_long_name")
    )
    readings = txn.read(
        readings_table_for(ROUTE_WARMEST),
        merge_result.days,
        required_links.select("sourceid"),
    )
    daily_highs = apply_bloom_filter(
        build_daily_warmest_report(readings, required_links), stale_keys
    )
    return _warmest_per_route_day(union_all([daily_highs, stale_keys])).withColumn(
        "deleted", isnull("temperatur")
    )
