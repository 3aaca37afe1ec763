"""Each query replays raw tables through one streaming job, restarting it between input batches,
and returns the job's final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    zeroifnull,
)

from rimeway.analytics.sensors import find_reporting_periods
from rimeway.functions.timekeys import hour_bit
from rimeway.operators.integrity import union_all
from rimeway.parallel import run_concurrently
from rimeway.plans.inputs import Inputs
from rimeway.sources.landing import OBSERVATIONS, Landing, write_downloads
from rimeway.streaming import alerts, loads, monitors, service
from rimeway.streaming.replay import Replay, run_replays
from rimeway.transforms.readings import READING_COLUMNS
from rimeway.warehouse.incremental import HOURLY_READING
from rimeway.warehouse.report import get_route_station_names
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import FACT_TEMPERATURE, FAILED_OBSERVATION_FILES


def _build_entry_replay(inputs: Inputs, *columns: str) -> Replay:
    """Build a replay of the entries in whole payloads, oldest first, optionally pruning columns."""
    df = inputs.entries.select("payload_id", *columns) if columns else inputs.entries
    return Replay(df, by="payload_id")


def stream_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the first valid reading per station and hour as entries arrive."""
    entries = _build_entry_replay(Inputs(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    run_replays(loads.maintain_readings(entries.stream(), warehouse), entries)
    return warehouse.read(HOURLY_READING).select(*READING_COLUMNS, "payload_id")


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts exactly once from the entry stream, and aggregate them by station and day."""
    inputs = Inputs(spark, data_dir)
    entries, warehouse = run_concurrently(
        spark, lambda: _build_entry_replay(inputs), inputs.warehouse_for_facts
    )
    run_replays(
        loads.load_facts(entries.stream(), warehouse, inputs.allowlist), entries
    )
    return (
        warehouse.read(FACT_TEMPERATURE)
        .groupBy("weatherskey", "kdate")
        .agg(
            count("*").alias("facts"),
            count_distinct("bkey").alias("stops"),
            bit_count(bit_or(hour_bit("ktime"))).alias("hours"),
            F.min("temperatur").alias("min_temperatur"),
            F.max("temperatur").alias("max_temperatur"),
        )
    )


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest response files from a watched folder, and summarise the results per station."""
    files = Replay(
        Inputs(spark, data_dir).downloads(OBSERVATIONS),
        by="file_id",
        write=lambda df, location: write_downloads(df, OBSERVATIONS, location),
        inbox=OBSERVATIONS.name,
    )
    warehouse = Warehouse.temporary(spark)
    run_replays(loads.ingest_responses(Landing(spark, files.root), warehouse), files)

    counts_per_file = warehouse.read(loads.OBSERVATION).groupBy("file_id").count()
    ingested_files = warehouse.read(loads.INGESTED_FILE).join(
        counts_per_file, "file_id", "left"
    )
    failed_files = warehouse.read(FAILED_OBSERVATION_FILES).select("subject", "problem")
    return (
        union_all([ingested_files, failed_files])
        .groupBy(col("subject").alias("station_id"))
        .agg(
            count("*").alias("files"),
            count("problem").alias("failed_files"),
            zeroifnull(F.sum("count")).alias("observation_count"),
            F.max("file_id").alias("last_good_file_id"),
        )
    )


def stream_route_warmest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each route's warmest stop per day as entries arrive."""
    inputs = Inputs(spark, data_dir)
    entries = _build_entry_replay(inputs)
    warehouse = Warehouse.temporary(spark)
    route_stations = get_route_station_names(
        inputs.bridge, inputs.routes, inputs.stops, inputs.assignments
    )
    job = loads.maintain_route_warmest(
        entries.stream(), warehouse, route_stations, inputs.allowlist
    )
    run_replays(job, entries)
    return warehouse.read(loads.ROUTE_WARMEST)


def stream_sliding_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's min and max temperature in six-hour windows sliding by three hours."""
    entries = _build_entry_replay(Inputs(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    run_replays(monitors.track_extremes(entries.stream(), warehouse), entries)
    return warehouse.read(monitors.SLIDING_EXTREMES)


def stream_station_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's periods of continuous reporting; outages are the gaps between them."""
    entries = _build_entry_replay(
        Inputs(spark, data_dir), "source_id", "reference_time"
    )
    warehouse = Warehouse.temporary(spark)
    run_replays(monitors.track_activity(entries.stream(), warehouse), entries)
    return find_reporting_periods(warehouse.read(monitors.STATION_ACTIVITY))


def stream_freeze_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when an allowlisted station freezes, and clear it after a confirmed thaw."""
    inputs = Inputs(spark, data_dir)
    entries = _build_entry_replay(inputs)
    warehouse = Warehouse.temporary(spark)
    job = alerts.maintain_freeze_alerts(entries.stream(), warehouse, inputs.allowlist)
    run_replays(job, entries)
    return warehouse.read(alerts.FREEZE_ALERT)


def stream_request_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request by whether it failed, returned no data or returned entries."""
    inputs = Inputs(spark, data_dir)
    requests, entries = run_concurrently(
        spark,
        lambda: Replay(inputs.raw("observation_requests"), by="payload_id"),
        lambda: _build_entry_replay(inputs, "entry_pos", "fetched_at"),
    )
    warehouse = Warehouse.temporary(spark)
    job = service.reconcile_requests(requests.stream(), entries.stream(), warehouse)
    run_replays(job, requests, entries)
    return warehouse.read(service.REQUEST_OUTCOME).drop("fetch_datek")


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather service responses by hour and status code, to expose bursts of failures."""
    request_log = Inputs(spark, data_dir).raw("observation_requests")
    requests = Replay(request_log, by="payload_id")
    warehouse = Warehouse.temporary(spark)
    run_replays(service.track_service_health(requests.stream(), warehouse), requests)
    return warehouse.read(service.SERVICE_HEALTH)
