"""Registry of streaming jobs by name, wired to their input directories."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rimeway.sources.landing import Landing
from rimeway.sources.raw import read_raw, watch_raw
from rimeway.streaming import alerts, loads, monitors, service
from rimeway.warehouse.incremental import HOURLY_READING, readings_table_for
from rimeway.warehouse.report import get_route_station_names
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import DIM_ROUTE, DIM_STOP, ROUTE_STOP, STOP_STATION


@dataclass(frozen=True)
class StreamSetting:
    """A job's input path and target warehouse. For "responses", `inputs` is a landing zone."""

    inputs: str
    warehouse: Warehouse

    @property
    def entries(self) -> DataFrame:
        return watch_raw(self.warehouse.spark, self.inputs, "observation_entries")

    @property
    def requests(self) -> DataFrame:
        return watch_raw(self.warehouse.spark, self.inputs, "observation_requests")

    @property
    def landing(self) -> Landing:
        return Landing(self.warehouse.spark, self.inputs)

    @property
    def allowlist(self) -> DataFrame:
        return read_raw(self.warehouse.spark, self.inputs, "station_allowlist")

    @property
    def route_stations(self) -> DataFrame:
        tables = (ROUTE_STOP, DIM_ROUTE, DIM_STOP, STOP_STATION)
        return get_route_station_names(*map(self.warehouse.snapshot().read, tables))


STREAM_JOBS: dict[str, Callable[[StreamSetting], DataStreamWriter]] = {
    "responses": lambda config: loads.ingest_responses(
        config.landing, config.warehouse
    ),
    "readings": lambda config: loads.maintain_readings(
        config.entries, config.warehouse
    ),
    "facts": lambda config: loads.load_facts(
        config.entries, config.warehouse, config.allowlist
    ),
    "route-warmest": lambda config: loads.maintain_route_warmest(
        config.entries, config.warehouse, config.route_stations, config.allowlist
    ),
    "extremes": lambda config: monitors.track_extremes(
        config.entries, config.warehouse
    ),
    "activity": lambda config: monitors.track_activity(
        config.entries, config.warehouse
    ),
    "alerts": lambda config: alerts.maintain_freeze_alerts(
        config.entries, config.warehouse, config.allowlist
    ),
    "requests": lambda config: service.reconcile_requests(
        config.requests, config.entries, config.warehouse
    ),
    "service-health": lambda config: service.track_service_health(
        config.requests, config.warehouse
    ),
}

# These tables are appended to on every micro-batch, so they need periodic compaction.
STREAM_APPEND_TABLES = (
    loads.OBSERVATION,
    loads.INGESTED_FILE,
    HOURLY_READING,
    loads.ROUTE_WARMEST,
    readings_table_for(loads.ROUTE_WARMEST),
    alerts.FREEZE_ALERT,
    alerts.FREEZE_STATE,
    alerts.ALERT_READING,
    monitors.SLIDING_EXTREMES,
    monitors.COUNTED_ENTRY,
    monitors.STATION_ACTIVITY,
    service.REQUEST_OUTCOME,
    service.REQUEST_EVENT,
    service.SERVICE_HEALTH,
    service.COUNTED_REQUEST,
)
