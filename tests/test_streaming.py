"""Tests that streaming jobs reach the same state in any arrival order and recover from crashes."""

import random
from dataclasses import dataclass
from pathlib import Path

import pytest
from rimeway.streaming import loads, monitors, service, sink
from rimeway.streaming.alerts import ALERT_READING, FREEZE_ALERT
from rimeway.streaming.jobs import STREAM_JOBS, StreamSetting
from rimeway.streaming.replay import Replay
from rimeway.warehouse.incremental import HOURLY_READING
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import FACT_TEMPERATURE
from tests.support.compare import create_df, collect_sorted_rows
from tests.support.work import watching_writes
from tests.support.worlds import (
    NIGHTLY_FETCH_TIME,
    entry,
    point,
    make_temperature_observation,
    write_raw_tables,
)

FINAL_STATES = {
    "readings": ("stream_hourly_readings", HOURLY_READING),
    "route-warmest": ("stream_route_warmest", loads.ROUTE_WARMEST),
    "extremes": ("stream_sliding_extremes", monitors.SLIDING_EXTREMES),
    "activity": ("stream_station_uptime", monitors.STATION_ACTIVITY),
    "alerts": ("stream_freeze_alerts", FREEZE_ALERT),
    "requests": ("stream_request_reconciliation", service.REQUEST_OUTCOME),
    "service-health": ("stream_service_health", service.SERVICE_HEALTH),
}


@dataclass
class StreamFeeder:
    """Writes one batch of rows to the source folders, then runs the job on all available data."""

    job: str
    folder: Path
    warehouse: Warehouse
    deliveries: int = 0

    def deliver(self, **rows_by_table: list[tuple]) -> None:
        self.deliveries += 1
        write_raw_tables(self.folder, f"part-{self.deliveries}", **rows_by_table)
        sink.run_available_now(
            STREAM_JOBS[self.job](StreamSetting(str(self.folder), self.warehouse))
        )


def test_late_reading_splits_alert_and_correction_merges_it(spark, tmp_path):
    feeder = StreamFeeder("alerts", tmp_path, Warehouse(spark, tmp_path / "warehouse"))

    def ingest_and_get_alerts(
        payload_id: int, *readings: tuple[int, float]
    ) -> list[tuple]:
        entries = [
            entry(
                payload_id,
                day,
                "WX1",
                f"2025-01-{day:02}T00:00",
                make_temperature_observation(value),
            )
            for day, value in readings
        ]
        feeder.deliver(station_allowlist=[("WX1",)], observation_entries=entries)
        alerts_df = feeder.warehouse.read(FREEZE_ALERT)
        return collect_sorted_rows(
            alerts_df.selectExpr(
                "raised_datek % 100", "cleared_datek % 100", "min_value"
            )
        )

    assert ingest_and_get_alerts(5, (1, -1.0), (2, 0.5), (4, -6.0)) == [(1, None, -6.0)]
    assert ingest_and_get_alerts(6, (8, 1.0), (9, -2.0)) == [
        (1, 8, -6.0),
        (9, None, -2.0),
    ]
    assert ingest_and_get_alerts(7, (3, 3.0)) == [
        (1, 3, -1.0),
        (4, 8, -6.0),
        (9, None, -2.0),
    ]
    assert ingest_and_get_alerts(1, (3, 0.0), (9, 0.0)) == [(1, 8, -6.0)]


def test_extending_month_long_alert_does_not_scan_earlier_partitions(spark, tmp_path):
    feeder = StreamFeeder("alerts", tmp_path, Warehouse(spark, tmp_path / "warehouse"))
    *earlier_entries, latest_entry = (
        entry(
            day,
            0,
            "WX1",
            f"2025-01-{day:02}T00:00",
            make_temperature_observation(-float(day % 9 + 1)),
        )
        for day in range(1, 30)
    )
    feeder.deliver(station_allowlist=[("WX1",)], observation_entries=earlier_entries)
    with watching_writes() as metrics:
        feeder.deliver(observation_entries=[latest_entry])
    assert metrics.files and not metrics.files_of(
        ALERT_READING.name
    ) + metrics.files_of(FREEZE_ALERT.name)
    assert collect_sorted_rows(feeder.warehouse.read(FREEZE_ALERT)) == [
        ("WX1", 20250101, 0, None, None, -9.0)
    ]


def test_alerts_include_readings_stored_before_station_was_allowlisted(spark, tmp_path):
    feeder = StreamFeeder("alerts", tmp_path, Warehouse(spark, tmp_path / "warehouse"))
    feeder.deliver(
        observation_entries=[
            entry(1, 0, "WX1", "2025-01-02T00:00", make_temperature_observation(3.0))
        ]
    )
    freezing_entry = entry(
        2, 0, "WX1", "2025-01-01T00:00", make_temperature_observation(-2.0)
    )
    feeder.deliver(station_allowlist=[("WX1",)], observation_entries=[freezing_entry])
    assert collect_sorted_rows(feeder.warehouse.read(FREEZE_ALERT)) == [
        ("WX1", 20250101, 0, 20250102, 0, -2.0)
    ]


def build_freezing_stations_dataset(num_stations: int) -> dict[str, list[tuple]]:
    """Build raw tables in which each station has a stop, a route, a request and one freezing reading."""
    indices = range(num_stations)
    reading = ("2025-01-12T03:00", make_temperature_observation(-1.0))
    return {
        "station_catalog": [
            (n, None, f"WX{n}", None, point(n / 8, 1.5)) for n in indices
        ],
        "station_allowlist": [(f"WX{n}",) for n in indices],
        "observation_requests": [
            (64 * n, f"WX{n}", None, None, NIGHTLY_FETCH_TIME, 200) for n in indices
        ],
        "observation_entries": [entry(64 * n, 0, f"WX{n}", *reading) for n in indices],
        "feed_stops": [(f"Q:{n}", "Stop", n / 8, 1.5) for n in indices],
        "feed_routes": [(f"L:{n}", None, f"Line {n}", None) for n in indices],
        "feed_trips": [(f"t{n}", f"L:{n}") for n in indices],
        "feed_stop_times": [(f"t{n}", f"Q:{n}") for n in indices],
    }


def test_micro_batches_are_compacted_into_few_folders(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    table = loads.INGESTED_FILE
    for batch_id in range(18):
        batch_df = create_df(spark, table.ddl, [(batch_id, "a")])
        sink.apply_batch_idempotently(
            warehouse,
            "files",
            lambda txn, df: txn.append(table, df),
            batch_df,
            batch_id,
        )
    assert len(warehouse.snapshot().tables[table.name]) == 4
    assert collect_sorted_rows(warehouse.read(table), "file_id") == list(zip(range(18)))


def test_replayed_batch_is_skipped(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    batch_df = create_df(spark, loads.INGESTED_FILE.ddl, [(1, "a")])

    def append_batch(txn, df):
        txn.append(loads.INGESTED_FILE, df)

    for batch_id in (0, 0, 1, 0):
        sink.apply_batch_idempotently(
            warehouse, "files", append_batch, batch_df, batch_id
        )
    assert warehouse.read(loads.INGESTED_FILE).count() == 2


def test_replay_batches_are_disjoint_ordered_and_balanced_despite_outlier_key(spark):
    keys = [(key // 3,) for key in range(90)] + [(2**63 - 1,)]
    replay = Replay(create_df(spark, "key bigint", keys), by="key")
    batches = [
        collect_sorted_rows(spark.read.parquet(f"{replay.root}/{name}"))
        for name in replay.waiting
    ]
    assert [key for batch in batches for key in batch] == keys
    assert (
        all(len(batch) > 20 for batch in batches)
        and sum(map(len, map(set, batches))) == 31
    )
