"""Streaming job that maintains freeze alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from rimeway.analytics.sensors import freeze_alerts
from rimeway.functions.timekeys import epoch_hour_to_keys, keys_to_epoch_hour
from rimeway.operators.bloom import apply_bloom_filter
from rimeway.operators.integrity import union_all
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.streaming.sink import create_warehouse_writer, with_shuffle_scaling
from rimeway.transforms.readings import to_hourly_series
from rimeway.transforms.stations import filter_allowlisted
from rimeway.warehouse.incremental import merge_readings, readings_table_for
from rimeway.warehouse.store import Transaction, Snapshot, Warehouse
from rimeway.warehouse.tables import Table

FREEZE_ALERT = Table(
    "freeze_alert",
    """sourceid string, raised_datek int, raised_timek int, cleared_datek int, cleared_timek int,
    min_value double""",
    key=("sourceid", "raised_datek", "raised_timek"),
    day="raised_datek",
    revisable=True,
)

# Per-station state: the latest reading hour, plus the start hour and minimum of any open alert.
FREEZE_STATE = Table(
    "freeze_state",
    "sourceid string, last_hour int, raised int, min_value double",
    key=("sourceid",),
    revisable=True,
)

ALERT_READING = readings_table_for(FREEZE_ALERT)


def maintain_freeze_alerts(
    entries: DataFrame, warehouse: Warehouse, allowlist: DataFrame
) -> DataStreamWriter:
    """Maintain freeze alerts for allowlisted stations, handling out-of-order readings.

    Stations with in-order readings resume from their stored state without scanning past readings.
    Only stations with a late reading are recomputed, starting from that hour or from the start of
    the alert that was open at the time.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        merge_result = merge_readings(txn, batch, ALERT_READING)
        if merge_result.days:
            pruned_allowlist = apply_bloom_filter(
                allowlist, merge_result.readings.selectExpr("sourceid as station_id")
            )
            _update_alerts_and_state(
                txn, filter_allowlisted(merge_result.readings, pruned_allowlist)
            )

    return create_warehouse_writer(
        entries, warehouse, "freeze_alerts", with_shuffle_scaling(process_batch)
    )


def _update_alerts_and_state(txn: Transaction, new_readings: DataFrame) -> None:
    stations = materialize(_join_station_state(txn, new_readings))
    in_order_stations = stations.filter("not is_late")
    late_stations = stations.filter("is_late")
    # Represent each open alert as one synthetic reading: its minimum value at its start hour.
    carried_over_alerts = in_order_stations.dropna(subset="raised")
    series_dfs = [
        carried_over_alerts.selectExpr(
            "sourceid", "raised as hour", "min_value as value"
        ),
        to_hourly_series(new_readings).join(in_order_stations, "sourceid", "left_semi"),
    ]
    stale_alerts = None
    if txn.has(FREEZE_ALERT) and not late_stations.isEmpty():
        stale_alerts = materialize(_get_alerts_to_recompute(txn, late_stations))
        series_dfs.append(_get_readings_to_replay(txn, late_stations, stale_alerts))

    alerts = revisions = materialize(freeze_alerts(union_all(series_dfs)))
    if stale_alerts is not None:
        retracted_alerts = stale_alerts.join(
            alerts, list(FREEZE_ALERT.key), "left_anti"
        )
        revisions = union_all(
            [alerts, retracted_alerts.withColumn("deleted", lit(True))]
        )
    raised_hour = keys_to_epoch_hour("raised_datek", "raised_timek").alias("raised")
    open_alerts = alerts.filter("cleared_datek is null").select(
        "sourceid", raised_hour, "min_value"
    )
    latest_hours = stations.select(
        "sourceid", greatest("last_hour", "last_new").alias("last_hour")
    )
    run_concurrently(
        txn.spark,
        lambda: txn.revise(FREEZE_ALERT, revisions),
        lambda: txn.revise(
            FREEZE_STATE, latest_hours.join(open_alerts, "sourceid", "left")
        ),
    )


def _join_station_state(snapshot: Snapshot, new_readings: DataFrame) -> DataFrame:
    """Join each station's first and last new hour with its stored state, and flag late data."""
    hour_ranges = new_readings.groupBy("sourceid").agg(
        F.min(keys_to_epoch_hour()).alias("first_new"),
        F.max(keys_to_epoch_hour()).alias("last_new"),
    )
    state = snapshot.read(FREEZE_STATE, among=new_readings.select("sourceid"))
    # A station with no state may still have stored readings from before it was allowlisted.
    is_late = coalesce(expr("first_new <= last_hour"), lit(snapshot.has(FREEZE_ALERT)))
    return hour_ranges.join(state, "sourceid", "left").withColumn("is_late", is_late)


def _get_alerts_to_recompute(snapshot: Snapshot, late_stations: DataFrame) -> DataFrame:
    """Return the stored alerts that were not cleared before their station's first new hour."""
    cleared_hour = keys_to_epoch_hour("cleared_datek", "cleared_timek")
    return (
        snapshot.read(FREEZE_ALERT, among=late_stations.select("sourceid"))
        .join(late_stations.select("sourceid", "first_new"), "sourceid")
        .filter(cleared_hour.isNull() | (cleared_hour >= col("first_new")))
    )


def _get_readings_to_replay(
    snapshot: Snapshot, late_stations: DataFrame, stale_alerts: DataFrame
) -> DataFrame:
    """Return the stored readings needed to recompute alerts for stations with late data."""
    alert_starts = stale_alerts.select(
        "sourceid", keys_to_epoch_hour("raised_datek", "raised_timek")
    )
    candidate_starts = late_stations.select("sourceid", "first_new").union(alert_starts)
    replay_starts = candidate_starts.groupBy("sourceid").agg(
        F.min("first_new").alias("since")
    )
    first_day, _ = candidate_starts.agg(*epoch_hour_to_keys(F.min("first_new"))).first()
    days = [day for day in snapshot.days(ALERT_READING) if day >= first_day]
    readings = snapshot.read(
        ALERT_READING, days, among=late_stations.select("sourceid")
    )
    return (
        to_hourly_series(readings)
        .join(replay_starts, "sourceid")
        .filter("hour >= since")
    )
