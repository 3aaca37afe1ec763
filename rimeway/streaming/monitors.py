"""Streaming jobs that monitor weather stations. Each takes a stream and returns its writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from rimeway.functions.numbers import position_mask
from rimeway.functions.timekeys import hour_bit, epoch_hour_to_keys, keys_to_epoch_hour
from rimeway.operators.skew import lookup_join
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.streaming.sink import create_warehouse_writer, with_shuffle_scaling
from rimeway.transforms.readings import extract_good_observations, filter_usable_entries
from rimeway.warehouse.incremental import merge_by_key
from rimeway.warehouse.store import Transaction, Warehouse, collect_date_keys
from rimeway.warehouse.tables import Table

COUNTED_ENTRY = Table(
    "counted_entry",
    "datek int, payload_id bigint, block int, positions bigint",
    day="datek",
)

SLIDING_EXTREMES = Table(
    "sliding_extremes",
    """sourceid string, start_datek int, start_timek int, observation_count bigint,
    min_value double, max_value double""",
    key=("sourceid", "start_datek", "start_timek"),
    day="start_datek",
    revisable=True,
)

STATION_ACTIVITY = Table(
    "station_activity",
    "sourceid string, datek int, hours int",
    key=("sourceid", "datek"),
    day="datek",
    revisable=True,
)


def _aggregate_extremes(
    rows: DataFrame, key: Sequence[str] = SLIDING_EXTREMES.key
) -> DataFrame:
    return rows.groupBy(*key).agg(
        F.sum("observation_count").alias("observation_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def track_extremes(
    entries: DataFrame,
    warehouse: Warehouse,
    window_hours: int = 6,
    slide_hours: int = 3,
) -> DataStreamWriter:
    """Track the count, min and max of each station's valid observations over sliding windows.

    Entries are deduplicated across all batches by storing the positions already counted for each
    payload as 64-bit masks.
    """
    block_keys = ["datek", "payload_id", "block"]
    hour = keys_to_epoch_hour()
    window_starts = sequence(
        hour - hour % slide_hours, hour - window_hours + 1, lit(-slide_hours)
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        non_null = (
            extract_good_observations(batch).filter("value is not null").drop("unit")
        )
        incoming = materialize(non_null.distinct()).withColumns(
            position_mask("entry_pos")
        )
        days = collect_date_keys(incoming, "datek")
        stored_masks = txn.read(
            COUNTED_ENTRY, days, incoming.select("payload_id")
        ).groupBy(block_keys)
        joined = lookup_join(
            incoming,
            stored_masks.agg(bit_or("positions").alias("counted")),
            block_keys,
            "left",
        )
        new_observations = joined.filter("positions & coalesce(counted, 0) = 0").select(
            "sourceid",
            explode(window_starts).alias("start"),
            lit(1).alias("observation_count"),
            col("value").alias("min_value"),
            col("value").alias("max_value"),
        )
        window_stats = _aggregate_extremes(
            new_observations, ["sourceid", "start"]
        ).select("*", *epoch_hour_to_keys("start", "start_datek", "start_timek"))
        batch_masks = incoming.groupBy(block_keys).agg(
            bit_or("positions").alias("positions")
        )
        run_concurrently(
            txn.spark,
            lambda: merge_by_key(
                txn, SLIDING_EXTREMES, window_stats, _aggregate_extremes
            ),
            lambda: txn.append(COUNTED_ENTRY, batch_masks),
        )

    return create_warehouse_writer(
        entries, warehouse, "sliding_extremes", with_shuffle_scaling(process_batch)
    )


def track_activity(entries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Record the hours in which each station reported, as one bitmask per station and day."""
    activity = filter_usable_entries(entries).select(
        "sourceid", "datek", hour_bit().alias("hours")
    )

    def merge_hour_masks(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*STATION_ACTIVITY.key).agg(bit_or("hours").alias("hours"))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        merge_by_key(txn, STATION_ACTIVITY, merge_hour_masks(batch), merge_hour_masks)

    return create_warehouse_writer(
        activity, warehouse, "station_activity", process_batch
    )
