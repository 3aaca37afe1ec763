"""Streaming jobs that monitor requests to the weather service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    hour,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rimeway.functions.numbers import position_mask
from rimeway.functions.timekeys import date_to_key
from rimeway.operators.integrity import union_all
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.streaming.sink import create_warehouse_writer
from rimeway.warehouse.incremental import merge_by_key
from rimeway.warehouse.store import Transaction, Warehouse, collect_date_keys
from rimeway.warehouse.tables import Table

REQUEST_EVENT = Table(
    "request_event",
    """fetch_datek int, payload_id bigint, fetched_at timestamp_ntz, station_id string,
    status_code int, block int, positions bigint""",
    day="fetch_datek",
)

REQUEST_OUTCOME = Table(
    "request_outcome",
    "payload_id bigint, station_id string, entries bigint, outcome string, fetch_datek int",
    key=("payload_id",),
    day="fetch_datek",
    revisable=True,
)

SERVICE_HEALTH = Table(
    "service_health",
    "fetch_datek int, fetch_timek int, status_code int, requests bigint",
    key=("fetch_datek", "fetch_timek", "status_code"),
    day="fetch_datek",
    revisable=True,
)

COUNTED_REQUEST = Table(
    "counted_request",
    "fetch_datek int, fetch_timek int, status_code int, block bigint, positions bigint",
    day="fetch_datek",
)

# Maximum delay between a request and its entries. Must be less than one day.
_MATCH_WINDOW = "interval 1 hour"


def track_service_health(requests: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count responses per hour and status code to surface spikes in failures.

    Each request is counted once, even if it arrives late or is duplicated. The IDs already counted
    are stored as 64-bit masks for deduplication.
    """
    block_keys = [*SERVICE_HEALTH.key, "block"]
    time_columns = {
        "fetch_datek": _to_date_key("fetched_at"),
        "fetch_timek": hour("fetched_at"),
    }
    keyed_requests = requests.withColumns(
        {**time_columns, **position_mask("payload_id")}
    )

    def merge_masks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(block_keys).agg(bit_or("positions").alias(output_col))

    def sum_requests(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERVICE_HEALTH.key).agg(F.sum("requests").alias("requests"))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_masks = materialize(merge_masks(batch, "positions"))
        days = collect_date_keys(batch_masks, "fetch_datek")
        stored_masks = merge_masks(
            txn.read(COUNTED_REQUEST, days, batch_masks.select("block")), "counted"
        )
        new_request_count = expr("bit_count(positions & ~coalesce(counted, 0))")
        increments = batch_masks.join(stored_masks, block_keys, "left").withColumn(
            "requests", new_request_count
        )
        run_concurrently(
            txn.spark,
            lambda: merge_by_key(
                txn, SERVICE_HEALTH, sum_requests(increments), sum_requests
            ),
            lambda: txn.append(COUNTED_REQUEST, batch_masks),
        )

    return create_warehouse_writer(
        keyed_requests.select(*block_keys, "positions"),
        warehouse,
        "service_health",
        process_batch,
    )


def reconcile_requests(
    requests: DataFrame, entries: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Match each request to its entries fetched within the next hour, in either arrival order.

    Entry positions are stored as 64-bit masks, so duplicates are cheap and never double-counted.
    """
    entry_events = entries.withColumns(position_mask("entry_pos"))
    entry_events = entry_events.select("payload_id", "fetched_at", "block", "positions")
    request_events = requests.select(
        "payload_id", "fetched_at", "station_id", "status_code"
    )
    events = union_all([request_events, entry_events]).withColumn(
        "fetch_datek", _to_date_key("fetched_at")
    )
    candidate_request_day = explode(
        array("fetch_datek", _to_date_key(f"fetched_at - {_MATCH_WINDOW}"))
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        group_cols = [column for column in batch.columns if column != "positions"]
        batch_events = materialize(
            batch.groupBy(group_cols).agg(bit_or("positions").alias("positions"))
        )
        txn.append(REQUEST_EVENT, batch_events)
        days = set(collect_date_keys(batch_events, candidate_request_day))
        stored_days = txn.days(REQUEST_EVENT)
        next_days = {
            next_day
            for day, next_day in zip(stored_days, stored_days[1:])
            if day in days
        }
        payload_ids = batch_events.select("payload_id")
        outcomes = _classify_request_outcomes(
            txn.read(REQUEST_EVENT, days, payload_ids)
            .filter("block is null")
            .distinct(),
            txn.read(REQUEST_EVENT, days | next_days, payload_ids).filter(
                "block is not null"
            ),
        )
        txn.revise(REQUEST_OUTCOME, outcomes)

    return create_warehouse_writer(events, warehouse, "request_outcomes", process_batch)


def _to_date_key(timestamp_expr: str) -> Column:
    return date_to_key(expr(f"date({timestamp_expr})"))


def _classify_request_outcomes(
    requests: DataFrame, entry_events: DataFrame
) -> DataFrame:
    entry_counts = (
        entry_events.join(
            requests.selectExpr("payload_id", "fetched_at as asked_at"), "payload_id"
        )
        .filter(f"fetched_at between asked_at and asked_at + {_MATCH_WINDOW}")
        .groupBy("payload_id", "block")
        .agg(bit_count(bit_or("positions")).alias("entries"))
        .groupBy("payload_id")
        .agg(F.sum("entries").alias("entries"))
    )
    outcome = (
        when(col("status_code") != 200, "failed")
        .when(col("entries") == 0, "empty")
        .otherwise("delivered")
    )
    requests_with_counts = requests.join(entry_counts, "payload_id", "left").fillna(
        {"entries": 0}
    )
    return requests_with_counts.withColumn("outcome", outcome)
