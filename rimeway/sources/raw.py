"""Readers for the raw input tables, each stored as a Parquet dataset under one directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from rimeway.folders import Folder
from rimeway.session import (
    OBSERVATION_DEFAULTS,
    OBSERVATION_SPLIT_MB,
    apply_defaults,
    ensure_min_shuffle_partitions,
)

OBSERVATIONS_TYPE = "array<struct<element_id: string, value: double, unit: string, quality_code: double>>"

RAW_SCHEMAS = {
    "station_catalog": "entry_no bigint, county string, id string, name string, geometry string",
    "station_allowlist": "station_id string",
    "observation_requests": (
        "payload_id bigint, station_id string, start_date date, end_date date, "
        "fetched_at timestamp_ntz, status_code int, error struct<message: string, reason: string>"
    ),
    "observation_entries": (
        "payload_id bigint, entry_pos int, fetched_at timestamp_ntz, source_id string, "
        f"reference_time string, observations {OBSERVATIONS_TYPE}"
    ),
    "observation_files": (
        "file_id bigint, station_id string, fetched_at timestamp_ntz, status_code int, body string"
    ),
    "catalog_files": (
        "file_id bigint, county string, fetched_at timestamp_ntz, status_code int, body string"
    ),
    "feed_stops": (
        "stop_id string, stop_name string, stop_lat double, stop_lon double, stop_desc string, "
        "location_type int, parent_station string"
    ),
    "feed_routes": (
        "route_id string, agency_id string, route_short_name string, route_long_name string, "
        "route_type string"
    ),
    "feed_trips": "trip_id string, route_id string, direction_id int, trip_headsign string",
    "feed_stop_times": (
        "trip_id string, stop_id string, stop_sequence int, arrival_time string, "
        "departure_time string"
    ),
    "feed_archives": (
        "archive_id bigint, feed_name string, fetched_at timestamp_ntz, content binary"
    ),
}

# Tables with many narrow rows, which need far more memory to sort than their file size suggests.
_DENSE_TABLES = {"observation_entries", "feed_stop_times"}


def _tune_partitions_for_table(spark: SparkSession, name: str) -> None:
    if name in _DENSE_TABLES:
        apply_defaults(spark, OBSERVATION_DEFAULTS)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    _tune_partitions_for_table(spark, name)
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    if name in _DENSE_TABLES:
        # If the session sets its own large split size, the scan has too few partitions for the
        # shuffles, so also estimate a partition count from the data size.
        partitions_by_size = math.ceil(
            Folder(spark, path).size() / (OBSERVATION_SPLIT_MB << 20)
        )
        ensure_min_shuffle_partitions(
            spark, max(df.rdd.getNumPartitions(), partitions_by_size)
        )
    return df


def watch_raw(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a streaming DataFrame over the files arriving in a raw table's directory."""
    _tune_partitions_for_table(spark, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")
