"""Approximate quantiles, distinct counts and frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimeway.analytics import sketches
from rimeway.plans.inputs import Inputs
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import FREEZING_STOP_SKETCH


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's low, middle and high temperature percentiles over the full history."""
    return sketches.route_percentiles(Inputs(spark, data_dir))


def approx_freezing_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct freezing stops per day, per week and overall from stored daily sketches."""
    daily_sketches = sketches.build_daily_freezing_sketches(Inputs(spark, data_dir))
    with Warehouse.temporary(spark).begin() as txn:
        txn.replace(FREEZING_STOP_SKETCH, daily_sketches)
    return sketches.combine_daily_sketches(txn.read(FREEZING_STOP_SKETCH))


def approx_busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent stops (heavy hitters) in the timetable, in one pass and fixed memory."""
    return sketches.find_busiest_stops(Inputs(spark, data_dir).raw("feed_stop_times"))
