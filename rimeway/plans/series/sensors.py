"""Sensor faults and data gaps that the quality codes don't flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimeway.analytics.sensors import fill_gaps, detect_spikes, find_stuck_runs
from rimeway.plans.inputs import Inputs


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that repeat one value for six hours or more despite a good quality code."""
    return find_stuck_runs(Inputs(spark, data_dir).series)


def gap_filled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's series to every hour, filling short gaps and flagging long ones."""
    return fill_gaps(Inputs(spark, data_dir).series)


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes that passed the quality filter, relative to the station's previous 24 hours."""
    return detect_spikes(Inputs(spark, data_dir).series)
