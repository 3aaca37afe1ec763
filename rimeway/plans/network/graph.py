"""Connectivity, centrality and similarity queries over stops and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimeway.analytics import network
from rimeway.plans.inputs import Inputs


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stops, to detect isolated networks and report by region."""
    return network.components(Inputs(spark, data_dir))


def boardings_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum boardings (each an outdoor wait) from the main hub to every stop."""
    return network.boardings_from_hub(Inputs(spark, data_dir))


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stops by inbound traffic, to prioritise winter maintenance."""
    return network.stop_importance(Inputs(spark, data_dir).raw("feed_stop_times"))


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that share most of their stops, and flag whether the report merges them by name."""
    return network.overlapping_routes(Inputs(spark, data_dir))


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster quays and stop places into reporting areas, transitively linking those within 150 m."""
    return network.stop_areas(Inputs(spark, data_dir))
