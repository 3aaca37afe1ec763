"""Queries over zipped transit feeds from multiple operators, across successive releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rimeway.analytics.timetable import compute_route_sizes
from rimeway.plans.inputs import Inputs
from rimeway.scratch import new_scratch_path
from rimeway.sources.archives import MEMBER_COLUMNS
from rimeway.sources.landing import FEEDS, Landing
from rimeway.sources.unpacked import UnpackedFeeds, unpack_archives
from rimeway.transforms.releases import (
    CombinedNetwork,
    Releases,
    diff_route_stop_pairs,
    build_stop_history,
)
from rimeway.transforms.transit import ROUTE_ATTRIBUTES, Feed
from rimeway.warehouse import ingest, tables
from rimeway.warehouse.checks import enforce_constraints
from rimeway.warehouse.dimensions import load_network, load_stops, with_lineage
from rimeway.warehouse.store import Warehouse


def _read_feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).downloads(FEEDS)


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive has the required member files and columns, with record counts."""
    with Warehouse.temporary(spark).begin() as txn:
        releases = ingest.read_releases(
            txn, _read_feed_archives(spark, data_dir), members=()
        )
    return releases.verdicts().select("archive_id", "member", "status", "records")


def archive_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stop dimension from each feed's latest valid archive in a landing zone."""
    landing = Landing.temporary(spark).land(FEEDS, _read_feed_archives(spark, data_dir))
    with Warehouse.temporary(spark).begin() as txn:
        releases = ingest.read_releases(txn, landing.read(FEEDS), ["stops.txt"])
        load_stops(txn, CombinedNetwork(releases))
        enforce_constraints(txn, tables.DIM_STOP)
    return txn.read(with_lineage(tables.DIM_STOP))


def archive_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load routes and the bridge table from each feed's latest valid archive, and join them."""
    with Warehouse.temporary(spark).begin() as txn:
        releases = ingest.read_releases(txn, _read_feed_archives(spark, data_dir))
        load_network(txn, CombinedNetwork(releases))
        enforce_constraints(txn, *tables.NETWORK_TABLES)
    route_stops_df = txn.read(tables.ROUTE_STOP).join(
        txn.read(with_lineage(tables.DIM_ROUTE)), "routekey"
    )
    return route_stops_df.select("routekey", "bkey", *ROUTE_ATTRIBUTES, "archive_id")


def strict_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each release atomically, and report its key violations and stored row counts."""
    with Warehouse.temporary(spark).begin() as txn:
        report_df = ingest.load_valid_releases(
            txn, Releases(_read_feed_archives(spark, data_dir))
        )
    tables_by_count_col = {
        "stops_stored": tables.RELEASE_STOP,
        "routes_stored": tables.RELEASE_ROUTE,
    }
    for count_col, table in tables_by_count_col.items():
        counts_df = (
            txn.read(table).groupBy("archive_id").agg(count("*").alias(count_col))
        )
        report_df = report_df.join(counts_df, "archive_id", "left")
    return report_df.fillna(0, list(tables_by_count_col))


def unpacked_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all valid releases to CSV directories and compute each route's timetable size."""
    output_path = new_scratch_path(spark, "feeds")
    unpack_archives(_read_feed_archives(spark, data_dir), output_path)
    unpacked_feeds = UnpackedFeeds(spark, output_path)
    return compute_route_sizes(
        Feed(*map(unpacked_feeds.member, MEMBER_COLUMNS), scope=("archive_id",))
    )


def stop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the version history of each stop's name and location across its feed's releases."""
    releases = Releases(_read_feed_archives(spark, data_dir), ["stops.txt"])
    with Warehouse.temporary(spark).begin() as txn:
        txn.replace(tables.STOP_HISTORY, build_stop_history(releases))
    return txn.read(tables.STOP_HISTORY)


def route_stop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route-stop pairs each release adds or removes, for updating the bridge table."""
    members = ["stops.txt", "trips.txt", "stop_times.txt"]
    return diff_route_stop_pairs(
        Releases(_read_feed_archives(spark, data_dir), members)
    )
