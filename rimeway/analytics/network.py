"""Graph analytics on the transit network."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from rimeway.analytics.star import Star
from rimeway.functions.geo import LAT_LON_COLUMNS, has_valid_coordinates
from rimeway.operators.clusters import cluster_by_distance
from rimeway.operators.components import connected_components
from rimeway.operators.overlap import find_overlapping_sets
from rimeway.operators.pagerank import pagerank
from rimeway.operators.skew import lookup_join
from rimeway.operators.successors import consecutive_value_pairs
from rimeway.operators.traversal import shortest_path_lengths
from rimeway.scratch import materialize


def components(star: Star) -> DataFrame:
    """Assign each stop to a connected component, labelled with the component's lowest route key.

    The graph uses routes as nodes because there are far fewer routes than stops. Every route
    serving a stop gets an edge to the route with the lowest key at that stop.
    """
    bridge = materialize(star.bridge)
    min_route_per_stop = bridge.groupBy("bkey").agg(F.min("routekey").alias("node"))
    edges = lookup_join(bridge, min_route_per_stop, "bkey").selectExpr(
        "routekey as a", "node as b"
    )
    labelled_stops = lookup_join(
        min_route_per_stop, connected_components(edges).toDF("node", "label"), "node"
    )
    component_stats = labelled_stops.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_stops")
    )
    return lookup_join(labelled_stops, component_stats, "label").select(
        "bkey", "component", "component_stops"
    )


def boardings_from_hub(star: Star) -> DataFrame:
    """Return each stop's minimum boardings from the stop with the most routes; null if unreachable."""
    bridge = materialize(star.bridge)
    route_counts = bridge.groupBy("bkey").count()
    hub = route_counts.orderBy(desc("count"), "bkey").limit(1)
    path_lengths = shortest_path_lengths(bridge, "routekey", "bkey", hub)
    return route_counts.join(path_lengths, "bkey", "left").select(
        "bkey", col("steps").alias("boardings")
    )


def overlapping_routes(star: Star, least_share: Fraction = Fraction(1, 2)) -> DataFrame:
    """Find route pairs that share at least `least_share` of their stops, flagging matching names."""
    route_stops = materialize(
        star.bridge.selectExpr("routekey as set_id", "bkey as item")
    )
    route_names = star.routes.select("routekey", "route_long_name")
    pairs = find_overlapping_sets(route_stops, least_share)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, route_names.toDF(f"set_{side}", f"name_{side}"), f"set_{side}"
        )
    return pairs.selectExpr(
        "set_a as routekey_a",
        "set_b as routekey_b",
        "shared as shared_stops",
        "combined as all_stops",
        "name_a <=> name_b as same_name",
    )


def stop_areas(star: Star, km: float = 0.15) -> DataFrame:
    """Cluster stops by single linkage within `km`, labelling each cluster with its lowest stop key."""
    stops = star.stops.filter(has_valid_coordinates()).select("bkey", *LAT_LON_COLUMNS)
    clustered = cluster_by_distance(materialize(stops), km)
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("bkey").alias("cluster_bkey"), count("*").alias("cluster_stops")
    )
    return lookup_join(clustered, cluster_stats, "cluster").select(
        "bkey", "cluster_bkey", "cluster_stops"
    )


def stop_importance(stop_times: DataFrame) -> DataFrame:
    """Compute stop PageRank with one edge per scheduled leg, so frequent connections weigh more."""
    trip_stops = (
        stop_times.dropna(subset=["trip_id", "stop_id", "stop_sequence"])
        .groupBy("trip_id", "stop_sequence")
        .agg(F.min("stop_id").alias("stop_id"))
    )
    edges = consecutive_value_pairs(trip_stops, "trip_id", "stop_sequence", "stop_id")
    return pagerank(edges.filter("source != target")).withColumnRenamed(
        "node", "stop_id"
    )
