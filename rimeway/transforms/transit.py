"""Build stops, routes and the route-stop bridge table from a GTFS feed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rimeway.functions.ids import parse_numeric_id, stop_key
from rimeway.functions.numbers import finite_or_null
from rimeway.operators.integrity import ValidationResult, validate_by_key
from rimeway.operators.skew import lookup_join

STOP_ATTRIBUTES = ("buss_stopp_id", "buss_stopp_name", "latitude", "longitude")
ROUTE_ATTRIBUTES = ("route_long_name", "route_short_name", "type")


@dataclass(frozen=True)
class Feed:
    """The four GTFS tables required by the warehouse.

    To process multiple feeds in one pass, set `scope` to the columns that identify each feed.
    IDs never match across scopes.
    """

    stops: DataFrame
    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    scope: tuple[str, ...] = ()


def add_stop_keys(feed: Feed) -> DataFrame:
    """Map stop records to the warehouse schema, setting `reason` where `bkey` is null."""
    keyed = feed.stops.select(
        *feed.scope,
        "stop_id",
        stop_key("stop_name", "stop_id").alias("bkey"),
        parse_numeric_id("stop_id").alias("buss_stopp_id"),
        col("stop_name").alias("buss_stopp_name"),
        finite_or_null("stop_lat").alias("latitude"),
        finite_or_null("stop_lon").alias("longitude"),
    )
    reason = when(col("buss_stopp_name").isNull(), "missing_name")
    return keyed.withColumn(
        "reason", reason.when(col("buss_stopp_id").isNull(), "bad_id")
    )


def add_route_keys(feed: Feed) -> DataFrame:
    """Map route records to the warehouse schema, setting `reason` where `routekey` is null."""
    keyed = feed.routes.select(
        *feed.scope,
        "route_id",
        parse_numeric_id("route_id").alias("routekey"),
        "route_long_name",
        "route_short_name",
        col("route_type").alias("type"),
    )
    return keyed.withColumn("reason", when(col("routekey").isNull(), "bad_id"))


def served_stops(feed: Feed) -> DataFrame:
    """Return distinct pairs of full `route_id` and `stop_id` for stop times with a known trip.

    This is the only scan of `stop_times`, by far the largest table. Deduplicating right after the
    join keeps downstream steps proportional to the size of the network.
    """
    join_keys = [*feed.scope, "trip_id"]
    trips = feed.trips.select(*join_keys, "route_id").distinct()
    stop_times = feed.stop_times.select(*join_keys, "stop_id").filter(
        col("stop_id").isNotNull()
    )
    return (
        stop_times.join(trips, join_keys)
        .select(*feed.scope, "route_id", "stop_id")
        .distinct()
    )


class Network:
    """Validated stops, routes and route-stop pairs derived from a feed."""

    def __init__(self, feed: Feed):
        self.feed = feed
        self._stop_key = [*feed.scope, "bkey"]
        self._route_key = [*feed.scope, "routekey"]
        self._stop_records = add_stop_keys(feed)

    @cached_property
    def _stops(self) -> ValidationResult:
        return validate_by_key(self._stop_records, self._stop_key, STOP_ATTRIBUTES)

    @cached_property
    def _routes(self) -> ValidationResult:
        return validate_by_key(
            add_route_keys(self.feed), self._route_key, ROUTE_ATTRIBUTES
        )

    def stops(self) -> ValidationResult:
        """Return one stop per `bkey`, on a route or not. Conflicting duplicates are rejected."""
        return self._stops

    def routes(self) -> ValidationResult:
        """Return one route per `routekey`, of any type. Conflicting duplicates are rejected."""
        return self._routes

    def stop_records(self) -> DataFrame:
        """Return the full `stop_id`, `bkey` and an `accepted` flag for every stop record."""
        accepted = self._stops.accepted.select(
            *self._stop_key, lit(True).alias("accepted")
        )
        records = self._stop_records.select(*self._stop_key, "stop_id")
        return lookup_join(records, accepted, self._stop_key, "left").fillna(
            {"accepted": False}
        )

    def judged_pairs(self) -> DataFrame:
        """Return route-stop pairs with warehouse keys, setting `reason` where a parent is missing.

        Stops are joined on the full ID because short IDs are not unique across namespaces.
        """
        pairs = (
            served_stops(self.feed)
            .join(self.stop_records().distinct(), [*self.feed.scope, "stop_id"])
            .withColumn("routekey", parse_numeric_id("route_id"))
        )
        known_routes = self._routes.accepted.select(
            *self._route_key, lit(True).alias("known")
        )
        reason = when(col("known").isNull(), "unknown_route").when(
            ~col("accepted"), "rejected_stop"
        )
        validated_pairs = lookup_join(
            pairs, known_routes, self._route_key, "left"
        ).withColumn("reason", reason)
        return validated_pairs.drop("known", "accepted")

    def bridge(self, validated_pairs: DataFrame | None = None) -> ValidationResult:
        """Split route-stop pairs into accepted bridge rows and rejected rows.

        Pass materialized `judged_pairs` output to avoid recomputation when using both results.
        """
        validated_pairs = (
            self.judged_pairs() if validated_pairs is None else validated_pairs
        )
        is_valid = col("reason").isNull()
        accepted = (
            validated_pairs.filter(is_valid).select(*self._route_key, "bkey").distinct()
        )
        return ValidationResult(accepted, validated_pairs.filter(~is_valid))


def merge_stops(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by `bkey` without deleting, recording each stop's merge outcome in `action`."""
    attributes = struct(*STOP_ATTRIBUTES)
    old = existing.select("bkey", attributes.alias("old"))
    new = incoming.select("bkey", attributes.alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "retained")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = old.join(new, "bkey", "full").withColumn("stop", coalesce("new", "old"))
    return merged.select("bkey", "stop.*", action.alias("action"))
