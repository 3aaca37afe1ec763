"""Star schema interface used by the reports."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr, lit, struct, xxhash64

from rimeway.operators.bloom import apply_bloom_filter
from rimeway.operators.skew import lookup_join
from rimeway.scratch import materialize
from rimeway.transforms.readings import to_hourly_series
from rimeway.warehouse import tables
from rimeway.warehouse.store import Snapshot


class Star:
    """Source-independent access to the dimensions, bridge table and temperatures.

    The fact table is deliberately not exposed. All stops of a station have the same temperatures,
    so reports pre-aggregate `temperatures` per station before joining `assignments` or
    `route_stations`. This gives the same result while processing far fewer rows.

    Attributes:
        assignments: mapping from stop `bkey` to `sourceid`, covering at least every stop that has
            temperatures.
        temperatures: `sourceid`, `datek`, `timek`, epoch `hour` and non-null `value` of the
            readings that become facts.
    """

    stops: DataFrame
    routes: DataFrame
    bridge: DataFrame
    assignments: DataFrame
    temperatures: DataFrame

    @cached_property
    def station_stops(self) -> DataFrame:
        """Number of `stops` assigned to each station."""
        return self.assignments.groupBy("sourceid").agg(expr("count(*) as stops"))

    @cached_property
    def route_stations(self) -> DataFrame:
        """Number of `stops` and minimum stop key for each route and station pair."""
        return (
            self.bridge.join(self.assignments, "bkey")
            .groupBy("routekey", "sourceid")
            .agg(expr("count(*) as stops"), expr("min(bkey) as least_bkey"))
        )


class StoredStarSchema(Star):
    """Star schema read from a warehouse snapshot, optionally filtered to the given date keys.

    Each stop uses its own stored facts, regardless of past or current station assignments. Stops
    with identical temperature histories, compared by a 128-bit digest, are deduplicated into one
    series whose `sourceid` is their minimum stop key. The facts are scanned twice, and only those
    of that representative stop are shuffled.
    """

    def __init__(self, snapshot: Snapshot, days: Collection[int] | None = None):
        self.stops = snapshot.read(tables.DIM_STOP)
        self.routes = snapshot.read(tables.DIM_ROUTE)
        self.bridge = snapshot.read(tables.ROUTE_STOP)
        self._facts = snapshot.read(tables.FACT_TEMPERATURE, days).filter(
            "temperatur is not null"
        )

    @cached_property
    def assignments(self) -> DataFrame:
        row_hashes = (
            xxhash64(lit(salt), "kdate", "ktime", "temperatur") for salt in range(2)
        )
        digest = struct(count("*"), *map(bit_xor, row_hashes)).cast("string")
        stop_digests = materialize(
            self._facts.groupBy("bkey").agg(digest.alias("history"))
        )
        series_ids = stop_digests.groupBy("history").agg(
            F.min("bkey").alias("sourceid")
        )
        return materialize(
            lookup_join(stop_digests, series_ids, "history").drop("history")
        )

    @cached_property
    def temperatures(self) -> DataFrame:
        representatives = self.assignments.filter("bkey = sourceid").select("bkey")
        facts = apply_bloom_filter(self._facts, representatives).join(
            representatives, "bkey", "left_semi"
        )
        readings = facts.select("bkey", "kdate", "ktime", "temperatur")
        return to_hourly_series(readings.toDF("sourceid", "datek", "timek", "value"))
