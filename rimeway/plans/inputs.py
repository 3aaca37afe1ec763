"""Warehouse datasets derived lazily from a directory of raw tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rimeway.analytics.star import Star
from rimeway.operators.integrity import ValidationResult
from rimeway.parallel import run_concurrently
from rimeway.session import apply_defaults
from rimeway.sources.landing import Endpoint, to_downloads
from rimeway.sources.raw import read_raw
from rimeway.transforms.readings import (
    explode_station_days,
    hourly_readings,
    to_hourly_series,
    pack_station_days,
)
from rimeway.transforms.stations import (
    assign_stations,
    extract_catalog_stations,
    filter_allowlisted,
)
from rimeway.transforms.transit import Feed, Network
from rimeway.warehouse.dimensions import build, load_fact_parents
from rimeway.warehouse.facts import load_pending, stage_readings
from rimeway.warehouse.store import Transaction, Warehouse


class Inputs(Star):
    """The raw tables in `data_dir`, and the star schema that a full load of them would produce."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self.data_dir = str(data_dir)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def downloads(self, endpoint: Endpoint) -> DataFrame:
        """Return an endpoint's archived downloads, with the same schema as landed files."""
        return to_downloads(self.raw(endpoint.table), endpoint)

    @cached_property
    def entries(self) -> DataFrame:
        return self.raw("observation_entries")

    @cached_property
    def allowlist(self) -> DataFrame:
        return self.raw("station_allowlist")

    @cached_property
    def catalog(self) -> ValidationResult:
        return extract_catalog_stations(self.raw("station_catalog"))

    @cached_property
    def network(self) -> Network:
        feed_tables = ("feed_stops", "feed_routes", "feed_trips", "feed_stop_times")
        return Network(Feed(*map(self.raw, feed_tables)))

    @property
    def stations(self) -> DataFrame:
        return self.catalog.accepted

    @property
    def listed_stations(self) -> DataFrame:
        return filter_allowlisted(self.stations, self.allowlist, "weatherskey")

    @property
    def stops(self) -> DataFrame:
        return self.network.stops().accepted

    @property
    def routes(self) -> DataFrame:
        return self.network.routes().accepted

    @cached_property
    def bridge(self) -> DataFrame:
        return self.network.bridge().accepted

    @cached_property
    def assignments(self) -> DataFrame:
        """The station assigned to each stop: `bkey`, and nullable `sourceid` and `distance`."""
        return assign_stations(self.stops, self.stations).drop("place")

    @cached_property
    def readings(self) -> DataFrame:
        """The hourly readings of all stations."""
        return hourly_readings(self.entries, by_day=True)

    @cached_property
    def series(self) -> DataFrame:
        """The non-null readings, with a sequential `hour` index."""
        return to_hourly_series(self.readings)

    @cached_property
    def temperatures(self) -> DataFrame:
        """The hourly series of allowlisted stations, filtered per station-day, not per hour."""
        return to_hourly_series(
            explode_station_days(
                filter_allowlisted(pack_station_days(self.readings), self.allowlist)
            )
        )

    def warehouse_for_facts(
        self, *concurrent_steps: Callable[[Transaction], object]
    ) -> Warehouse:
        """Create a temporary warehouse with the tables a fact load needs and checks, but no facts.

        `concurrent_steps` are independent steps in the same transaction, such as staging readings.
        """
        with Warehouse.temporary(self.spark).begin() as txn:
            run_concurrently(
                self.spark,
                lambda: load_fact_parents(txn, self.catalog, self.network),
                *[partial(step, txn) for step in concurrent_steps],
            )
        return txn.warehouse

    def staged_warehouse(self, entries_df: DataFrame) -> Warehouse:
        """Create a temporary warehouse with the readings of `entries_df` staged for a fact load."""
        readings_df = hourly_readings(entries_df, by_day=True)
        return self.warehouse_for_facts(
            lambda txn: stage_readings(txn, readings_df, self.allowlist)
        )

    def loaded_warehouse(self) -> Warehouse:
        """Create a temporary warehouse with the full star schema and the facts for all entries."""
        with Warehouse.temporary(self.spark).begin() as txn:
            run_concurrently(
                self.spark,
                lambda: build(txn, self.catalog, self.network),
                lambda: stage_readings(txn, self.readings, self.allowlist),
            )
        load_pending(txn.warehouse)
        return txn.warehouse
