"""Jobs that ingest files from the landing zone directly into the warehouse."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rimeway.operators.integrity import ValidationResult, union_all
from rimeway.operators.skew import lookup_join
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.sources import responses
from rimeway.sources.archives import MEMBER_COLUMNS
from rimeway.sources.landing import (
    FEEDS,
    MISNAMED,
    OBSERVATIONS,
    STATIONS,
    Landing,
    is_misnamed,
)
from rimeway.transforms.releases import (
    KEY_VIOLATION_COLUMNS,
    CombinedNetwork,
    Releases,
    count_key_violations,
)
from rimeway.transforms.stations import extract_downloaded_stations
from rimeway.transforms.transit import Network
from rimeway.warehouse import tables
from rimeway.warehouse.corrections import apply_revisions
from rimeway.warehouse.dimensions import build, refresh_stations, upsert_network
from rimeway.warehouse.facts import LoadCounts, OnConflict, append_facts, stage_day
from rimeway.warehouse.report import build_warmest_stops_report
from rimeway.warehouse.store import Transaction, Warehouse
from rimeway.warehouse.tables import Table


def append_unseen(change: Transaction, table: Table, rows: DataFrame, by: str) -> None:
    """Append the rows whose `by` value is not yet in the table, so reruns are idempotent."""
    existing_keys = change.read(table).select(by).distinct()
    change.append(table, lookup_join(rows, existing_keys, by, "left_anti"))


def quarantine_failures(
    change: Transaction, quarantine_table: Table, parsed: DataFrame
) -> None:
    """Write each failed or malformed response to the quarantine table once, including its body."""
    append_unseen(
        change, quarantine_table, responses.filter_failed_responses(parsed), "file_id"
    )


def read_observations(change: Transaction, downloads: DataFrame) -> DataFrame:
    """Return the entries of the valid observation responses and quarantine the other responses."""
    parsed = materialize(
        responses.parse_responses(downloads, responses.OBSERVATION_ENTRY_TYPE)
    )
    quarantine_failures(change, tables.FAILED_OBSERVATION_FILES, parsed)
    return responses.observation_entries(parsed)


def read_stations(change: Transaction, downloads: DataFrame) -> ValidationResult:
    """Return the stations of the valid station lists and quarantine the other lists."""
    parsed = materialize(
        responses.parse_responses(downloads, responses.STATION_ENTRY_TYPE)
    )
    quarantine_failures(change, tables.FAILED_STATION_FILES, parsed)
    return extract_downloaded_stations(responses.extract_station_entries(parsed))


def read_releases(
    change: Transaction,
    downloads: DataFrame,
    members: Collection[str] = tuple(MEMBER_COLUMNS),
) -> Releases:
    """Read each feed's current archive and record every rejected archive with its reason."""
    releases = Releases(downloads.filter(~is_misnamed()), members, only_current=True)
    misnamed = downloads.filter(is_misnamed()).selectExpr(
        "file_id as archive_id", "subject as feed_name", f"'{MISNAMED}' as reason"
    )
    rejected = union_all([releases.faults(), misnamed])
    append_unseen(change, tables.REJECTED_ARCHIVES, rejected, "archive_id")
    return releases


def stage_landed_day(change: Transaction, landing: Landing, run_date: date) -> None:
    """Stage the day before `run_date` from the landing zone's responses and allowlist."""
    entries = read_observations(change, landing.read(OBSERVATIONS))
    stage_day(change, entries, landing.allowlist(), run_date)


def load_landed_day(
    landing: Landing,
    warehouse: Warehouse,
    run_date: date,
    on_conflict: OnConflict = "refuse",
) -> LoadCounts:
    """Run the nightly load from the landing zone, skipping stations whose request failed."""
    with warehouse.begin() as txn:
        stage_landed_day(txn, landing, run_date)
        return append_facts(txn, on_conflict)


def run_from_files(
    landing: Landing,
    warehouse: Warehouse,
    run_date: date,
    on_conflict: OnConflict = "refuse",
    county: str | None = None,
) -> DataFrame:
    """Build the warehouse, load the day before `run_date` and return that day's report.

    If `county` is given, only the station lists requested for that county are used.
    """
    station_lists = landing.read(STATIONS)
    if county is not None:
        station_lists = station_lists.filter(col("subject") == county)
    with warehouse.begin() as txn:

        def build_from_files() -> None:
            stations, releases = run_concurrently(
                txn.spark,
                lambda: read_stations(txn, station_lists),
                lambda: read_releases(txn, landing.read(FEEDS)),
            )
            build(txn, stations, CombinedNetwork(releases))

        run_concurrently(
            txn.spark,
            build_from_files,
            lambda: stage_landed_day(txn, landing, run_date),
        )
        append_facts(txn, on_conflict)
    return build_warmest_stops_report(warehouse, run_date)


def correct_from_files(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Correct stored facts from the landed responses for any day and return the changed facts."""
    with warehouse.begin() as txn:
        entries = read_observations(txn, landing.read(OBSERVATIONS))
        return apply_revisions(txn, entries, landing.allowlist())


def refresh_from_files(landing: Landing, warehouse: Warehouse) -> None:
    """Merge any landed station lists and feeds into the warehouse in one commit."""
    with warehouse.begin() as txn:
        _refresh_dimensions(txn, landing)


def refresh_and_load(
    landing: Landing, warehouse: Warehouse, run_date: date
) -> LoadCounts:
    """Refresh the dimensions and load the day before `run_date` in one commit.

    New facts use the refreshed assignments. Existing facts keep their station and their hours are
    skipped, so reruns are idempotent.
    """
    with warehouse.begin() as txn:
        run_concurrently(
            txn.spark,
            lambda: _refresh_dimensions(txn, landing),
            lambda: stage_landed_day(txn, landing, run_date),
        )
        return append_facts(txn, "skip")


def _refresh_dimensions(change: Transaction, landing: Landing) -> None:
    if landing.has(STATIONS):
        refresh_stations(change, read_stations(change, landing.read(STATIONS)))
    if landing.has(FEEDS):
        upsert_network(
            change, CombinedNetwork(read_releases(change, landing.read(FEEDS)))
        )


def load_valid_releases(change: Transaction, releases: Releases) -> DataFrame:
    """Load each release without key violations under its `archive_id`, skipping the rest entirely.

    Returns the violation counts and `outcome` of every usable release.
    """
    violation_count = sum(col(col_name) for col_name in KEY_VIOLATION_COLUMNS)
    outcome = when(violation_count == 0, "loaded").otherwise("refused")
    results = materialize(count_key_violations(releases).withColumn("outcome", outcome))
    valid_network = Network(releases.feed(results.filter("outcome = 'loaded'")))
    append_new = partial(append_unseen, change, by="archive_id")
    run_concurrently(
        change.spark,
        lambda: append_new(tables.RELEASE_ROUTE_STOP, valid_network.bridge().accepted),
        lambda: append_new(tables.RELEASE_STOP, valid_network.stops().accepted),
        lambda: append_new(tables.RELEASE_ROUTE, valid_network.routes().accepted),
    )
    return results
