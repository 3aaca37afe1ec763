"""Test the feed archive queries against a pure-Python reference implementation."""

from collections import Counter

import pytest

from rimeway.plans.inputs import Inputs
from rimeway.sources.landing import FEEDS
from rimeway.sources.unpacked import UnpackedFeeds, unpack_archives
from rimeway.warehouse.ingest import read_releases
from rimeway.warehouse.store import Warehouse
from tests.support import feeds
from tests.support.compare import (
    create_df,
    grouped,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
    specified_table,
)
from tests.support.worlds import build_feed_zip

ARCHIVE_QUERIES = [
    "files_to_report",
    "archive_validation",
    "archive_stops",
    "archive_route_stops",
    "strict_feed_load",
    "unpacked_feed_scan",
    "stop_history",
    "route_stop_changes",
    "stop_dimension_upsert",
    "route_bridge_upsert",
    "warehouse_refresh_cycle",
]


@pytest.fixture
def result(results, data_dir):
    results.prepare(ARCHIVE_QUERIES, data_dir)
    return lambda name: results.rows(name, data_dir)


def test_every_archive_member_gets_validation_status(result, data_dir):
    assert result("archive_validation") == sort_rows(
        (
            archive.archive_id,
            member,
            status,
            len(archive.records[member]) if status == "ok" else None,
        )
        for archive in feeds.read_all_archives(data_dir)
        for member, status in archive.status.items()
    )


def test_edge_case_archives_cover_every_status(awkward_dir):
    statuses = {
        status
        for archive in feeds.read_all_archives(awkward_dir)
        for status in archive.status.values()
    }
    assert statuses == {
        "ok",
        "bad_archive",
        "missing_member",
        "unreadable",
        "missing_column",
    }


def test_stops_and_routes_come_from_latest_usable_release(result, data_dir):
    stops, route_stops = feeds.expected_combined_network(data_dir)
    assert result("archive_stops") == sort_rows(
        (key, *stop) for key, stop in stops.items()
    )
    assert result("archive_route_stops") == sort_rows(route_stops)


def test_superseded_releases_are_validated_but_records_are_not_stored(
    spark, awkward_dir
):
    with Warehouse.temporary(spark).begin() as txn:
        releases = read_releases(txn, Inputs(spark, awkward_dir).downloads(FEEDS))
    assert releases.verdicts().count() == 4 * len(feeds.read_all_archives(awkward_dir))
    latest_ids = {
        feed_releases[-1].archive_id
        for feed_releases in feeds.releases_by_feed(awkward_dir).values()
    }
    stored_rows = collect_sorted_rows(
        releases.records("stops.txt", releases.usable()), "archive_id"
    )
    assert stored_rows and {archive_id for (archive_id,) in stored_rows} <= latest_ids
    assert len(latest_ids) < len(feeds.read_usable_archives(awkward_dir))


def test_strict_load_rejects_releases_with_key_violations(result, data_dir):
    expected = []
    for archive in feeds.read_usable_archives(data_dir):
        stop_counts = Counter(
            feeds.stop_key(*row[:2]) for row in archive.records["stops.txt"]
        )
        route_counts = Counter(
            feeds.parse_numeric_id(row[0]) for row in archive.records["routes.txt"]
        )
        invalid_count = stop_counts.pop(None, 0) + route_counts.pop(None, 0)
        duplicate_count = sum(
            count > 1 for count in [*stop_counts.values(), *route_counts.values()]
        )
        orphan_count = len(
            {
                route
                for route, _ in archive.served
                if feeds.parse_numeric_id(route) not in route_counts
            }
        )
        has_violations = invalid_count or duplicate_count or orphan_count
        outcome = (
            ("refused", 0, 0)
            if has_violations
            else ("loaded", len(stop_counts), len(route_counts))
        )
        expected.append(
            (archive.archive_id, invalid_count, duplicate_count, orphan_count, *outcome)
        )
    assert result("strict_feed_load") == expected
    assert {row[4] for row in expected} == {"loaded", "refused"}


def test_unpacked_feed_scan_returns_timetable_counts_per_route(result, data_dir):
    expected = []
    for archive in feeds.read_usable_archives(data_dir):
        known_stops = {row[0] for row in archive.records["stops.txt"]}
        trips_by_route = grouped(
            (route, trip) for trip, route in archive.records["trips.txt"] if route
        )
        for route, trips in trips_by_route.items():
            trips = set(trips) - {None}
            stop_visits = [
                stop
                for trip, stop in archive.records["stop_times.txt"]
                if trip in trips
            ]
            stops = set(stop_visits) - {None}
            counts = map(len, (trips, stop_visits, stops, stops - known_stops))
            expected.append((archive.archive_id, route, *counts))
    assert result("unpacked_feed_scan") == sort_rows(expected)


def test_stop_version_is_closed_when_stop_changes_or_is_removed(result, data_dir):
    expected = []
    for feed, releases in feeds.releases_by_feed(data_dir).items():
        open_versions = {}
        for archive in releases:
            snapshot = {
                row[0]: row[1:] for row in reversed(archive.stop_records) if row[0]
            }
            for stop, (valid_from, attributes) in list(open_versions.items()):
                if snapshot.get(stop) != attributes:
                    expected.append(
                        (feed, stop, valid_from, archive.archive_id, *attributes)
                    )
                    del open_versions[stop]
            open_versions = {
                stop: (archive.archive_id, snapshot[stop]) for stop in snapshot
            } | open_versions
        expected += [
            (feed, stop, valid_from, None, *attributes)
            for stop, (valid_from, attributes) in open_versions.items()
        ]
    assert result("stop_history") == sort_rows(expected)


def test_route_stop_changes_compare_consecutive_usable_releases(result, data_dir):
    assert result("route_stop_changes") == sort_rows(
        (feed, new.archive_id, old.archive_id, *route_stop, change_type)
        for feed, releases in feeds.releases_by_feed(data_dir).items()
        for old, new in zip(releases, releases[1:])
        for change_type, present_in, absent_from in (
            ("added", new, old),
            ("removed", old, new),
        )
        for route_stop in present_in.served - absent_from.served
    )


def read_landed_values(data_dir: str) -> dict[str, list]:
    """Return (hour, value) pairs per allowlisted station for the day the response files cover."""
    allowlist = {
        key for (key,) in read_raw_rows(data_dir, "station_allowlist", "station_id")
    }
    readings = {}
    observations = specified_table("good_file_observations", data_dir).to_pylist()
    for row in sorted(
        observations, key=lambda obs: (obs["file_id"], obs["entry_pos"], obs["obs_pos"])
    ):
        if row["datek"] == 20250113 and row["sourceid"] in allowlist:
            readings.setdefault((row["sourceid"], row["timek"]), row["value"])
    return grouped(
        (station, (hour, value)) for (station, hour), value in readings.items()
    )


def find_nearest_station(
    stations: list[dict], latitude: float, longitude: float
) -> dict:
    """Return the nearest station, breaking ties by list order."""

    def squared_distance(station):
        delta_lat = latitude - station["latitude"]
        delta_lon = longitude - station["longitude"]
        return delta_lat * delta_lat + delta_lon * delta_lon

    return min(stations, key=squared_distance)


def test_report_is_built_from_landed_files_only(result, data_dir):
    stations = specified_table("winning_station_entries", data_dir)
    stations = stations.sort_by(
        [("file_id", "ascending"), ("entry_pos", "ascending")]
    ).to_pylist()
    values_by_station = read_landed_values(data_dir)
    stops, route_stops = feeds.expected_combined_network(data_dir)
    readings_by_route = grouped(
        (long_name, (value, stops[key][1]))
        for _, key, long_name, *_ in route_stops
        if None not in stops[key][2:4]
        for _, value in values_by_station[
            find_nearest_station(stations, *stops[key][2:4])["weatherskey"]
        ]
        if value is not None
    )
    expected = sort_rows(
        (name, *reversed(max(readings))) for name, readings in readings_by_route.items()
    )
    assert expected and result("files_to_report") == expected


def test_large_member_is_split_into_parts_with_text_preserved(spark, tmp_path):
    names = [
        '"',
        "a,b",
        " padded ",
        "two\nlines",
        "two\r\nlines",
        "back\\slash\\",
        "#",
        "ø",
        None,
    ]
    stops = [(f"Q:{n}", name, 60.5, None) for n, name in enumerate(names)]
    reordered_zip = build_feed_zip(stops, backwards=True, mark="\N{BYTE ORDER MARK}")
    zips = [(1, "a", build_feed_zip(stops)), (2, "b", reordered_zip)]
    downloads_df = create_df(
        spark, "file_id bigint, subject string, content binary", zips
    )

    unpack_archives(downloads_df, str(tmp_path), records_per_part=3)

    assert len(list(tmp_path.glob("1/stops*.txt"))) == 3
    actual = collect_sorted_rows(
        UnpackedFeeds(spark, str(tmp_path)).member("stops.txt")
    )
    assert actual == [(archive_id, *stop) for archive_id in (1, 2) for stop in stops]
