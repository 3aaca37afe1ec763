"""Naive reference implementation of parsing and loading feed archives."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
import zlib
from dataclasses import dataclass, field

from tests.support.compare import grouped, read_raw_rows

REQUIRED_COLUMNS = {
    "stops.txt": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "routes.txt": ["route_id", "route_long_name", "route_short_name", "route_type"],
    "trips.txt": ["trip_id", "route_id"],
    "stop_times.txt": ["trip_id", "stop_id"],
}


def digits(full_id: str | None) -> str | None:
    suffix = re.search(r"\w*\Z", full_id or "").group()
    return (
        suffix if suffix.isascii() and suffix.isdigit() and len(suffix) <= 18 else None
    )


def parse_numeric_id(full_id: str | None) -> int | None:
    return int(digits(full_id)) if digits(full_id) else None


def coordinate(text: str | None) -> float | None:
    if text is None or set(text) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def stop_key(stop_id: str | None, name: str | None) -> str | None:
    return name + digits(stop_id) if name is not None and digits(stop_id) else None


def _drop_conflicting_keys(records) -> dict:
    rows_by_key = grouped(record for record in records if record[0] is not None)
    return {key: rows[0] for key, rows in rows_by_key.items() if len(set(rows)) == 1}


@dataclass
class Archive:
    archive_id: int
    feed_name: str
    status: dict[str, str] = field(default_factory=dict)
    records: dict[str, list[tuple]] = field(default_factory=dict)

    @property
    def stop_records(self) -> list[tuple]:
        return [
            (*row[:2], *map(coordinate, row[2:])) for row in self.records["stops.txt"]
        ]

    @property
    def stops(self) -> dict[str, tuple]:
        return _drop_conflicting_keys(
            (stop_key(stop_id, name), (parse_numeric_id(stop_id), name, *coords))
            for stop_id, name, *coords in self.stop_records
        )

    @property
    def routes(self) -> dict[int, tuple]:
        return _drop_conflicting_keys(
            (parse_numeric_id(row[0]), row[1:]) for row in self.records["routes.txt"]
        )

    @property
    def served(self) -> set[tuple[str, str]]:
        """Return the full (route id, stop id) pairs of stop times with a known trip and stop."""
        routes_by_trip = grouped(self.records["trips.txt"])
        known_stop_ids = {row[0] for row in self.records["stops.txt"]}
        return {
            (route_id, stop_id)
            for trip_id, stop_id in self.records["stop_times.txt"]
            for route_id in routes_by_trip[trip_id]
            if stop_id in known_stop_ids and None not in (trip_id, stop_id, route_id)
        }

    @property
    def bridge(self) -> set[tuple[int, str]]:
        keys_by_stop_id = grouped(
            (row[0], stop_key(*row[:2])) for row in self.records["stops.txt"]
        )
        pairs = {
            (parse_numeric_id(route_id), key)
            for route_id, stop_id in self.served
            for key in keys_by_stop_id[stop_id]
        }
        routes, stops = self.routes, self.stops
        return {
            (route_key, key)
            for route_key, key in pairs
            if route_key in routes and key in stops
        }


def _read_member(content: bytes, member: str) -> tuple[str, list[tuple] | None]:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "bad_archive", None
    try:
        text = zipfile.ZipFile(io.BytesIO(content)).read(member).decode("utf-8-sig")
    except KeyError:
        return "missing_member", None
    except (UnicodeDecodeError, zlib.error, zipfile.BadZipFile):
        return "unreadable", None
    reader = csv.DictReader(io.StringIO(text, newline=""))
    if not set(REQUIRED_COLUMNS[member]) <= set(reader.fieldnames or []):
        return "missing_column", None
    return "ok", [
        tuple(row[column] or None for column in REQUIRED_COLUMNS[member])
        for row in reader
    ]


def read_all_archives(data_dir: str) -> list[Archive]:
    archives = []
    for *key, content in sorted(
        read_raw_rows(data_dir, "feed_archives", "archive_id", "feed_name", "content")
    ):
        archive = Archive(*key)
        for member in REQUIRED_COLUMNS:
            archive.status[member], archive.records[member] = _read_member(
                content, member
            )
        archives.append(archive)
    return archives


def read_usable_archives(data_dir: str) -> list[Archive]:
    return [
        archive
        for archive in read_all_archives(data_dir)
        if set(archive.status.values()) == {"ok"}
    ]


def releases_by_feed(data_dir: str) -> dict[str, list[Archive]]:
    return grouped(
        (archive.feed_name, archive) for archive in read_usable_archives(data_dir)
    )


def expected_combined_network(data_dir: str) -> tuple[dict[str, tuple], list[tuple]]:
    """Merge each feed's latest usable release and return the stops by key and route-stop rows."""
    latest_releases = [releases[-1] for releases in releases_by_feed(data_dir).values()]
    stops, rows_by_route = {}, {}
    for archive in sorted(latest_releases, key=lambda release: release.archive_id):
        stops |= {
            key: (*stop, archive.archive_id) for key, stop in archive.stops.items()
        }
        stops_by_route = grouped(archive.bridge)
        for route_key, route in archive.routes.items():
            route_attrs = (*route, archive.archive_id)
            rows_by_route[route_key] = [
                (route_key, key, *route_attrs) for key in stops_by_route[route_key]
            ]
    return stops, [row for rows in rows_by_route.values() for row in rows]
