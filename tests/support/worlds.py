"""Hand-built raw test datasets. Names, ids and the deliberately corrupt files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIMESTAMP = pa.timestamp("us")
_OBSERVATION_FIELDS = {
    "element_id": _TEXT,
    "value": _DOUBLE,
    "unit": _TEXT,
    "quality_code": _DOUBLE,
}

RAW_COLUMN_TYPES = {
    "station_catalog": dict(
        entry_no=_LONG, county=_TEXT, id=_TEXT, name=_TEXT, geometry=_TEXT
    ),
    "station_allowlist": dict(station_id=_TEXT),
    "observation_requests": dict(
        payload_id=_LONG,
        station_id=_TEXT,
        start_date=pa.date32(),
        end_date=pa.date32(),
        fetched_at=_TIMESTAMP,
        status_code=_INT,
        error=pa.struct({"message": _TEXT, "reason": _TEXT}),
    ),
    "observation_entries": dict(
        payload_id=_LONG,
        entry_pos=_INT,
        fetched_at=_TIMESTAMP,
        source_id=_TEXT,
        reference_time=_TEXT,
        observations=pa.list_(pa.struct(_OBSERVATION_FIELDS)),
    ),
    "observation_files": dict(
        file_id=_LONG,
        station_id=_TEXT,
        fetched_at=_TIMESTAMP,
        status_code=_INT,
        body=_TEXT,
    ),
    "catalog_files": dict(
        file_id=_LONG, county=_TEXT, fetched_at=_TIMESTAMP, status_code=_INT, body=_TEXT
    ),
    "feed_stops": dict(
        stop_id=_TEXT, stop_name=_TEXT, stop_lat=_DOUBLE, stop_lon=_DOUBLE
    ),
    "feed_routes": dict(
        route_id=_TEXT, route_short_name=_TEXT, route_long_name=_TEXT, route_type=_TEXT
    ),
    "feed_trips": dict(trip_id=_TEXT, route_id=_TEXT),
    "feed_stop_times": dict(
        trip_id=_TEXT, stop_id=_TEXT, stop_sequence=_INT, departure_time=_TEXT
    ),
    "feed_archives": dict(
        archive_id=_LONG, feed_name=_TEXT, fetched_at=_TIMESTAMP, content=pa.binary()
    ),
}

NIGHTLY_FETCH_TIME = datetime(2025, 1, 14, 2)


def write_raw_tables(
    output_dir: Path, part_name: str | None = None, **tables: list[tuple]
) -> str:
    """Write all raw tables, empty by default. With `part_name`, add a part file to each table."""
    for name, columns in RAW_COLUMN_TYPES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        path = (
            output_dir
            / f"{name}.parquet"
            / (f"{part_name}.parquet" if part_name else "")
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), path, row_group_size=2000
        )
    return str(output_dir)


def point(latitude: float, longitude: float) -> str:
    return json.dumps({"type": "Point", "coordinates": [longitude, latitude]})


def make_temperature_observation(
    value: float | None, quality_code: float | None = 0.0
) -> tuple:
    return ("air_temperature", value, "degC", quality_code)


def entry(
    payload_id: int,
    entry_pos: int,
    station_id: str,
    reference_time: str,
    *observations: tuple,
) -> tuple:
    """An entry for `moment`, which is written like `2025-01-12T07:10`."""
    return (
        payload_id,
        entry_pos,
        NIGHTLY_FETCH_TIME,
        f"{station_id}:0",
        f"{reference_time}:00.000Z",
        list(observations),
    )


def make_response_body(*entries: tuple) -> str:
    """Serialize the given entries as a JSON response body."""
    keys = ("elementId", "value", "unit", "qualityCode")
    data = [
        {
            "sourceId": source_id,
            "referenceTime": reference_time,
            "observations": [
                dict(zip(keys, observation)) for observation in observations
            ],
        }
        for *_, source_id, reference_time, observations in entries
    ]
    return json.dumps({"data": data})


def build_station_list_json(*stations: tuple) -> str:
    """Serialize (id, name, latitude, longitude) station tuples as a JSON response body."""
    data = [
        {
            "id": station_id,
            "name": name,
            "geometry": {"coordinates": [longitude, latitude]},
        }
        for station_id, name, latitude, longitude in stations
    ]
    return json.dumps({"data": data})


def build_csv_bytes(
    table: str, rows, backwards: bool = False, mark: str = "", **dialect
) -> bytes:
    buffer = io.StringIO()
    records = [list(RAW_COLUMN_TYPES[table])[: len(rows[0]) if rows else None], *rows]
    csv.writer(buffer, **dialect).writerows(
        row[::-1] if backwards else row for row in records
    )
    return (mark + buffer.getvalue()).encode()


def build_feed_zip(
    stops=(), routes=(), trips=(), calls=(), replaced=None, **csv_options
) -> bytes:
    """Build a feed ZIP archive. `replaced` maps member names to raw bytes, or to None to omit them."""
    members = {
        "stops.txt": build_csv_bytes("feed_stops", stops, **csv_options),
        "routes.txt": build_csv_bytes("feed_routes", routes, **csv_options),
        "trips.txt": build_csv_bytes("feed_trips", trips, **csv_options),
        "stop_times.txt": build_csv_bytes("feed_stop_times", calls, **csv_options),
        **(replaced or {}),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            if data is not None:
                archive.writestr(name, data)
    return buffer.getvalue()


def build_station_fallback_dataset(stop_latitude: float) -> dict[str, list[tuple]]:
    """Build a stop whose station has no readings, and eight stations each reporting a different hour."""
    station_ids = [f"WX{hour}" for hour in range(9)]
    return {
        "station_catalog": [
            (n, None, station_id, None, point(61.5 - n / 8, 10.5))
            for n, station_id in enumerate(station_ids)
        ],
        "station_allowlist": list(zip(station_ids)),
        "observation_entries": [
            entry(
                n,
                0,
                station_ids[n],
                f"2025-01-12T0{n}:00",
                make_temperature_observation(float(n)),
            )
            for n in range(8)
        ],
        "feed_stops": [("X:Quay:1", "Alfa", stop_latitude, 10.5)],
    }


def build_small_dataset() -> dict[str, list[tuple]]:
    """Build a dataset of six stops and four stations, small enough to verify every result by hand.

    Coordinates are exact in floating point, so the second stop is equidistant from two stations.
    """
    stations = [
        ("WX7", "One", 60.0, 10.75),
        ("WX2", "Two", 60.0, 10.25),
        ("WX5", "Three", 60.25, 10.625),
        ("WX9", "Four", 59.5, 11.5),
    ]
    stops = [
        ("X:Quay:1", "Alfa", 60.0, 10.75),
        ("X:Quay:2", "Bjørk", 60.0, 10.5),
        ("X:Quay:3", "Øvre, nord", 60.25, 10.25),
        ("X:Quay:4", "Ås", 59.5, 11.5),
        ("X:Quay:5", "Åsen", 60.0, 10.25),
        ("X:Place:6", "Alfa", 60.0, 10.75),
    ]
    routes = [
        ("X:Line:1", "1", "East", "700"),
        ("X:Line:2", "2", "West", "700"),
        ("X:Line:3", "2N", "West", "700"),
        ("X:Line:4", "4", "South", "900"),
    ]
    trips = [
        (f"t{trip}", f"X:Line:{line}") for trip, line in enumerate([1, 1, 2, 3, 4], 1)
    ]
    quays_by_trip = {
        "t1": [1, 2, 99],
        "t2": [1, 5],
        "t3": [3],
        "t4": [5],
        "t5": [4],
        "t9": [1],
    }
    stop_times = [
        (trip, f"X:Quay:{quay}")
        for trip, quays in quays_by_trip.items()
        for quay in quays
    ]
    entries = [
        entry(
            1,
            0,
            "WX7",
            "2021-01-01T00:00",
            make_temperature_observation(1.5),
            make_temperature_observation(9.0),
        ),
        entry(1, 1, "WX7", "2021-01-01T00:10", make_temperature_observation(8.0)),
        entry(1, 2, "WX7", "2021-01-01T01:00", make_temperature_observation(30.0, 2)),
        entry(1, 3, "WX7", "2021-01-01T01:10", make_temperature_observation(2.5)),
        entry(2, 0, "WX2", "2020-12-31T12:00", make_temperature_observation(2.5)),
        entry(2, 1, "WX2", "2021-01-01T00:00", make_temperature_observation(-3.0)),
        entry(2, 2, "WX2", "2021-01-01T01:00", make_temperature_observation(7.0, None)),
        entry(3, 0, "WX9", "2021-01-01T00:00", make_temperature_observation(20.0)),
    ]
    error_body = json.dumps({"error": {"message": "Not found", "reason": "No data"}})
    return {
        "station_catalog": [
            (
                entry_no,
                "South" if station_id == "WX9" else "North",
                station_id,
                name,
                point(*coords),
            )
            for entry_no, (station_id, name, *coords) in enumerate(stations)
        ],
        "station_allowlist": [("WX7",), ("WX2",), ("WX5",)],
        "observation_entries": entries,
        "observation_files": [
            (1, "WX7", NIGHTLY_FETCH_TIME, 200, make_response_body(*entries[:4])),
            (2, "WX2", NIGHTLY_FETCH_TIME, 200, make_response_body(*entries[4:])),
            (3, "WX5", NIGHTLY_FETCH_TIME, 404, error_body),
        ],
        "catalog_files": [
            (1, "North", NIGHTLY_FETCH_TIME, 200, build_station_list_json(*stations))
        ],
        "feed_stops": stops,
        "feed_routes": routes,
        "feed_trips": trips,
        "feed_stop_times": stop_times,
        "feed_archives": [
            (
                1,
                "town",
                NIGHTLY_FETCH_TIME,
                build_feed_zip(stops, routes, trips, stop_times),
            )
        ],
    }


def build_edge_case_dataset(seed: int = 1) -> dict[str, list[tuple]]:
    """Build small tables with the nulls, duplicates, ties and malformed values jobs must handle."""
    rng = random.Random(seed)
    tables = {**_generate_station_tables(rng), **_generate_feed_tables(rng)}
    tables |= _generate_observation_tables(rng)
    tables |= _generate_download_tables(rng)
    tables["feed_archives"] = _generate_feed_archives(rng, tables)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


_GRID_STATIONS = [f"WX{number}" for number in range(12)]
_REPORTING_STATIONS = [
    *_GRID_STATIONS,
    "WXtwin",
    "WXpole",
    "WXeast",
    "WXghost",
    "wx1",
    "",
]


def _random_grid_point(rng: random.Random, steps: int) -> tuple[float, float]:
    """Return a random point on a grid of binary fractions, where exact distance ties are common."""
    return (
        60 + rng.randrange(steps) / steps / 16,
        rng.randrange(-steps, steps) / steps / 16,
    )


def _generate_station_tables(rng: random.Random) -> dict[str, list[tuple]]:
    counties = ["Vurnemark", "Vurnemark", "vurnemark", None]
    stations = [
        (station_id, f"Name {station_id}", point(*_random_grid_point(rng, 4)))
        for station_id in reversed(_GRID_STATIONS)
    ]
    stations += [
        ("WXtwin", "Long " * 200, stations[0][2]),
        ("WXmute", None, point(60.03125, 0.0078125)),
        ("WX3", "Listed again", point(60.0, 0.0)),
        ("WXpole", "Pole", point(89.99, 10.0)),
        ("WXeast", "Date line", point(-10.0, 179.999)),
        ("WXoff", "Off the globe", point(95.0, 200.0)),
        ("WXwhole", "Whole numbers", '{"coordinates": [10, 60.5]}'),
        ("WXnone", "No geometry", None),
        (None, "No id", point(60.0, 0.0)),
    ]
    allowed_ids = [
        *_GRID_STATIONS[2:],
        "WX4",
        "wx1",
        " WX0",
        "WXtwin",
        "WXpole",
        "WXeast",
        "WXmute",
    ]
    return {
        "station_catalog": [
            (3 * n - 5, rng.choice(counties), *station)
            for n, station in enumerate(stations)
        ],
        "station_allowlist": [
            (station_id,) for station_id in [*allowed_ids, "WXghost", "WXnone", ""]
        ],
    }


def _generate_feed_tables(rng: random.Random) -> dict[str, list[tuple]]:
    names = [
        "Ås",
        "Ås",
        "ås",
        " Ås ",
        'Kai, "B"',
        "Line\nbreak",
        "\U0001f68c",
        "Ａ",
        "",
    ]
    stops = [
        (f"A:Quay:{n}", rng.choice(names), *_random_grid_point(rng, 32))
        for n in range(1, 61)
    ]
    stop_ids = [stop[0] for stop in stops]
    stops += rng.sample(stops, 6) + [stops[0]] * 3
    stops += [
        ("A:Quay:1", "Second name", 60.0, 0.0),
        ("B:Quay:2", *stops[1][1:]),
        ("A:Quay:123", "Run", 60.0, 0.0),
        ("B:Quay:23", "Run1", 60.0, 0.0),
        ("A:Quay:007", "Zeros", 60.0, 0.0),
        ("A:Quay:70 ", "Blank", 60.0, 0.0),
        ("A:Quay:71\n", "Line feed", 60.0, 0.0),
        ("A:Quay:ø72", "Letter", 60.0, 0.0),
        ("A:Quay:_73", "Underscore", 60.0, 0.0),
        ("A:Quay:٧٤", "Other digits", 60.0, 0.0),
        ("A:Quay:" + "9" * 18, "Longest", 0.0, 0.0),
        ("A:Quay:" + "9" * 19, "Too long", 0.0, 0.0),
        ("75", "Bare", 0.0, -0.0),
        ("A:Quay:76", None, 60.0, 0.0),
        (None, "No id", 60.0, 0.0),
        ("A:Quay:77", "Nowhere", None, 0.0),
        ("A:Quay:77", "Nowhere", NAN, 0.0),
        ("A:Quay:78", "Endless", 60.0, INF),
        ("A:Quay:79", "Pole", 90.0, -170.0),
        ("A:Quay:80", "Pole", 89.9995, 10.0),
        ("A:Quay:81", "West of the line", -10.0, -179.9995),
        ("A:Quay:82", "East of the line", -10.0, 179.9995),
        ("A:Quay:83", "Off the globe", 91.0, 190.0),
    ]
    long_names = [
        "Ring",
        "Ring",
        "ring",
        None,
        None,
        " Kai ",
        "Lang " * 9000,
        "Ø\U0001f68c",
    ]
    routes = [
        (
            f"A:Line:{n}",
            rng.choice(["01", None]),
            name,
            rng.choice(["700", "900", None]),
        )
        for n, name in enumerate(long_names + long_names[:4], 1)
    ]
    route_ids = [route[0] for route in routes]
    routes += [
        routes[0],
        ("B:Line:002", *routes[1][1:]),
        ("A:Line:20", "20", "Disputed", "700"),
        ("B:Line:20", "20", "Disputed too", "700"),
        ("A:Line:21a", "21", "Letter", "700"),
        ("A:Line:22", "22", "No trips", "700"),
        ("A:Line:23", "23", "Odd stops", "700"),
        (None, None, None, None),
    ]
    stops_by_route = {
        route_id: stop_ids[4 * n : 4 * n + 6]
        for n, route_id in enumerate(route_ids[:8])
    }
    stops_by_route |= {
        route_ids[8]: stop_ids[1:6],
        route_ids[9]: stop_ids[0:9],
        route_ids[10]: stop_ids[50:55],
    }
    stops_by_route |= {
        route_ids[11]: stop_ids[57:58],
        "A:Line:23": [stop[0] for stop in stops[-23:]],
    }
    stops_by_route |= dict.fromkeys(
        ["A:Line:20", "A:Line:21a", "A:Line:404", "C:Line:3", None], stop_ids[:2]
    )
    trips = [(None, route_ids[0]), ("idle", route_ids[0])]
    stop_times = []
    for trip_idx, (route_id, route_stops) in enumerate([*stops_by_route.items()] * 3):
        trips.append((f"t{trip_idx}", route_id))
        start_seconds = rng.randrange(0, 30 * 3600, 600)
        for stop_idx, stop_id in enumerate(route_stops[:: rng.choice([1, -1])]):
            hour, seconds = divmod(start_seconds + 1500 * stop_idx, 3600)
            stop_times.append(
                (
                    f"t{trip_idx}",
                    stop_id,
                    9000 * stop_idx - 1,
                    f"{hour}:{seconds // 60:02}:00",
                )
            )
    edge_case_times = [
        None,
        "",
        "7:60:00",
        "007:00:00",
        " 7:00:00",
        "07:00:00\n",
        "99:59:59",
        "00:00:00",
    ]
    stop_times += [
        ("t0", stop_ids[n], rng.choice([None, -1, 5]), departure_time)
        for n, departure_time in enumerate(edge_case_times)
    ]
    stop_times += [
        (None, stop_ids[0], 1, "8:00:00"),
        ("lost", stop_ids[0], 1, "08:00:00"),
    ]
    stop_times += [
        ("t1", "A:Quay:404", 2**31 - 1, "9:00:00"),
        *rng.sample(stop_times, 20),
    ]
    trips += [trips[3], ("t0", route_ids[1])]
    return dict(
        feed_stops=stops,
        feed_routes=routes,
        feed_trips=trips,
        feed_stop_times=stop_times,
    )


def _generate_observations(
    rng: random.Random, station_idx: int, hour: int
) -> list | None:
    value = round(
        3 * math.sin(hour / 24 * math.tau) + station_idx % 3 - 1 + rng.gauss(0, 0.4), 1
    )
    if station_idx == 5 and hour % 24 < 9:
        return [make_temperature_observation(rng.choice([0.0, -0.0]))]
    if rng.random() < 0.85:
        return [("wind_speed", 2.0, "m/s", 0.0), make_temperature_observation(value)]
    return rng.choice(
        [
            None,
            [],
            [None, (None, 1.0, None, 0.0)],
            [make_temperature_observation(value, None)],
            [make_temperature_observation(value, NAN)],
            [
                make_temperature_observation(-99.9, 6.0),
                make_temperature_observation(value),
                make_temperature_observation(value + 1),
            ],
            [("air_temperature", value + 32, "degF", -0.0)],
            [("Air_Temperature", value, "degC", 0.0)],
            [
                make_temperature_observation(rng.choice([None, NAN, -INF])),
                make_temperature_observation(value),
            ],
        ]
    )


def _generate_observation_tables(rng: random.Random) -> dict[str, list[tuple]]:
    days = [
        date(2024, 12, 29) + timedelta(days=n) for n in (0, 2, 3, 4, 7, 8, 12, 13, 14)
    ]
    payload_ids = iter(rng.sample(range(-50, 5000), 1000))
    entries, requests = [], []
    for day in days:
        deadline = datetime.combine(day, datetime.min.time()) + timedelta(hours=30)
        for station_idx, station_id in [
            *enumerate(_REPORTING_STATIONS),
            *[(4, "WX4")] * 4,
        ]:
            payload_id = next(payload_ids)
            failed = rng.random() < 0.1
            lateness_seconds = rng.choice([-23400, -9000, -9000, -1, 0, 200000])
            fetched_at = deadline + timedelta(seconds=lateness_seconds)
            error = (
                rng.choice([("Busy", None), (None, "Because " * 500), None])
                if failed
                else None
            )
            date_range = (
                day - timedelta(days=rng.choice([0, 0, 400])),
                day + timedelta(days=1),
            )
            requests.append(
                (
                    payload_id,
                    station_id,
                    *date_range,
                    fetched_at,
                    503 if failed else 200,
                    error,
                )
            )
            hours = (
                []
                if failed
                else rng.sample(range(24), rng.choice([24, 24, 24, 20, 9, 0]))
            )
            for position, hour in enumerate(hours + hours[:3]):
                time_suffix = rng.choice(
                    [":00:00.000Z", ":50:00.000Z", ":00:00+01:00", ""]
                )
                entry_fetched_at = fetched_at + timedelta(
                    seconds=rng.choice([0] * 20 + [-1, 3600, 3601])
                )
                source_id, reference_time = (
                    station_id + rng.choice([":0", ":12:x", ""]),
                    f"{day}T{hour:02}{time_suffix}",
                )
                observations = _generate_observations(rng, station_idx, hour)
                entries.append(
                    (
                        payload_id,
                        7 * position,
                        entry_fetched_at,
                        source_id,
                        reference_time,
                        observations,
                    )
                )
    invalid_times = [
        None,
        "",
        "2025-02-30T01",
        "2025-01-12T24",
        "2025-01-12 07",
        "2025-1-12T07:00",
    ]
    invalid_times += [
        "1999-12-31T23",
        "2080-01-01T00",
        " 2025-01-12T07",
        "２025-01-12T07",
    ]
    edge_cases = [("WX4:0", reference_time) for reference_time in invalid_times] + [
        (None, "2025-01-12T07")
    ]
    edge_cases += [("WXfirst", "2000-01-01T00"), ("WXlast", "2079-12-31T23:59")]
    entries += [
        (
            2**63 - 1,
            n,
            NIGHTLY_FETCH_TIME,
            *edge_case,
            [make_temperature_observation(1.0)],
        )
        for n, edge_case in enumerate(edge_cases)
    ]
    requests.append(
        (2**63 - 2, "WX4", days[1], days[0], datetime(1969, 12, 31, 23, 30), 200, None)
    )
    return {
        "observation_entries": entries + entries[::25],
        "observation_requests": requests,
    }


def _generate_download_tables(rng: random.Random) -> dict[str, list[tuple]]:
    observation_responses = []
    for station_idx, station_id in [*enumerate(_REPORTING_STATIONS)] * 2:
        reference_times = [
            f"2025-01-13T{hour:02}:00" for hour in rng.sample(range(24), 20)
        ]
        reference_times += [
            "2025-01-14T00:00",
            "2025-01-12T05:00",
            "2025-01-11T03:00",
            "2025-01-08T01:00",
        ]
        values, quality_codes = [None, 0.0, -2, 1.5, station_idx], [0, 0, 0, 2, None]
        entries = [
            entry(
                0,
                0,
                station_id,
                reference_time,
                make_temperature_observation(
                    rng.choice(values), rng.choice(quality_codes)
                ),
            )
            for reference_time in reference_times
        ]
        observation_responses.append(
            (rng.choice(_REPORTING_STATIONS), 200, make_response_body(*entries))
        )
    valid_body = observation_responses[4][2]
    sparse_body = '{"x": [1], "data": [{}, {"observations": []},\n{"observations": [{"x": {}}]}]}\r\n'
    error_body = r'{"error": {"reason": "A \"quoted\"\nø", "code": 404}}'
    invalid_bodies = [
        None,
        "",
        "\n",
        "null",
        "{}",
        f"[{valid_body}]",
        valid_body[:-2],
        valid_body + "}",
        valid_body + valid_body,
    ]
    invalid_bodies += [
        "<html>Bad gateway</html>",
        "{'data': []}",
        '{"data": null}',
        error_body,
    ]
    failures = [(200, body) for body in invalid_bodies]
    failures += [(500, valid_body), (404, error_body), (-1, '{"error":{}}')]
    request_keys = ["a/b", "..", "50% + ø", "*[x]{y}?", "_a:b=c", "@12", "lång" * 2000]
    observation_responses += [
        (rng.choice(request_keys), *failure) for failure in failures
    ]
    observation_responses += [
        (request_key, 200, rng.choice([sparse_body, '{"data": []}']))
        for request_key in request_keys
    ]

    catalog_responses = []
    for _ in range(3):
        station_ids = rng.choices([*_GRID_STATIONS, "WXnew", "WXNew", "WXa"], k=10)
        stations = [
            (station_id, rng.choice([station_id, None]), *_random_grid_point(rng, 2))
            for station_id in station_ids
        ]
        stations += [(None, "No id", 1, 2), ("WXwhole", "W", 60, -1)]
        catalog_responses.append((200, build_station_list_json(*stations)))
    incomplete_stations = [
        {"id": "WX2"},
        {"id": "WX3", "geometry": {"coordinates": [1.0]}},
        None,
    ]
    catalog_responses += [
        (200, json.dumps({"data": incomplete_stations})),
        (500, catalog_responses[0][1]),
        *failures[:5],
    ]
    return {
        "observation_files": [
            (n - 3, request_key, NIGHTLY_FETCH_TIME, *response)
            for n, (request_key, *response) in enumerate(observation_responses)
        ],
        "catalog_files": [
            (9 * n, request_keys[n % 7], NIGHTLY_FETCH_TIME, *response)
            for n, response in enumerate(catalog_responses)
        ],
    }


def _generate_feed_archives(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    feed_tables = [
        tables[f"feed_{name}"] for name in ("stops", "routes", "trips", "stop_times")
    ]

    def build_release(**csv_options) -> bytes:
        stops, *other_tables = (
            rng.sample(rows, len(rows) * 9 // 10) for rows in feed_tables
        )
        raw_latitudes = [
            "n/a",
            " 60.0",
            "6e1",
            "+60.",
            "0x1p3",
            "60d",
            "1e999",
            "60.00",
        ]
        stops[:8] = [
            (*stop[:2], latitude, stop[3])
            for stop, latitude in zip(stops, raw_latitudes)
        ]
        return build_feed_zip(stops, *other_tables, **csv_options)

    clean_tables = [
        build_small_dataset()[f"feed_{name}"]
        for name in ("stops", "routes", "trips", "stop_times")
    ]
    unchanged_zip = build_release()
    corrupt_zip = bytearray(build_release())
    corrupt_zip[60:70] = bytes(10)
    ragged_csv = b'x,stop_id,trip_id\n\n1,X:Quay:1,t1,more\r\n\r\n2,X:Quay:2\n3,"",t1\n'
    releases = [
        ("north", build_release(lineterminator="\n")),
        ("north", unchanged_zip),
        (
            "south",
            build_release(
                backwards=True, mark="\N{BYTE ORDER MARK}", quoting=csv.QUOTE_ALL
            ),
        ),
        ("north", unchanged_zip[:-40]),
        ("north", unchanged_zip),
        ("south", build_release(mark="\N{BYTE ORDER MARK}")),
        ("north", build_release(backwards=True)),
        ("south", bytes(corrupt_zip)),
        ("a b/ø", build_feed_zip(*clean_tables)),
        (
            "a b/ø",
            build_feed_zip(
                *clean_tables,
                replaced={"stop_times.txt": ragged_csv, "agency.txt": b"\xff"},
            ),
        ),
        (
            "a b/ø",
            build_feed_zip(clean_tables[0], clean_tables[1][1:], *clean_tables[2:]),
        ),
        (
            "a b/ø",
            build_feed_zip(
                *clean_tables,
                replaced={"trips.txt": None, "routes.txt": b"Route_id\n1\n"},
            ),
        ),
        ("void", build_feed_zip(*clean_tables)),
        ("void", build_feed_zip()),
        (
            "never",
            build_feed_zip(
                replaced={"stops.txt": b"stop_id\n\xff\xfe\n", "trips.txt": b""}
            ),
        ),
        ("never", b""),
    ]
    return [
        (10 * n - 10, feed_name, NIGHTLY_FETCH_TIME, content)
        for n, (feed_name, content) in enumerate(releases)
    ]
