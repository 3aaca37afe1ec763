"""End-to-end tests of the CLI commands, invoked as a scheduler would run them."""

import json

import pytest

from rimeway.cli import main
from rimeway.streaming.loads import OBSERVATION
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import (
    DIM_TIME,
    FACT_TEMPERATURE,
    FAILED_OBSERVATION_FILES,
    ROUTE_STOP,
    STAR_TABLES,
    STOP_STATION,
)
from tests.support.compare import collect_sorted_rows
from tests.support.worlds import (
    entry,
    build_feed_zip,
    make_response_body,
    build_station_list_json,
    make_temperature_observation,
)

REPORT = [("East", "Åsen", 2.5), ("West", "Øvre, nord", -3.0)]


def run(command: str, *flags: str, **options) -> int:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([command, *flags, *option_args])


def test_build_load_and_report_from_tables(spark, town_dir, tmp_path, capsys):
    root = tmp_path / "warehouse"
    load_options = {"inputs": town_dir, "run_date": "2021-01-02"}
    assert run("load", warehouse=root, **load_options) == 1
    assert run("build", inputs=town_dir, warehouse=root) == 0
    assert run("load", warehouse=root, **load_options) == 0
    assert run("load", warehouse=root, **load_options) == 1
    assert "8 of 8 facts are already stored" in capsys.readouterr().err

    assert run("backfill", inputs=town_dir, warehouse=root, end="2021-01-01") == 0
    assert run("resume", warehouse=root) == 0
    assert capsys.readouterr().out == "2 facts added\n0 facts added\n"
    assert run("tidy", warehouse=root) == run("check", warehouse=root) == 0

    assert (
        run("report", warehouse=root, run_date="2021-01-02", output=tmp_path / "report")
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == REPORT
    capsys.readouterr()
    assert (
        run(
            "analyse",
            analysis="warmest_stop_same_day",
            warehouse=root,
            start="2021-01-01",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "20210101" in stdout and "20201231" not in stdout

    assert run("build", "--reset", inputs=town_dir, warehouse=root, county="South") == 0
    assert set(
        collect_sorted_rows(Warehouse(spark, root).read(STOP_STATION), "sourceid")
    ) == {("WX9",)}


def test_run_correct_and_refresh_from_landed_files(spark, town_dir, tmp_path):
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    path_options = {"landing": landing, "warehouse": warehouse.root}
    assert run("land", inputs=town_dir, landing=landing) == 0
    assert run("run-files", run_date="2021-01-01", county="North", **path_options) == 0
    assert run("load-files", run_date="2021-01-02", **path_options) == 0

    corrected_body = make_response_body(
        entry(0, 0, "WX2", "2021-01-01T00:00", make_temperature_observation(-8.0))
    )
    (landing / "observations" / "9_200_WX2.json").write_text(corrected_body)
    (landing / "stations" / "9_200_North.json").write_text(
        build_station_list_json(("WX1", "New", 60, 10.5))
    )
    stops = [("Y:8", "Ny", 60, 11)]
    routes = [("Y:2", "2", "West", "700")]
    feed_zip = build_feed_zip(stops, routes, trips=[("t", "Y:2")], calls=[("t", "Y:8")])
    (landing / "feeds" / "9_200_town.zip").write_bytes(feed_zip)
    assert run("correct", **path_options) == run("refresh", **path_options) == 0

    temperatures = collect_sorted_rows(warehouse.read(FACT_TEMPERATURE), "temperatur")
    assert len(temperatures) == 10 and temperatures[:3] == [(-8.0,), (-8.0,), (1.5,)]
    assert {("Bjørk2", "WX1"), ("Ny8", "WX7")} < set(
        collect_sorted_rows(warehouse.read(STOP_STATION))
    )
    assert collect_sorted_rows(warehouse.read(ROUTE_STOP))[3:] == [
        (2, "Ny8"),
        (3, "Åsen5"),
        (4, "Ås4"),
    ]

    assert run("cycle", run_date="2021-01-02", **path_options) == 0
    assert (
        collect_sorted_rows(
            warehouse.read(FACT_TEMPERATURE).filter("skey > 10"), "bkey"
        )
        == [("Ny8",)] * 2
    )
    before = [collect_sorted_rows(warehouse.read(table)) for table in STAR_TABLES]
    assert run("cycle", run_date="2021-01-02", **path_options) == 0
    assert [
        collect_sorted_rows(warehouse.read(table)) for table in STAR_TABLES
    ] == before

    assert (
        run(
            "follow",
            "--once",
            job="responses",
            inputs=landing,
            warehouse=warehouse.root,
        )
        == 0
    )
    assert run("tidy", warehouse=warehouse.root) == 0
    assert warehouse.read(OBSERVATION).count() == 10
    assert collect_sorted_rows(warehouse.read(FAILED_OBSERVATION_FILES), "message") == [
        ("Not found",)
    ]
