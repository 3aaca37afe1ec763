"""Command-line interface with one subcommand per job, for a scheduler or `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from rimeway.analytics import cubes, network, routes, sketches
from rimeway.analytics.star import StoredStarSchema
from rimeway.functions.timekeys import FIRST_DAY, python_date_to_key
from rimeway.plans.catalog import discover_queries
from rimeway.plans.ingest.downloads import write_landing_files
from rimeway.plans.inputs import Inputs
from rimeway.session import create_session
from rimeway.sources.landing import Landing
from rimeway.sources.relational import Database
from rimeway.streaming.jobs import STREAM_APPEND_TABLES, STREAM_JOBS, StreamSetting
from rimeway.streaming.sink import run_available_now
from rimeway.transforms.readings import filter_entries_between
from rimeway.transforms.stations import extract_catalog_stations
from rimeway.warehouse import dimensions, facts, ingest, tables
from rimeway.warehouse.checks import IntegrityError, enforce_constraints
from rimeway.warehouse.corrections import FACT_CORRECTIONS
from rimeway.warehouse.export import export_day, export_tables
from rimeway.warehouse.incremental import STOP_DAILY_SUMMARY, readings_table_for
from rimeway.warehouse.report import build_warmest_stops_report
from rimeway.warehouse.store import Warehouse

STAR_REPORTS = {
    "warmest_stop_same_day": routes.warmest_by_day,
    "coldest_stops_per_route": routes.coldest_stops,
    "route_period_pivot": routes.period_means,
    "route_temperature_spread": routes.widest_spreads,
    "route_freeze_thaw": routes.freeze_thaw_counts,
    "route_freezing_spells": routes.freezing_spells,
    "calendar_rollup": cubes.calendar_rollup,
    "calendar_hours": cubes.calendar_hours,
    "mode_period_cube": cubes.mode_period_cube,
    "approx_route_percentiles": sketches.route_percentiles,
    "network_components": network.components,
    "boardings_from_hub": network.boardings_from_hub,
    "route_overlap": network.overlapping_routes,
    "stop_clusters": network.stop_areas,
}

_APPEND_TABLES = (
    tables.FACT_TEMPERATURE,
    tables.LOADED_HOURS,
    tables.FAILED_OBSERVATION_FILES,
    tables.FAILED_STATION_FILES,
    tables.REJECTED_ARCHIVES,
    FACT_CORRECTIONS,
    readings_table_for(STOP_DAILY_SUMMARY),
)

_STAR_TABLES = {table.name: table for table in tables.STAR_TABLES}
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings by parameter name. An option is required unless the command has a default.
_OPTIONS = {
    "inputs": {"help": "folder of the raw Parquet tables"},
    "landing": {"help": "folder of the downloaded JSON and zip files"},
    "warehouse": {"help": "root folder of the warehouse"},
    "output": {
        "help": "new folder for the whole result as Parquet; without it, show the start"
    },
    "run_date": {
        **_DATE_ARG_OPTIONS,
        "help": "the day of the run; the day before it is loaded or reported",
    },
    "start": {**_DATE_ARG_OPTIONS, "help": "first day"},
    "end": {**_DATE_ARG_OPTIONS, "help": "the day after the last"},
    "days_per_commit": {
        "type": int,
        "help": "the most days that a stopped run has to redo",
    },
    "on_conflict": {
        "choices": get_args(facts.OnConflict),
        "help": "if a fact is already stored",
    },
    "county": {"help": "use only the stations of this county"},
    "reset": {"action": "store_true", "help": "also drop the stored facts"},
    "same_day": {
        "action": "store_true",
        "help": "name a stop that was warmest on that very day",
    },
    "once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "url": {"help": "JDBC address of the database"},
    "properties": {
        "type": Path,
        "help": "JSON file of JDBC options, such as user and password",
    },
    "table": {
        "action": "append",
        "choices": _STAR_TABLES,
        "help": "default: the network's three",
    },
    "text_key_type": {"help": "SQL type that compares text keys exactly, such as TEXT"},
    "analysis": {"choices": STAR_REPORTS},
    "job": {"choices": STREAM_JOBS},
    "name": {"help": "a name that the command `queries` lists"},
}

_COMMANDS: dict[str, Callable[..., object]] = {}


def _command(function: Callable[..., object]) -> Callable[..., object]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _open_existing_warehouse(spark: SparkSession, location: str) -> Warehouse:
    warehouse = Warehouse(spark, location)
    if not warehouse.latest_version():
        raise IntegrityError(f"There is no warehouse at {warehouse.root}")
    return warehouse


def _build_database(
    url: str, properties: Path | None, text_key_type: str | None
) -> Database:
    jdbc_options = json.loads(properties.read_text()) if properties else {}
    return Database(url, jdbc_options, text_key_type=text_key_type)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(50, truncate=False)


@_command
def build(spark, inputs, warehouse, county=None, reset=False):
    """Create or rebuild the star schema from the raw tables."""
    source = Inputs(spark, inputs)
    with Warehouse(spark, warehouse).begin() as txn:
        stations = extract_catalog_stations(source.raw("station_catalog"), county)
        dimensions.build(txn, stations, source.network, reset)
    dimensions.count_star_rows(txn).orderBy("table_name").show()


@_command
def load(spark, inputs, warehouse, run_date, on_conflict="refuse"):
    """Run the nightly load, appending the previous day's facts atomically."""
    source = Inputs(spark, inputs)
    target = _open_existing_warehouse(spark, warehouse)
    print(
        facts.load_day(target, source.entries, source.allowlist, run_date, on_conflict)
    )


@_command
def backfill(
    spark, inputs, warehouse, start=FIRST_DAY, end=date.max, days_per_commit=31
):
    """Backfill missing facts over a date range, including late-arriving hours."""
    source = Inputs(spark, inputs)
    target = _open_existing_warehouse(spark, warehouse)
    entries = filter_entries_between(source.entries, start, end)
    print(
        f"{facts.backfill(target, entries, source.allowlist, days_per_commit)} facts added"
    )


@_command
def resume(spark, warehouse, days_per_commit=31):
    """Resume an interrupted backfill."""
    print(
        f"{facts.load_pending(_open_existing_warehouse(spark, warehouse), days_per_commit)} facts added"
    )


@_command
def report(spark, warehouse, run_date, same_day=False, output=None):
    """Report each route's maximum temperature on the previous day and a stop that has reached it."""
    _write_or_show(
        build_warmest_stops_report(
            _open_existing_warehouse(spark, warehouse), run_date, same_day
        ),
        output,
    )


@_command
def analyse(spark, analysis, warehouse, start=FIRST_DAY, end=date.max, output=None):
    """Run a route, calendar or network report on the stored warehouse."""
    snapshot = _open_existing_warehouse(spark, warehouse).snapshot()
    days = [
        day
        for day in snapshot.days(tables.FACT_TEMPERATURE)
        if python_date_to_key(start) <= day < python_date_to_key(end)
    ]
    _write_or_show(STAR_REPORTS[analysis](StoredStarSchema(snapshot, days)), output)


@_command
def land(spark, inputs, landing):
    """Write the downloads archived in the raw tables to the landing zone as files."""
    write_landing_files(Inputs(spark, inputs), Landing(spark, landing))


@_command
def run_files(
    spark, landing, warehouse, run_date, on_conflict="refuse", county=None, output=None
):
    """Build the warehouse, load the previous day and report, using only landing zone files."""
    source = Landing(spark, landing)
    target = Warehouse(spark, warehouse)
    _write_or_show(
        ingest.run_from_files(source, target, run_date, on_conflict, county), output
    )


@_command
def load_files(spark, landing, warehouse, run_date, on_conflict="refuse"):
    """Run the nightly load from the response files in the landing zone."""
    source = Landing(spark, landing)
    target = _open_existing_warehouse(spark, warehouse)
    print(ingest.load_landed_day(source, target, run_date, on_conflict))


@_command
def correct(spark, landing, warehouse):
    """Upsert revised and new readings from the landing zone into the fact table."""
    corrections = ingest.correct_from_files(
        Landing(spark, landing), _open_existing_warehouse(spark, warehouse)
    )
    corrections.groupBy("action").count().show()


@_command
def refresh(spark, landing, warehouse):
    """Merge landed station lists and feeds into the warehouse without deleting stations or stops."""
    target = _open_existing_warehouse(spark, warehouse)
    ingest.refresh_from_files(Landing(spark, landing), target)
    dimensions.count_star_rows(target.snapshot()).orderBy("table_name").show()


@_command
def cycle(spark, landing, warehouse, run_date):
    """Atomically refresh stations and stops and load the previous day with the new assignments."""
    print(
        ingest.refresh_and_load(
            Landing(spark, landing),
            _open_existing_warehouse(spark, warehouse),
            run_date,
        )
    )


@_command
def follow(spark, job, inputs, warehouse, once=False):
    """Run a streaming job on files arriving in the raw table folders."""
    writer = STREAM_JOBS[job](StreamSetting(inputs, Warehouse(spark, warehouse)))
    if once:
        run_available_now(writer)
    else:
        writer.start().awaitTermination()


@_command
def export(spark, warehouse, url, properties=None, text_key_type=None, table=None):
    """Export full tables and the tables they reference to a relational database, with their keys."""
    selected_tables = (
        [_STAR_TABLES[name] for name in table] if table else tables.NETWORK_TABLES
    )
    export_tables(
        _open_existing_warehouse(spark, warehouse),
        _build_database(url, properties, text_key_type),
        selected_tables,
    )


@_command
def export_night(spark, warehouse, url, run_date, properties=None, text_key_type=None):
    """Export the dimensions and bridge to a relational database and append the previous day's facts."""
    export_day(
        _open_existing_warehouse(spark, warehouse),
        _build_database(url, properties, text_key_type),
        run_date,
    )


@_command
def check(spark, warehouse):
    """Validate all key, not-null and foreign key constraints of the stored star schema."""
    enforce_constraints(
        _open_existing_warehouse(spark, warehouse).snapshot(), *tables.STAR_TABLES
    )
    print("All constraints hold")


@_command
def tidy(spark, warehouse):
    """Compact the append tables and list the folders that are no longer referenced."""
    target = _open_existing_warehouse(spark, warehouse)
    with target.begin() as txn:
        for table in (*_APPEND_TABLES, *STREAM_APPEND_TABLES):
            txn.compact(table)
    print(*target.unused_folders(), sep="\n")


@_command
def query(spark, name, inputs, output=None):
    """Run a predefined query on the raw tables."""
    available_queries = discover_queries()
    if name not in available_queries:
        sys.exit(f"There is no query named {name!r}; the command `queries` lists them")
    _write_or_show(available_queries[name](spark, inputs), output)


@_command
def queries():
    """List the predefined queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name:31} {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rimeway", description="The stop-temperature warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name in _OPTIONS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 on an `IntegrityError`."""
    options = vars(_build_parser().parse_args(argv))
    function = _COMMANDS[options.pop("command")]
    if "spark" in inspect.signature(function).parameters:
        options["spark"] = create_session()
    try:
        function(**options)
    except IntegrityError as error:
        print(f"Refused: {error}", file=sys.stderr)
        return 1
    return 0
