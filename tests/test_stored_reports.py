"""Tests that warehouse reports reflect the stored facts, regardless of later station changes."""

from functools import partial

import pytest

from rimeway.analytics import network
from rimeway.analytics.star import Star, StoredStarSchema
from rimeway.cli import STAR_REPORTS
from rimeway.parallel import run_concurrently
from rimeway.plans.inputs import Inputs
from rimeway.sources.landing import STATIONS
from rimeway.transforms.readings import to_hourly_series
from rimeway.warehouse import dimensions, facts, ingest
from rimeway.warehouse.tables import FACT_TEMPERATURE, STOP_STATION
from tests.support.compare import assert_tables_equal, collect_sorted_rows

TEMPERATURE_REPORTS = {
    name: report
    for name, report in STAR_REPORTS.items()
    if report.__module__ != network.__name__
}


def refresh_stations(inputs: Inputs, warehouse) -> None:
    old_assignments = collect_sorted_rows(warehouse.read(STOP_STATION))
    with warehouse.begin() as txn:
        downloaded_stations = ingest.read_stations(txn, inputs.downloads(STATIONS))
        dimensions.refresh_stations(txn, downloaded_stations)
    assert collect_sorted_rows(warehouse.read(STOP_STATION)) != old_assignments


def run_reports(star: Star, reports: dict) -> dict:
    tasks = [
        partial(lambda report_fn: report_fn(star).toArrow(), report)
        for report in reports.values()
    ]
    return dict(zip(reports, run_concurrently(star.temperatures.sparkSession, *tasks)))


@pytest.fixture(scope="module")
def after_refresh(spark, awkward_dir) -> dict:
    inputs = Inputs(spark, awkward_dir)
    warehouse = inputs.loaded_warehouse()
    refresh_stations(inputs, warehouse)
    return run_reports(StoredStarSchema(warehouse.snapshot()), STAR_REPORTS)


@pytest.mark.parametrize("name", STAR_REPORTS)
def test_stored_report_matches_raw_input_report_after_station_refresh(
    results, awkward_dir, after_refresh, name
):
    results.prepare(STAR_REPORTS, awkward_dir)
    assert_tables_equal(after_refresh[name], results.table(name, awkward_dir))


def test_reports_match_stored_facts_when_stop_changes_station_within_a_day(
    spark, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    all_entries_df = inputs.entries
    inputs.entries = all_entries_df.filter("substring(reference_time, 12, 2) < '12'")
    warehouse = inputs.loaded_warehouse()
    refresh_stations(inputs, warehouse)
    facts.backfill(warehouse, all_entries_df, inputs.allowlist)
    facts_df = warehouse.read(FACT_TEMPERATURE)
    daily_assignments_df = facts_df.select("bkey", "kdate", "weatherskey").distinct()
    assert (
        daily_assignments_df.count()
        > daily_assignments_df.drop("weatherskey").distinct().count()
    )

    reference_star = StoredStarSchema(warehouse.snapshot())
    reference_star.assignments = reference_star.stops.selectExpr(
        "bkey", "bkey as sourceid"
    )
    stop_readings_df = facts_df.select("bkey", "kdate", "ktime", "temperatur")
    reference_star.temperatures = to_hourly_series(
        stop_readings_df.toDF("sourceid", "datek", "timek", "value")
    )
    expected = run_reports(reference_star, TEMPERATURE_REPORTS)
    for name, actual in run_reports(
        StoredStarSchema(warehouse.snapshot()), TEMPERATURE_REPORTS
    ).items():
        assert_tables_equal(actual, expected[name])
