"""Test the loads and the report on a town dataset small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest
from rimeway.plans.inputs import Inputs
from rimeway.transforms.readings import hourly_readings
from rimeway.warehouse import dimensions, facts, tables
from rimeway.warehouse.checks import IntegrityError
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import FACT_TEMPERATURE, STOP_STATION
from tests.support.compare import (
    collect_sorted_rows,
)

FIRST_RUN = date(2021, 1, 1)
SECOND_RUN = date(2021, 1, 2)
FIRST_DAY, SECOND_DAY = 20201231, 20210101


@pytest.fixture
def town(spark, town_dir) -> Inputs:
    return Inputs(spark, town_dir)


def read_stored_facts(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(warehouse.read(FACT_TEMPERATURE))


def test_hourly_readings_keep_first_valid_observation_per_hour(town):
    assert collect_sorted_rows(town.readings.drop("unit")) == [
        ("WX2", FIRST_DAY, 12, 2.5),
        ("WX2", SECOND_DAY, 0, -3.0),
        ("WX7", SECOND_DAY, 0, 1.5),
        ("WX7", SECOND_DAY, 1, 2.5),
        ("WX9", SECOND_DAY, 0, 20.0),
    ]
    assert hourly_readings(town.entries, element="wind_speed").isEmpty()


def test_fact_load_requires_built_warehouse(spark, town, tmp_path):
    with pytest.raises(IntegrityError, match="must be built"):
        facts.load_day(
            Warehouse(spark, tmp_path), town.entries, town.allowlist, SECOND_RUN
        )
