"""Tests for the shuffle volume of the temperature surface model."""

from rimeway.models.surface import TemperatureSurface
from tests.support.grids import make_grid, make_grid_readings, make_station_grid
from tests.support.work import NO_BROADCAST, count_shuffled_rows, watching_writes


def test_readings_are_shuffled_once_and_daily_estimates_are_not_shuffled(
    spark, configure
):
    configure(NO_BROADCAST)
    readings_df = make_grid_readings(spark, 9, days=20, hours=8)
    with watching_writes() as fit_metrics:
        surface = TemperatureSurface(make_station_grid(spark, 3), readings_df)
    assert sum(fit_metrics.shuffled) < 2 * readings_df.count()

    with watching_writes() as estimate_metrics:
        estimates_df = surface.estimate(make_grid(spark, 30, "bkey"), "bkey").filter(
            "timek = 0"
        )
    assert (
        sum(estimate_metrics.shuffled) + count_shuffled_rows(estimates_df)
        < estimates_df.count()
        == 900 * 20
    )
