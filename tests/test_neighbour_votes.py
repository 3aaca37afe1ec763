"""Test the shuffle volume of comparing stations with their neighbours."""

from pyspark.sql.functions import expr

from rimeway.analytics.neighbours import find_spatial_outliers
from tests.support.compare import collect_sorted_rows
from tests.support.grids import make_grid_readings, make_station_grid
from tests.support.work import NO_BROADCAST, count_shuffled_rows, watching_writes


def test_non_outlier_readings_are_shuffled_only_for_daily_aggregation(spark, configure):
    configure(NO_BROADCAST)
    spike = expr("if(sourceid = '5' and datek = 20250103 and timek = 7, 9d, 0)")
    readings_df = make_grid_readings(spark, 16, days=10, hours=24).withColumn(
        "value", spike
    )
    with watching_writes() as metrics:
        outliers_df = find_spatial_outliers(readings_df, make_station_grid(spark, 4))
    assert (
        sum(metrics.shuffled) + count_shuffled_rows(outliers_df)
        < 2 * readings_df.count()
    )
    assert collect_sorted_rows(outliers_df, "sourceid", "datek", "timek") == [
        ("5", 20250103, 7)
    ]
