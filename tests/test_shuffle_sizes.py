"""Test that shuffle partition counts scale with the input, keeping per-task data bounded."""

import pytest

from rimeway.plans.inputs import Inputs
from tests.support.compare import assert_tables_equal
from tests.support.results import QUERIES
from tests.support.splits import (
    NUM_SPLITS,
    create_two_partition_session,
    collect_shuffle_partition_counts,
    write_split_town,
)

READING_QUERIES = [
    "rolling_anomalies",
    "route_temperature_spread",
    "route_freeze_thaw",
    "calendar_hours",
    "mode_period_cube",
    "temperature_forecast",
    "approx_freezing_stops",
    "calendar_rollup",
]


@pytest.mark.parametrize("name", READING_QUERIES)
def test_query_shuffle_partitions_match_input_splits(
    spark, results, town_dir, tmp_path, name
):
    session = create_two_partition_session(spark)
    data_dir = write_split_town(tmp_path)
    result_dfs = []

    def run_query():
        result_dfs.append(QUERIES[name](session, data_dir))
        return result_dfs[0]

    assert collect_shuffle_partition_counts(run_query) == {NUM_SPLITS}
    assert_tables_equal(result_dfs[0].toArrow(), results.table(name, town_dir))


def test_later_small_input_does_not_reduce_shuffle_partitions(
    spark, town_dir, tmp_path
):
    session = create_two_partition_session(spark)
    assert collect_shuffle_partition_counts(
        lambda: Inputs(session, town_dir).readings
    ) == {2}
    large_df, small_df = (
        Inputs(session, data_dir).readings
        for data_dir in (write_split_town(tmp_path), town_dir)
    )
    assert collect_shuffle_partition_counts(lambda: large_df.union(small_df)) == {
        NUM_SPLITS
    }


@pytest.mark.parametrize(
    "setting, count",
    [("shuffle.partitions", 9), ("adaptive.coalescePartitions.initialPartitionNum", 3)],
)
def test_higher_shuffle_partitions_or_explicit_initial_count_take_precedence(
    spark, tmp_path, setting, count
):
    session = create_two_partition_session(spark)
    data_dir = write_split_town(tmp_path)
    assert collect_shuffle_partition_counts(
        lambda: Inputs(session, data_dir).readings
    ) == {NUM_SPLITS}
    session.conf.set(f"spark.sql.{setting}", count)
    assert collect_shuffle_partition_counts(
        lambda: Inputs(session, data_dir).readings
    ) == {count}


def test_stop_times_join_partitions_match_input_splits(spark, tmp_path):
    inputs = Inputs(create_two_partition_session(spark), write_split_town(tmp_path))
    assert collect_shuffle_partition_counts(lambda: inputs.bridge) == {NUM_SPLITS}
