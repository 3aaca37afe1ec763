"""Test that a streaming backlog increases the number of shuffle partitions, not their size."""

from rimeway.sources.raw import read_raw, watch_raw
from rimeway.streaming import alerts, monitors
from rimeway.streaming.sink import run_available_now
from rimeway.warehouse.store import Warehouse
from tests.support.compare import assert_tables_equal, specified_table
from tests.support.splits import (
    NUM_SPLITS,
    create_two_partition_session,
    collect_shuffle_partition_counts,
    write_split_town,
)


def process_backlog(session, data_dir, job, table):
    """Process all entries in one batch, assert one shuffle partition per split and return the table."""
    warehouse = Warehouse.temporary(session)

    def run_job():
        run_available_now(
            job(watch_raw(session, data_dir, "observation_entries"), warehouse)
        )
        return warehouse.read(table)

    assert collect_shuffle_partition_counts(run_job) == {NUM_SPLITS}
    return warehouse.read(table).toArrow()


def test_extremes_backlog_uses_one_shuffle_partition_per_input_split(
    spark, town_dir, tmp_path
):
    session = create_two_partition_session(spark)
    data_dir = write_split_town(tmp_path)
    actual = process_backlog(
        session, data_dir, monitors.track_extremes, monitors.SLIDING_EXTREMES
    )
    assert_tables_equal(actual, specified_table("stream_sliding_extremes", town_dir))


def test_alerts_backlog_uses_one_shuffle_partition_per_input_split(
    spark, town_dir, tmp_path
):
    session = create_two_partition_session(spark)
    data_dir = write_split_town(tmp_path)
    allowlist_df = read_raw(session, data_dir, "station_allowlist")

    def build_alerts_stream(entries_df, warehouse):
        return alerts.maintain_freeze_alerts(entries_df, warehouse, allowlist_df)

    actual = process_backlog(
        session, data_dir, build_alerts_stream, alerts.FREEZE_ALERT
    )
    assert_tables_equal(actual, specified_table("stream_freeze_alerts", town_dir))
