"""Tests for input and shuffle partition sizing when reading raw tables."""

import pytest

from rimeway.sources.raw import read_raw, watch_raw
from tests.support.splits import collect_shuffle_partition_counts

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_partition_count_scales_with_observation_input_size(spark, tmp_path):
    # A dummy file is enough because only its size is read.
    with open(tmp_path / "observation_entries.parquet", "wb") as file:
        file.truncate(256 << 20)
    entries_df = read_raw(spark.newSession(), str(tmp_path), "observation_entries")
    assert entries_df.rdd.getNumPartitions() == 32


@pytest.mark.parametrize("read", [read_raw, watch_raw])
def test_partition_size_defaults_respect_user_config_and_apply_only_to_observations(
    spark, empty_dir, read
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "64m")
    read(session, empty_dir, "feed_stops")
    assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY, None) is None
    read(session, empty_dir, "observation_entries")
    assert (
        session.conf.get(MAX_PARTITION_BYTES_KEY),
        session.conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == ("64m", "16m")


@pytest.mark.parametrize("folder", ["raw", "r*"])
def test_large_user_split_size_does_not_reduce_shuffle_partitions(
    spark, tmp_path, folder
):
    (tmp_path / "raw").mkdir()
    # A dummy file is enough because only its size is read.
    with open(tmp_path / "raw" / "feed_stop_times.parquet", "wb") as file:
        file.truncate(256 << 20)
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "128m")
    stop_times_df = read_raw(session, str(tmp_path / folder), "feed_stop_times")
    assert collect_shuffle_partition_counts(stop_times_df.distinct) == {32}
