"""Helpers for testing input with more splits than the session has shuffle partitions."""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support.work import get_executed_plan
from tests.support.worlds import build_small_dataset, write_raw_tables

NUM_SPLITS = 6


def write_split_town(output_dir: Path, num_splits: int = NUM_SPLITS) -> str:
    """Write the small dataset, distributing each table round-robin across `num_splits` files."""
    for split_idx in range(num_splits):
        split_tables = {
            name: rows[split_idx::num_splits]
            for name, rows in build_small_dataset().items()
        }
        write_raw_tables(output_dir, f"part-{split_idx}", **split_tables)
    return str(output_dir)


def create_two_partition_session(spark: SparkSession) -> SparkSession:
    """Create a session with two shuffle partitions that reads each file as a separate split."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    return session


def collect_shuffle_partition_counts(run_job: Callable[[], DataFrame]) -> set[int]:
    """Return the join, aggregation and window partition counts in the job's writes and result."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", spy_parquet):
        plans.append(get_executed_plan(run_job()))
    return {
        int(count)
        for count in re.findall(r", (\d+)\), ENSURE_REQUIREMENTS", "".join(plans))
    }
