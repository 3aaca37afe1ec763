"""Test query plan properties that only matter at cluster scale, using small inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rimeway.operators.skew import lookup_join
from rimeway.plans.inputs import Inputs
from rimeway.streaming.replay import Replay, run_replays
from rimeway.streaming.sink import create_warehouse_writer
from rimeway.transforms.readings import filter_entries_between, hourly_readings
from rimeway.warehouse.dimensions import build
from rimeway.warehouse.store import Warehouse
from rimeway.warehouse.tables import Table
from tests.support.work import NO_BROADCAST, get_executed_plan


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the executed plan of every Parquet write in a test, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, location, **options):
        plans[location] = get_executed_plan(writer._df)
        original_parquet(writer, location, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_daily_readings_push_down_date_filter_and_deduplicate_before_shuffle(
    spark, town_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    entries_df = filter_entries_between(
        Inputs(spark, town_dir).entries, date(2021, 1, 1), date(2021, 1, 2)
    )
    _, pre_shuffle_plan = get_executed_plan(hourly_readings(entries_df)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "GreaterThanOrEqual(reference_time,2021-01-01)" in pre_shuffle_plan
    assert "fetched_at" not in pre_shuffle_plan


def test_lookup_join_splits_skewed_partition(spark, configure):
    aqe_thresholds = {
        "advisoryPartitionSizeInBytes": "1k",
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    configure(
        NO_BROADCAST
        | {f"spark.sql.adaptive.{key}": size for key, size in aqe_thresholds.items()}
    )
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "*", "if(id % 50 = 0, id, 1) as key"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum("id"))
    )
    assert len(joined_df.collect()) == 2001
    assert "skew=true" in get_executed_plan(joined_df)


def test_stream_writes_multiple_files_for_large_day_and_one_for_small_day(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    table = Table("log", "id bigint, day int", day="day")
    warehouse = Warehouse(spark, tmp_path)
    # These keys hash to different shuffle partitions; if they shared one, the small day would be split too.
    df = spark.range(0, 200_000, 1, 8).selectExpr("id", "if(id % 999 = 0, 2, 1) as day")
    replay = Replay(df, by="id", deliveries=1)
    writer = create_warehouse_writer(
        replay.stream(),
        warehouse,
        "log",
        lambda txn, batch_df: txn.append(table, batch_df),
    )
    run_replays(writer, replay)
    small_day_files, large_day_files = (
        len(warehouse.read(table, [day]).inputFiles()) for day in (2, 1)
    )
    assert small_day_files == 1 and large_day_files > 3
