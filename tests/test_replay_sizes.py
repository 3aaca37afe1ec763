"""Test how replayed micro-batches are partitioned across tasks."""

from pyspark.sql.functions import spark_partition_id

from rimeway.streaming.replay import Replay, run_replays


def test_single_partition_batch_is_read_by_multiple_tasks(spark, tmp_path):
    replay = Replay(spark.range(0, 800_000, 1, 1), by="id", deliveries=1)
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        counts = batch_df.groupBy(spark_partition_id()).count().collect()
        partition_sizes.extend(row["count"] for row in counts)

    writer = replay.stream().writeStream.foreachBatch(record_partition_sizes)
    run_replays(writer.option("checkpointLocation", str(tmp_path)), replay)
    assert sum(partition_sizes) == 800_000 and max(partition_sizes) <= 200_000
