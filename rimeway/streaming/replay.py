"""Replay a stored table into a streaming job as a sequence of file deliveries.

Use this to backfill a new job from historical data before pointing it at the live directory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from rimeway.folders import Folder
from rimeway.parallel import run_concurrently
from rimeway.scratch import new_scratch_path
from rimeway.streaming.sink import run_available_now

NUM_DELIVERIES = 3

# A row group can't be split across tasks, and a default-sized one holds 40 million entries.
ROWS_PER_ROW_GROUP = 100_000


def _write_parquet(rows: DataFrame, location: str) -> None:
    rows.write.option("parquet.block.row.count.limit", ROWS_PER_ROW_GROUP).parquet(
        location
    )


def _split_by_range(rows: DataFrame, by: Column, num_splits: int) -> list[DataFrame]:
    """Split `rows` into `num_splits` ranges of similar size, keeping equal `by` values together."""
    probabilities = [(i + 1) / num_splits for i in range(num_splits)]
    ((quantiles,),) = rows.agg(percentile_approx(by, probabilities, 100)).collect()
    splits = []
    for upper_bound in (quantiles or [])[:-1]:
        splits.append(rows.filter(by <= upper_bound))
        rows = rows.filter(by > upper_bound)
    return [*splits, rows]


class Replay:
    """Splits `rows` into deliveries by ascending ranges of the non-null integer column `by`.

    Deliveries are staged outside the `inbox` subdirectory of `root` and published to it atomically,
    one at a time.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Column | str,
        deliveries: int = NUM_DELIVERIES,
        write: Callable[[DataFrame, str], None] = _write_parquet,
        inbox: str = "inbox",
    ):
        spark = rows.sparkSession
        self._rows, self._inbox = rows, inbox
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self.root = self._folder.location
        Folder(spark, f"{self.root}/{inbox}").create()

        splits = _split_by_range(
            rows, col(by) if isinstance(by, str) else by, deliveries
        )
        self.waiting = [f"delivery-{i}" for i in range(len(splits))]
        staging_paths = [f"{self.root}/{name}" for name in self.waiting]
        run_concurrently(
            spark,
            *[partial(write, *delivery) for delivery in zip(splits, staging_paths)],
        )

    def stream(self) -> DataFrame:
        """Read the inbox as a Parquet stream with the source table's schema."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(f"{self.root}/{self._inbox}", recursiveFileLookup=True)

    def deliver_next(self) -> None:
        """Publish the next pending delivery, if any, to the inbox."""
        if self.waiting:
            name = self.waiting.pop(0)
            self._folder.publish(name, f"{self._inbox}/{name}")


def run_replays(writer: DataStreamWriter, *replays: Replay) -> None:
    """Run a job over all deliveries, stopping after each and resuming from the checkpoint."""
    while any(replay.waiting for replay in replays):
        for replay in replays:
            replay.deliver_next()
        run_available_now(writer)
