"""Helpers for measuring a query plan's input files and shuffle volume."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the plan and return the total number of rows written by its shuffle exchanges."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node_type == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@dataclass
class WriteMetrics:
    """Shuffled row counts per Parquet write, and the input files across all captured writes."""

    shuffled: list[int] = field(default_factory=list)
    files: set[str] = field(default_factory=set)

    def files_of(self, table: str) -> list[str]:
        return [path for path in self.files if f"/{table}/" in path]


@contextmanager
def watching_writes() -> Iterator[WriteMetrics]:
    metrics = WriteMetrics()
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        metrics.files.update(writer._df.inputFiles())
        metrics.shuffled.append(count_shuffled_rows(writer._df))
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", spy_parquet):
        yield metrics
