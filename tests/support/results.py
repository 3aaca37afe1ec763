"""Run each catalog query once and share the cached result across tests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rimeway.plans.catalog import discover_queries
from tests.support.compare import to_tuples, sort_rows
from tests.support.work import get_executed_plan

QUERIES = discover_queries()


class QueryResultCache:
    """Cache results by query and directory. Small queries leave cores idle, so run several at once."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._runs: dict[tuple[str, str], Future] = {}
        self._plans: dict[tuple[str, str], list[str]] = defaultdict(list)
        self._audited: str | None = None
        self._running: ContextVar[tuple] = ContextVar("run", default=(None, None))

    @contextmanager
    def auditing(self, data_dir: str) -> Iterator[None]:
        """Record the physical plan of every step of the queries run on `data_dir` in this context."""
        self._audited, original_parquet = data_dir, DataFrameWriter.parquet

        def spy_parquet(writer, path, **options):
            self._record(writer._df)
            original_parquet(writer, path, **options)

        with patch.object(DataFrameWriter, "parquet", spy_parquet):
            yield

    def plans(self, name: str, data_dir: str) -> str:
        self.table(name, data_dir)
        return "\n".join(self._plans[name, data_dir])

    def prepare(self, names: Iterable[str], data_dir: str) -> None:
        """Run the queries eagerly. A failure is raised only when a test requests that result."""
        with ThreadPoolExecutor(max_workers=4) as pool:
            for name in names:
                if (name, data_dir) not in self._runs:
                    self._runs[name, data_dir] = pool.submit(self._run, name, data_dir)

    def table(self, name: str, data_dir: str) -> pa.Table:
        self.prepare([name], data_dir)
        return self._runs[name, data_dir].result()

    def rows(self, name: str, data_dir: str) -> list[tuple]:
        return sort_rows(to_tuples(self.table(name, data_dir)))

    def _run(self, name: str, data_dir: str) -> pa.Table:
        self._running.set((name, data_dir))
        result_df = QUERIES[name](self._spark, data_dir)
        self._record(result_df)
        return result_df.toArrow()

    def _record(self, df: DataFrame) -> None:
        name, data_dir = self._running.get()
        if name and data_dir == self._audited:
            self._plans[name, data_dir].append(get_executed_plan(df))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
