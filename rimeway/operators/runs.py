"""Detection of consecutive runs in a series (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when


def group_runs(
    rows: DataFrame,
    series: Sequence[str],
    position: str,
    *,
    max_step: int = 1,
    constant: Sequence[str] = (),
) -> GroupedData:
    """Group each series into maximal consecutive runs, ready for `.agg(...)`.

    A run continues while `position` advances by at most `max_step` and the `constant` columns are
    unchanged (using null-safe equality). The result is grouped by `series` and a `run` number.

    Each series is sorted in a single task, so aggregate it to one row per position first. The size
    of an hourly series is then bounded by its time range, however skewed the raw rows were.
    """
    series_window = Window.partitionBy(*series).orderBy(position)
    continues_run = col(position) - lag(position).over(series_window) <= max_step
    for column in constant:
        continues_run &= col(column).eqNullSafe(lag(column).over(series_window))
    cumulative_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("run", when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("run").over(cumulative_window))
        .groupBy(*series, "run")
    )
