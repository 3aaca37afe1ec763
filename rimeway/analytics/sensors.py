"""Detection of sensor faults and gaps in hourly station series that quality codes don't flag.

`series` arguments are the output of `to_hourly_series`. Windows are partitioned by station with
one row per hour, so partition size is bounded by the date range regardless of the raw row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    stddev_samp,
    when,
    zeroifnull,
)

from rimeway.functions.timekeys import (
    epoch_hour_to_keys,
    keys_to_epoch_hour,
    mask_to_hours,
)
from rimeway.operators.runs import group_runs


def find_stuck_runs(series: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours in which a station reports the same value.

    Nearly every reading forms a run of length one. These are filtered out before grouping because
    each group consumes memory.
    """
    if min_hours > 1:
        station_window = Window.partitionBy("sourceid").orderBy("hour")
        value = col("value")
        equals_previous, equals_next = (
            value.eqNullSafe(offset_fn(value).over(station_window))
            for offset_fn in (lag, lead)
        )
        series = series.withColumn("repeated", equals_previous | equals_next).filter(
            "repeated"
        )
    return (
        group_runs(series, ["sourceid"], "hour", constant=["value"])
        .agg(
            F.min("hour").alias("start"),
            count("*").cast("int").alias("hours"),
            min_by("value", "hour").alias("value"),
        )
        .filter(col("hours") >= min_hours)
        .select(
            "sourceid",
            *epoch_hour_to_keys("start", "start_datek", "start_timek"),
            "hours",
            "value",
        )
    )


def fill_gaps(series: DataFrame, max_gap: int = 6) -> DataFrame:
    """Return a row for every hour in each station's range, interpolating gaps up to `max_gap` hours."""
    station_window = Window.partitionBy("sourceid").orderBy("hour")
    step, gap = col("step"), col("gap")
    dense_series = series.withColumns(
        {
            "gap": zeroifnull(lead("hour").over(station_window) - col("hour") - 1),
            "rise": lead("value").over(station_window) - col("value"),
        }
    ).withColumn("step", explode(sequence(lit(0), gap)))
    is_measured = step == 0
    can_interpolate = gap <= max_gap
    interpolated_value = F.round(col("value") + col("rise") * step / (gap + 1), 9)
    origin = (
        when(is_measured, "measured")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return dense_series.select(
        "sourceid",
        *epoch_hour_to_keys(col("hour") + step),
        when(is_measured, col("value"))
        .when(can_interpolate, interpolated_value)
        .alias("value"),
        origin.alias("origin"),
        when(is_measured, 0).otherwise(gap).alias("gap_hours"),
    )


def detect_spikes(
    series: DataFrame,
    min_history: int = 12,
    min_degrees: float = 5.0,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find readings far from the station's trailing 24-hour mean, in both degrees and z-score."""
    trailing_window = (
        Window.partitionBy("sourceid").orderBy("hour").rangeBetween(-24, -1)
    )
    rolling_stats = series.select(
        "sourceid",
        "datek",
        "timek",
        "value",
        count("*").over(trailing_window).cast("int").alias("history_hours"),
        avg("value").over(trailing_window).alias("history_mean"),
        stddev_samp("value").over(trailing_window).alias("history_stddev"),
    )
    abs_deviation = F.round(F.abs(col("value") - col("history_mean")), 6)
    return rolling_stats.filter(
        (col("history_hours") >= min_history)
        & (abs_deviation > min_degrees)
        & (abs_deviation > F.round(z_threshold * col("history_stddev"), 6))
    ).withColumns(
        {column: F.round(column, 9) for column in ("history_mean", "history_stddev")}
    )


def find_reporting_periods(
    activity: DataFrame, max_silence_hours: int = 3
) -> DataFrame:
    """Sessionize each station's daily `hours` bitmasks into periods of continuous reporting."""
    active_hours = activity.withColumn("timek", explode(mask_to_hours("hours")))
    periods = group_runs(
        active_hours.withColumn("hour", keys_to_epoch_hour()),
        ["sourceid"],
        "hour",
        max_step=max_silence_hours,
    )
    return periods.agg(
        *epoch_hour_to_keys(F.min("hour"), "start_datek", "start_timek"),
        *epoch_hour_to_keys(F.max("hour"), "end_datek", "end_timek"),
        count("*").cast("int").alias("active_hours"),
    ).drop("run")


def freeze_alerts(series: DataFrame, thaw_threshold: float = 1.0) -> DataFrame:
    """Return alerts raised at the first value below 0 and cleared at `thaw_threshold` or above.

    Each thawed reading ends a segment of the series, and each segment that contains a freezing
    reading produces one alert.
    """
    is_frozen = col("value") < 0
    is_thawed = col("value") >= thaw_threshold
    station_window = Window.partitionBy("sourceid").orderBy("hour")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        series.withColumn("stretch", count_if(is_thawed).over(preceding_window))
        .groupBy("sourceid", "stretch")
        .agg(
            *epoch_hour_to_keys(
                F.min(when(is_frozen, col("hour"))), "raised_datek", "raised_timek"
            ),
            *epoch_hour_to_keys(
                F.min(when(is_thawed, col("hour"))), "cleared_datek", "cleared_timek"
            ),
            F.min("value").alias("min_value"),
        )
        .filter("min_value < 0")
        .drop("stretch")
    )
