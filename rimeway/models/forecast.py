"""Forecast each station's temperature three hours ahead."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    first,
    get,
    lit,
    unix_date,
)

from rimeway.functions.timekeys import key_to_date
from rimeway.models.linear import (
    clip,
    daily_fourier_terms,
    feature_vector,
    linear_score,
)
from rimeway.session import get_initial_shuffle_partitions
from rimeway.transforms.readings import explode_station_days, pack_station_days

LEAD_HOURS = 3

# A larger change in degrees within the lead time indicates a faulty reading.
_MAX_PLAUSIBLE_CHANGE = 5.0
_HISTORY_DAYS = 14
_TREND_HOURS = (1, 3, 24)
_LAG_DAYS = math.ceil((LEAD_HOURS + max(_TREND_HOURS)) / 24)


def _build_recent_history(series: DataFrame) -> DataFrame:
    """Return station-day rows with `recent`: hourly values for the lag days and the current day."""
    station_window = Window.partitionBy("sourceid").orderBy("day")
    null_day = array_repeat(lit(None).cast("double"), 24)
    lagged_days = [
        coalesce(
            first("temps").over(station_window.rangeBetween(offset, offset)), null_day
        )
        for offset in range(-_LAG_DAYS, 0)
    ]
    return (
        pack_station_days(series)
        # Exploding days into hours expands the data, so prevent size-based partition coalescing.
        .repartition(get_initial_shuffle_partitions(series.sparkSession), "sourceid")
        .withColumn("day", unix_date(key_to_date("datek")))
        .withColumn("recent", concat(*lagged_days, "temps"))
    )


def forecast_examples(series: DataFrame) -> DataFrame:
    """Build one example per reading that has a `baseline` value `LEAD_HOURS` earlier.

    The `label` is the change from the baseline. Features are the hour of day, the station's mean
    change at that hour, and its recent trends. To avoid leakage, no feature uses a reading newer
    than the baseline.
    """
    same_hour_window = Window.partitionBy("sourceid", "timek").orderBy("datek")

    def lag_value(hours: int) -> Column:
        return get("recent", col("timek") + (24 * _LAG_DAYS - hours))

    baseline = col("baseline")
    trends = {
        f"trend_{h}": lag_value(LEAD_HOURS) - lag_value(LEAD_HOURS + h)
        for h in _TREND_HOURS
    }
    mean_change = avg("label").over(same_hour_window.rowsBetween(-_HISTORY_DAYS, -1))
    clipped_trends = [clip(col(trend), _MAX_PLAUSIBLE_CHANGE) for trend in trends]
    features = [mean_change, *daily_fourier_terms(), *clipped_trends]
    return (
        explode_station_days(_build_recent_history(series))
        .withColumns({"baseline": lag_value(LEAD_HOURS), **trends})
        .filter(baseline.isNotNull())
        .withColumn("label", clip(col("value") - baseline, _MAX_PLAUSIBLE_CHANGE))
        .withColumn("features", feature_vector(features))
        .select("sourceid", "datek", "timek", "value", "baseline", "label", "features")
    )


def forecast(model: LinearRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Return the `actual`, `baseline` and `predicted` temperature for each example."""
    return examples.select(
        "sourceid",
        "datek",
        "timek",
        col("value").alias("actual"),
        "baseline",
        (col("baseline") + linear_score(model)).alias("predicted"),
    )
