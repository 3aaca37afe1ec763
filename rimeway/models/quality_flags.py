"""Detect suspect temperatures with a classifier trained on the weather service's quality codes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lead,
    least,
    sort_array,
    struct,
    unix_date,
    when,
)

from rimeway.functions.numbers import is_finite
from rimeway.functions.timekeys import HOURS, key_to_date
from rimeway.models.linear import (
    clip,
    feature_vector,
    linear_score,
    logistic,
    vectorize_features,
)
from rimeway.operators.skew import lookup_join
from rimeway.scratch import materialize
from rimeway.transforms.readings import (
    AIR_TEMPERATURE,
    GOOD_QUALITY,
    PAYLOAD_ORDER,
    flatten,
    filter_usable_entries,
)

# Values outside this range exceed any recorded air temperature, so the hourly means exclude them.
_VALID_RANGE_CONDITION = "abs(value) < 90"

_BUNDLE_COLUMNS = ("entry_pos", "obs_pos", "timek", "value", "suspect")
_ENTRIES_PER_BUNDLE = 256


def build_flag_examples(entries: DataFrame) -> DataFrame:
    """Build one example per temperature observation; `suspect` is null without a quality code.

    The features measure how far the value deviates from the station's neighbouring hours. They are
    derived from values and times only, never from quality codes.
    """
    bundles = materialize(_bundle_observations(entries))

    def hourly_mean(hour_offset: int) -> Column:
        return col("levels")[col("timek") + (2 + hour_offset)]

    reference_values = {
        "before": coalesce(hourly_mean(-1), hourly_mean(-2)),
        "after": coalesce(hourly_mean(1), hourly_mean(2)),
        "between": (hourly_mean(-1) + hourly_mean(1)) / 2,
        "wider": (hourly_mean(-2) + hourly_mean(2)) / 2,
    }

    def min_deviation(*reference_cols: str) -> Column:
        """Return the smallest deviation, so one faulty neighbour cannot cause a false positive."""
        return least(*[F.abs(col("value") - col(name)) for name in reference_cols])

    deviations = [min_deviation("between", "wider"), min_deviation("before", "after")]
    features = [
        clip(deviation, bound) for deviation in deviations for bound in (1.0, 3.0)
    ]
    observations = _explode_bundles(
        lookup_join(bundles, _compute_hourly_means(bundles), ["sourceid", "datek"])
    )
    return observations.withColumns(reference_values).select(
        *PAYLOAD_ORDER,
        "datek",
        "suspect",
        feature_vector([*features, (~expr(_VALID_RANGE_CONDITION)).cast("int")]).alias(
            "features"
        ),
    )


def _bundle_observations(entries: DataFrame) -> DataFrame:
    """Deduplicate observations and pack them into parallel arrays per station, day and payload.

    Long payloads are split across rows, so row size stays bounded regardless of how much or how
    often a station reports.
    """
    group_cols = ["sourceid", "datek", "payload_id"]
    return (
        flatten(filter_usable_entries(entries))
        .filter((col("element_id") == AIR_TEMPERATURE) & is_finite("value"))
        .withColumn("suspect", col("quality_code") != GOOD_QUALITY)
        .groupBy(*group_cols, expr(f"entry_pos div {_ENTRIES_PER_BUNDLE}"))
        .agg(sort_array(collect_set(struct(*_BUNDLE_COLUMNS))).alias("bundle"))
        .select(*group_cols, *[f"bundle.{name}" for name in _BUNDLE_COLUMNS])
    )


def _explode_bundles(bundles: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in bundles.columns if name not in _BUNDLE_COLUMNS]
    return bundles.select(*passthrough_cols, inline(arrays_zip(*_BUNDLE_COLUMNS)))


def _compute_hourly_means(bundles: DataFrame) -> DataFrame:
    """Return hourly means per station and day as `levels`, plus two hours of each adjacent day."""
    mean_exprs = (f"avg(if(timek = {hour}, value, null))" for hour in HOURS)
    day = unix_date(key_to_date("datek"))
    station_window = Window.partitionBy("sourceid").orderBy("datek")

    def adjacent_day_means(day_offset: int) -> Column:
        is_adjacent = lead(day, day_offset).over(station_window) == day + day_offset
        return when(is_adjacent, lead("levels", day_offset).over(station_window))

    padded_expr = (
        "concat(array(eve[22], eve[23]), levels, array(morrow[0], morrow[1])) as levels"
    )
    return (
        _explode_bundles(bundles)
        .withColumn("value", expr(f"if({_VALID_RANGE_CONDITION}, value, null)"))
        .groupBy("sourceid", "datek")
        .agg(expr(f"array({', '.join(mean_exprs)}) as levels"))
        .withColumns({"eve": adjacent_day_means(-1), "morrow": adjacent_day_means(1)})
        .selectExpr("sourceid", "datek", padded_expr)
    )


def predict_suspect_probabilities(
    train_df: DataFrame, examples: DataFrame
) -> DataFrame:
    """Fit on the labelled rows of `train_df` and add each example's suspect `probability`."""
    labelled_df = train_df.select(
        "features", col("suspect").cast("double").alias("label")
    ).dropna()
    estimator = LogisticRegression(maxIter=15, regParam=0.001)
    model = (
        None
        if labelled_df.isEmpty()
        else estimator.fit(vectorize_features(labelled_df))
    )
    return examples.withColumn("probability", logistic(linear_score(model)))
