"""Quantiles, distinct counts and frequent items computed from mergeable histograms and sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    trunc,
    when,
)

from rimeway.analytics.star import Star
from rimeway.functions.timekeys import date_to_key, key_to_date
from rimeway.operators.skew import lookup_join
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# One histogram bin per degree. Out-of-range values are clamped into the first and last bins.
_BIN_EXPR = "int(floor(greatest(least(value, 100), -100)))"

# 2**15 HyperLogLog registers: 16 KB per day, with a standard error of 0.6 percent.
_DISTINCT_SKETCH_BITS = 15

_MERGE_TASKS = 512


def route_percentiles(star: Star) -> DataFrame:
    """Compute each route's exact 5th, 50th and 95th temperature percentiles over all values.

    Station histograms are merged per route, so the work per route doesn't grow with the history.
    The merged histogram identifies the bin containing each percentile, and only the distinct values
    in those three bins are then ranked.
    """
    raw_counts = star.temperatures.groupBy(
        "sourceid", expr(_BIN_EXPR).alias("bin"), "value"
    ).count()
    value_counts, route_stations = run_concurrently(
        raw_counts.sparkSession,
        lambda: materialize(raw_counts),
        lambda: materialize(star.route_stations.drop("least_bkey")),
    )
    weight = expr("sum(stops * `count`) as weight")
    histograms = value_counts.groupBy("sourceid", "bin").agg(
        F.sum("count").alias("count")
    )
    route_window = Window.partitionBy("routekey")
    percentile_bins = (
        lookup_join(route_stations, histograms, "sourceid")
        .groupBy("routekey", "bin")
        .agg(weight)
        .withColumn("facts", F.sum("weight").over(route_window))
        .withColumn(
            "below", F.sum("weight").over(route_window.orderBy("bin")) - col("weight")
        )
        .withColumn("share", explode(lit(list(PERCENTILES.values()))))
        .withColumn("place", expr("ceil(share * facts) - below"))
        .filter("place between 1 and weight")
        .select("routekey", "facts", "share", "bin", "place")
    )
    bin_window = Window.partitionBy("routekey", "share").orderBy("value")
    candidate_values = (
        lookup_join(route_stations, percentile_bins, "routekey")
        .join(value_counts, ["sourceid", "bin"])
        .groupBy("routekey", "facts", "share", "place", "value")
        .agg(weight)
        .withColumn("so_far", F.sum("weight").over(bin_window))
        .filter("so_far >= place")
    )
    percentile_aggs = [
        F.min(when(col("share") == quantile, col("value"))).alias(name)
        for name, quantile in PERCENTILES.items()
    ]
    return candidate_values.groupBy("routekey", "facts").agg(*percentile_aggs)


def build_daily_freezing_sketches(star: Star) -> DataFrame:
    """Return the exact `freezing_facts` count and an HLL sketch of their distinct `stops` per `kdate`.

    Each station's stops are sketched once, so the station is a single row in the join with its
    daily counts, regardless of how many stops it has.
    """
    freezing_counts = (
        star.temperatures.filter("value < 0").groupBy("sourceid", "datek").count()
    )
    station_sketches = star.assignments.groupBy("sourceid").agg(
        count("*").alias("size"),
        hll_sketch_agg("bkey", _DISTINCT_SKETCH_BITS).alias("stops"),
    )
    return (
        station_sketches.join(freezing_counts, "sourceid")
        .groupBy(col("datek").alias("kdate"))
        .agg(
            expr("sum(size * `count`)").alias("freezing_facts"),
            hll_union_agg("stops").alias("stops"),
        )
    )


def combine_daily_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up freezing fact counts and estimated distinct stops by day, week and grand total."""
    week_start_key = date_to_key(trunc(key_to_date("kdate"), "week"))
    periods_sql = (
        "stack(3, 'day', kdate, 'week', monday, 'all', null) as (level, start_datek)"
    )
    return (
        daily_sketches.withColumn("monday", week_start_key)
        .selectExpr("*", periods_sql)
        .groupBy("level", "start_datek")
        .agg(
            F.sum("freezing_facts").alias("freezing_facts"),
            hll_sketch_estimate(hll_union_agg("stops")).alias("stops"),
        )
    )


def find_busiest_stops(
    stop_times: DataFrame, min_support: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find the heavy hitters: stops that account for at least `min_support` of all stop times.

    Counts are accurate to within `max_error` of the total, so stops with support as low as
    `min_support - 2 * max_error` may also be reported. Each task builds one frequent-items sketch,
    whose size depends only on `max_error`. The sketches are merged in two stages so that no single
    task has to read all of them.
    """
    threshold = min_support - max_error
    top_k = math.ceil(1 / (threshold - max_error))
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        stop_times.filter("stop_id is not null")
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate(stop_id, {max_items_tracked}) as sketch"),
            count("*").alias("calls"),
        )
        # Combining fails on an empty partition; with a constant key, it produces no group instead.
        .groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("busiest"), F.sum("calls").alias("total_calls"))
        .select(inline("busiest").alias("stop_id", "calls"), "total_calls")
        .filter(col("calls") >= threshold * col("total_calls"))
    )
