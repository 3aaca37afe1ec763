"""Cluster stations by the shape of their daily temperature cycle."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, avg, col, count, lit, transform

from rimeway.functions.timekeys import HOURS, collect_hourly_array
from rimeway.models.linear import vectorize_features

_MAX_KMEANS_ATTEMPTS = 5


def build_daily_profiles(series: DataFrame) -> DataFrame:
    """Return each station's 24 mean-centred hourly averages as `features`, and range as `swing`.

    Stations with no readings for some hour of the day are excluded.
    """
    return (
        series.groupBy("sourceid", "timek")
        .agg(avg("value").alias("value"))
        .groupBy("sourceid")
        .agg(
            collect_hourly_array().alias("means"),
            avg("value").alias("level"),
            count("*").alias("hours"),
        )
        .filter(col("hours") == len(HOURS))
        .select(
            "sourceid",
            F.round(array_max("means") - array_min("means"), 9).alias("swing"),
            transform("means", lambda mean: mean - col("level")).alias("features"),
        )
    )


def assign_zones(profiles: DataFrame, n_zones: int) -> DataFrame:
    """Add a `zone` column using k-means, retrying with a new seed if any cluster is empty."""
    n_zones = profiles.select("features").distinct().limit(n_zones).count()
    if n_zones < 2:
        return profiles.withColumn("zone", lit(0))
    features_df = vectorize_features(profiles)
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(k=n_zones, seed=seed, tol=0.01, predictionCol="zone").fit(
            features_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_zones:
            break
    return model.transform(features_df)
