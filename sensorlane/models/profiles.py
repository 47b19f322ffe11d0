"""Build daily temperature profiles and cluster sensors with similar profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.functions.time import DAY_MS
from sensorlane.operators.median import exact_median
from sensorlane.operators.series import usable
from sensorlane.sources.workspace import materialize

SLOTS_PER_DAY = 6


def daily_profiles(submissions: DataFrame) -> DataFrame:
    """Return the mean-centred median temperature per slot for each sensor with data in every slot of the UTC day."""
    slot = F.floor(F.pmod(F.unix_millis("sent_at"), DAY_MS) / (DAY_MS // SLOTS_PER_DAY))
    readings = usable(submissions, "temperature").withColumn("slot", slot)
    medians = F.array(
        *(
            F.expr(f"max(if(slot = {slot_index}, median, null))")
            for slot_index in range(SLOTS_PER_DAY)
        )
    )
    return (
        exact_median(
            readings.distinct(),
            ["sensor_id", "slot"],
            "temperature",
            measured_on=readings,
        )
        .groupBy("sensor_id")
        .agg(
            medians.alias("medians"),
            F.avg("median").alias("level"),
            F.count("*").alias("n_slots"),
        )
        .filter(F.col("n_slots") == SLOTS_PER_DAY)
        .selectExpr("sensor_id", "transform(medians, m -> m - level) as profile")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster profiles with k-means.

    Returns each sensor's ``swing`` (profile range), ``cluster_no`` and ``distance`` to its cluster centroid.
    """
    profiles = materialize(profiles, "daily-profiles")
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_no", F.lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        k_means = KMeans(
            predictionCol="cluster_no", k=n_clusters, maxIter=50, seed=seed
        )
        assignments = k_means.fit(points).transform(points)
    centroid = F.array(
        *(F.avg(F.col("profile")[slot]) for slot in range(SLOTS_PER_DAY))
    )
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    # The centroids are safe to broadcast because there is only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "sensor_id",
        "array_max(profile) - array_min(profile) as swing",
        "cluster_no",
        "sqrt(aggregate(zip_with(profile, centre, (p, c) -> pow(p - c, 2)), 0D, (total, d) -> total + d)) as distance",
    )
