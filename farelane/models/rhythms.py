"""Cluster zones by their hourly pickup profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    hour,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from farelane.functions.times import iso_weekday
from farelane.session import materialize, map_concurrently

# 24 weekday hours followed by 24 weekend hours.
NUM_TIME_SLOTS = 48
MIN_PICKUPS = 10
NUM_KMEANS_RUNS = 4


def build_pickup_profiles(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``trip_count`` and ``profile`` (pickup share per time slot) for ``zones`` with at least ``MIN_PICKUPS``."""
    slot = hour("pickup_datetime") + when(
        iso_weekday("pickup_datetime") > 5, 24
    ).otherwise(0)
    shares = transform(
        sequence(lit(0), lit(NUM_TIME_SLOTS - 1)),
        lambda index: coalesce(col("by_slot")[index], lit(0)) / col("trip_count"),
    )
    return (
        staged.groupBy(col("pu_location_id").alias("location_id"), slot.alias("slot"))
        .count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
        )
        .filter(col("trip_count") >= MIN_PICKUPS)
        .join(zones.select("location_id"), "location_id")
        .select("location_id", "trip_count", shares.alias("profile"))
    )


def cluster_zones(
    staged: DataFrame, zones: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster zones with k-means, using each cluster's lowest ``location_id`` as its ``cluster_id``.

    ``centre_distance`` is the Euclidean distance from a zone's profile to its cluster centroid.
    """
    profiles = materialize(build_pickup_profiles(staged, zones), "pickup-profiles")
    assignments = _assign_clusters(
        profiles, min(num_clusters, profiles.select("profile").distinct().count())
    )
    centroids = assignments.groupBy("prediction").agg(
        F.min("location_id").alias("cluster_id"),
        array(*(avg(col("profile")[index]) for index in range(NUM_TIME_SLOTS))).alias(
            "centre"
        ),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "prediction").select(
        "location_id", "trip_count", "cluster_id", distance.alias("centre_distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``prediction`` column from the best of several k-means restarts, each run to convergence."""
    if num_clusters < 2:
        return profiles.withColumn("prediction", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=num_clusters, seed=seed, tol=0.0, maxIter=1000)
        for seed in range(NUM_KMEANS_RUNS)
    ]
    models = map_concurrently(
        profiles.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    return max(models, key=score_model).transform(features_df)
