"""Cluster pickup locations by their hourly demand profile."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.schema import ORIGIN, PICKUP
from tripmill.sources.scratch import materialize

_HOURS = range(24)


def cluster_zones_by_demand(
    trips: DataFrame, n_clusters: int = 4, min_trips: int = 20, n_restarts: int = 2
) -> DataFrame:
    """Run k-means on each location's share of trips per hour of day.

    `cluster_id` is the cluster's smallest location ID, and `distance` is the Euclidean distance
    to its centroid.
    """
    hourly_shares = (
        F.count_if(F.col("hour") == hour) / F.count("*") for hour in _HOURS
    )
    profiles = (
        trips.filter(F.col(ORIGIN).isNotNull())
        .select(ORIGIN, F.hour(PICKUP).alias("hour"))
        .groupBy(ORIGIN)
        .agg(F.count("*").alias("trip_count"), F.array(*hourly_shares).alias("profile"))
        .filter(F.col("trip_count") >= min_trips)
    )
    # K-means samples its initial centroids by row position, so sort for reproducible results.
    profiles = materialize(profiles.orderBy(ORIGIN), "profiles")
    if profiles.select("profile").distinct().count() <= n_clusters:
        assigned = profiles.withColumn("prediction", F.col("profile"))
    else:
        assigned = refine_clusters(
            profiles, _fit_best_centroids(profiles, n_clusters, n_restarts)
        )
    centroids = assigned.groupBy("prediction").agg(
        F.min(ORIGIN).alias("cluster_id"), _mean_profile().alias("centre")
    )
    return assigned.join(centroids, "prediction").select(
        ORIGIN,
        "trip_count",
        "cluster_id",
        _distance_to(F.col("centre")).alias("distance"),
    )


def refine_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Run Lloyd's algorithm to convergence and add each profile's cluster as `prediction`.

    The centroid of an empty cluster is reinitialized to the profile farthest from all centroids.
    There must be at least as many distinct profiles as centroids.
    """
    while True:
        distances = F.transform(F.lit(centroids), _distance_to)
        nearest = F.array_position(distances, F.array_min(distances))
        assigned = profiles.withColumn("prediction", nearest)
        by_cluster = assigned.groupBy("prediction").agg(_mean_profile())
        means = [mean for _, mean in sorted(by_cluster.collect())]
        if n_empty := len(centroids) - len(means):
            farthest = profiles.orderBy(F.array_min(distances).desc(), ORIGIN).first()
            means += [farthest.profile] * n_empty
        elif np.allclose(means, centroids, rtol=0, atol=1e-12):
            return assigned
        centroids = means


def _fit_best_centroids(
    profiles: DataFrame, n_clusters: int, n_restarts: int
) -> list[list[float]]:
    features = profiles.withColumn("features", array_to_vector("profile"))
    estimator = KMeans(k=n_clusters, maxIter=1000, tol=1e-9)
    models = (estimator.setSeed(seed).fit(features) for seed in range(n_restarts))
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    # Spark may return fewer than k centroids. Pad with duplicates, which are reinitialized later.
    return [centroids[index % len(centroids)].tolist() for index in range(n_clusters)]


def _mean_profile() -> Column:
    return F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))


def _distance_to(centre: Column) -> Column:
    squared_diffs = F.zip_with(
        "profile", centre, lambda share, mean: (share - mean) ** 2
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
