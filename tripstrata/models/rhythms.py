"""Cluster zones by hourly demand profile: commuter, office, nightlife and airport zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.measures import trip_count
from tripstrata.plans.trips import read_trips
from tripstrata.sources.scratch import materialize

_HOURS = range(24)
_SEEDS = range(1, 33)


def rhythm_clusters(
    trips: DataFrame, clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zones with at least ``min_trips`` pickups by their hourly pickup distribution.

    A cluster's ID is its minimum zone ID. ``squared_distance`` is measured to its unweighted centroid.
    """
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, trip_count, 0)) / sum(trip_count)" for hour in _HOURS
    )
    profiles = (
        trips.filter("pickup_location_id IS NOT NULL")
        .groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour"))
        .agg(trip_count())
        .groupBy("pickup_location_id")
        .agg(
            F.expr("sum(trip_count) AS trip_count"),
            F.expr(f"array({shares_sql}) AS profile"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
    zones = _assign_clusters(materialize(profiles, "profiles"), clusters)
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = zones.groupBy("cluster").agg(
        F.expr("min(pickup_location_id) AS cluster_id"),
        F.expr(f"array({means_sql}) AS centre"),
    )
    distance_sql = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x)"
    # One row per cluster, so the broadcast size is bounded by ``clusters``.
    return zones.join(F.broadcast(centroids), "cluster").selectExpr(
        "pickup_location_id",
        "trip_count",
        "cluster_id",
        f"{distance_sql} AS squared_distance",
    )


def _assign_clusters(zones: DataFrame, clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    if zones.select("profile").distinct().count() <= clusters:
        return zones.withColumn("cluster", F.col("profile"))
    zones = zones.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        kmeans = KMeans(
            k=clusters, seed=seed, initSteps=seed + 1, tol=1e-12, maxIter=10_000
        )
        assigned = kmeans.setPredictionCol("cluster").fit(zones).transform(zones)
        if assigned.select("cluster").distinct().count() == clusters:
            return assigned
    raise RuntimeError(f"k-means left one of {clusters} clusters empty with every seed")


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    return rhythm_clusters(read_trips(spark, data_dir, []))
