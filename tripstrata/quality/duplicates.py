"""Audits of the trip key: duplicates it merges, key collisions and near-duplicates it misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.clock import MICROS_PER_SECOND, epoch_micros
from tripstrata.operators.dedup import find_duplicate_candidates
from tripstrata.operators.joins import join_null_safe
from tripstrata.operators.proximity import cluster_by_proximity
from tripstrata.operators.tasks import use_small_partitions
from tripstrata.plans.trips import read_valid_rows, validity_condition
from tripstrata.sources.dataset import read_feed
from tripstrata.sources.feeds import FEEDS, FHV, LOAD_TIME, METERED_FEEDS
from tripstrata.sources.layouts import TRIP_KEY
from tripstrata.sources.scratch import materialize

_VARIANT_COLUMNS = (
    "dropoff_location_id",
    "passenger_count",
    "ratecode_id",
    "trip_distance",
    "fare_amount",
    "total_amount",
)


def summarize_duplicate_trips(valid_rows: DataFrame) -> DataFrame:
    """Summarize the sources and variants of each duplicated trip. Requires a ``source_file`` column.

    Distinct counts expand their input rows, so they run only on duplicate keys and with small
    partitions. The result is materialized in scratch storage.
    """
    feed_count = " + ".join(f"max(bigint(trip_type = '{feed.name}'))" for feed in FEEDS)
    duplicate_groups = (
        find_duplicate_candidates(valid_rows, TRIP_KEY)
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.expr(feed_count).alias("feed_count"),
            F.count_distinct(F.struct(*_VARIANT_COLUMNS)).alias("variant_count"),
            F.min(LOAD_TIME).alias("first_landed_at"),
            F.max(LOAD_TIME).alias("last_landed_at"),
        )
        .filter("row_count > 1")
    )
    with use_small_partitions(valid_rows.sparkSession):
        return materialize(duplicate_groups, "repeated-trips")


def summarize_fhv_key_collisions(raw_fhv: DataFrame) -> DataFrame:
    """Return each dispatching base's distinct ride count and its share of rides lost to deduplication.

    Rides with the same timestamps and pickup zone collide on the trip key, so only one of them is kept.
    """
    collision_key = ["pickup_datetime", "dropoff_datetime", "pulocationid"]
    letters = "abcdefghijklmnopqrstuvwxyz"
    normalized_base = F.nullif(
        F.translate(F.trim("dispatching_base_num"), letters, letters.upper()), F.lit("")
    )
    rides = (
        raw_fhv.filter(validity_condition(FHV))
        .select(*collision_key, "dolocationid", normalized_base.alias("base"))
        .distinct()
    )
    collisions = (
        rides.groupBy(*collision_key)
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    return (
        join_null_safe(rides, collisions, collision_key, "left")
        .groupBy("base")
        .agg(
            F.expr("count(*) AS ride_count"),
            F.expr("count(crowd) AS crowded_rides"),
            F.expr("nvl(sum((crowd - 1) / crowd), 0) AS lost_rides"),
        )
    )


def find_near_duplicate_trips(
    valid_rows: DataFrame, drift_seconds: int = 2
) -> DataFrame:
    """Transitively cluster trips per vendor and pickup zone when both timestamps are within ``drift_seconds``."""
    trips = valid_rows.select(*TRIP_KEY).dropna().distinct()
    coordinates = {
        "x": epoch_micros("pickup_datetime"),
        "y": epoch_micros("dropoff_datetime"),
    }
    clusters = cluster_by_proximity(
        trips.withColumns(coordinates),
        ["vendor_id", "pickup_location_id"],
        drift_seconds * MICROS_PER_SECOND,
    )
    return clusters.selectExpr(
        *TRIP_KEY,
        "root.pickup_datetime AS cluster_pickup",
        "root.dropoff_datetime AS cluster_dropoff",
        "cluster_size",
    )


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated trips and whether their records agree or conflict."""
    return summarize_duplicate_trips(
        read_valid_rows(spark, data_dir, keep=["source_file"])
    )


def fhv_merge_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct for-hire rides that collide on the trip key because vendor and zone are missing."""
    return summarize_fhv_key_collisions(read_feed(spark, data_dir, FHV))


def near_duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered metered trips that deduplication missed because of slight clock drift."""
    return find_near_duplicate_trips(read_valid_rows(spark, data_dir, METERED_FEEDS))
