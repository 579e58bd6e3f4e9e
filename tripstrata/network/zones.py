"""PageRank, shortest travel times and community detection on the zone graph."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.clock import MICROS_PER_MINUTE, micros_between
from tripstrata.functions.predicates import all_not_null
from tripstrata.operators.communities import detect_communities
from tripstrata.operators.pagerank import pagerank
from tripstrata.operators.paths import shortest_paths
from tripstrata.operators.quantiles import exact_quantiles
from tripstrata.plans.locations import with_numeric_location_id, read_zones
from tripstrata.plans.trips import read_trips
from tripstrata.sources.layouts import ROUTE
from tripstrata.sources.scratch import materialize


def _trips_to_edges(trips: DataFrame) -> DataFrame:
    column_mapping = {"pickup_location_id": "src", "dropoff_location_id": "dst"}
    return trips.filter(all_not_null(*ROUTE)).withColumnsRenamed(column_mapping)


def _aggregate_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def flow_scores(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank score, with edges weighted by trip count."""
    return pagerank(
        _aggregate_edge_weights(_trips_to_edges(trips)), damping
    ).selectExpr("node AS location_id", "score")


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest travel times using median durations of routes with at least ``min_trips`` trips."""
    durations = (
        _trips_to_edges(trips)
        .filter("src <> dst AND dropoff_datetime > pickup_datetime")
        .withColumn("micros", micros_between("pickup_datetime", "dropoff_datetime"))
    )
    medians = exact_quantiles(
        durations, ["src", "dst"], "micros", {"length": Fraction(1, 2)}
    )
    edges = materialize(
        medians.filter(F.col("row_count") >= min_trips).drop("row_count"), "links"
    )
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("length", "direct"), ["src", "dst"], "left")
        .selectExpr(
            "src AS from_location_id",
            "dst AS to_location_id",
            f"length / {MICROS_PER_MINUTE} AS best_minutes",
            f"direct / {MICROS_PER_MINUTE} AS direct_minutes",
        )
    )


def service_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Group zones into communities with modularity at least as high as grouping by borough."""
    symmetric_edges = (
        _trips_to_edges(trips)
        .filter("src <> dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    )
    boroughs = with_numeric_location_id(zones).selectExpr(
        "location_id AS node", "borough AS community"
    )
    return detect_communities(_aggregate_edge_weights(symmetric_edges), boroughs).toDF(
        "location_id", "degree", "community_id"
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over passenger flows."""
    return flow_scores(read_trips(spark, data_dir, ["dropoff_location_id"]))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone travel time matrix, including pairs with few or no direct trips."""
    return travel_times(read_trips(spark, data_dir, ["dropoff_location_id"]))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas within which most trips stay, as an alternative to boroughs."""
    return service_areas(
        read_trips(spark, data_dir, ["dropoff_location_id"]),
        read_zones(spark, data_dir),
    )
