"""Route reports. A route is an ordered pair of pickup and dropoff zones."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.codes import AIRPORT_RATES, AIRPORT_SERVICE_ZONE
from tripstrata.functions.measures import (
    pickup_date,
    pickup_month,
    trip_count,
    trip_minutes,
)
from tripstrata.functions.predicates import all_not_null
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.operators.quantiles import exact_quantiles
from tripstrata.plans.locations import with_numeric_location_id, read_zones
from tripstrata.plans.trips import read_trips
from tripstrata.sources.layouts import ROUTE, TRIP_KEY
from tripstrata.sources.scratch import materialize, release


def busiest_routes(trips: DataFrame, zones: DataFrame, top: int = 3) -> DataFrame:
    """Return the top routes by trip count per pickup borough and month, breaking ties by lowest zone IDs."""
    boroughs = (
        with_numeric_location_id(zones)
        .selectExpr("location_id AS pickup_location_id", "borough")
        .dropna()
    )
    rank_window = Window.partitionBy("pickup_month", "borough").orderBy(
        F.desc("trip_count"), *ROUTE
    )
    return (
        trips.filter(all_not_null(*ROUTE))
        .groupBy(pickup_month(), *ROUTE)
        .agg(trip_count())
        .join(boroughs, "pickup_location_id")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select("pickup_month", "borough", "position", *ROUTE, "trip_count")
    )


def route_profiles(trips: DataFrame) -> DataFrame:
    """Compute each route's exact median and p90 duration in minutes, and its mean fare and distance."""
    quantiles = {"median_minutes": Fraction(1, 2), "p90_minutes": Fraction(9, 10)}
    means = {"avg_fare": "fare_amount", "avg_distance": "trip_distance"}
    trips_with_duration = trips.filter(all_not_null(*ROUTE)).select("*", trip_minutes())
    route_stats = exact_quantiles(
        trips_with_duration, ROUTE, "minutes", quantiles, means
    )
    return route_stats.selectExpr(*ROUTE, "row_count AS trip_count", *quantiles, *means)


def overpriced_trips(
    trips: DataFrame, factor: float = 3, min_trips: int = 5
) -> DataFrame:
    """Find trips above ``factor`` times their route's median fare, on routes with at least ``min_trips`` fares."""
    trips_with_fare = trips.filter(
        all_not_null(*ROUTE, "fare_amount") & ~F.isnan("fare_amount")
    )
    trips_with_fare = materialize(
        trips_with_fare.select(*TRIP_KEY, "dropoff_location_id", "fare_amount"),
        "priced",
    )
    medians = (
        exact_quantiles(
            trips_with_fare, ROUTE, "fare_amount", {"median_fare": Fraction(1, 2)}
        )
        .filter(F.col("row_count") >= min_trips)
        .selectExpr(*ROUTE, "median_fare", "row_count AS route_trips")
    )
    medians = materialize(medians, "median-fares")
    outliers = (
        trips_with_fare.join(broadcast_if_small(medians), list(ROUTE))
        .filter(F.col("fare_amount") > factor * F.col("median_fare"))
        .select(*trips_with_fare.columns, "median_fare", "route_trips")
    )
    outliers = materialize(outliers, "overpriced")
    release(trips_with_fare, medians)
    return outliers


def airport_days(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate daily trips to and from each airport zone. A trip between airports counts toward both."""
    airports = with_numeric_location_id(zones).filter(
        F.col("service_zone") == AIRPORT_SERVICE_ZONE
    )
    airports = broadcast_if_small(
        materialize(airports.select("location_id"), "airports")
    )
    unpivot_expr = "stack(2, 'from', pickup_location_id, 'to', dropoff_location_id) AS (direction, location_id)"
    return (
        trips.selectExpr("*", unpivot_expr)
        .join(airports, "location_id")
        .groupBy("location_id", "direction", pickup_date())
        .agg(
            trip_count(),
            F.count_if(F.col("ratecode_id").isin(*AIRPORT_RATES)).alias(
                "airport_rate_trips"
            ),
            F.avg("fare_amount").alias("avg_fare"),
        )
    )


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three busiest routes per pickup borough and month."""
    return busiest_routes(
        read_trips(spark, data_dir, ["dropoff_location_id"]),
        read_zones(spark, data_dir),
    )


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and p90 duration, mean fare and mean distance for every route."""
    trips = read_trips(
        spark, data_dir, ["dropoff_location_id", "fare_amount", "trip_distance"]
    )
    return route_profiles(trips)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips that pass validation but cost more than three times their route's median fare."""
    return overpriced_trips(
        read_trips(spark, data_dir, ["dropoff_location_id", "fare_amount"])
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trips to and from each airport zone, and how many were charged an airport rate."""
    return airport_days(read_trips(spark, data_dir), read_zones(spark, data_dir))
