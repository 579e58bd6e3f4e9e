"""Approximate aggregations using mergeable sketches whose size is bounded regardless of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label
from tripstrata.functions.measures import (
    pickup_date,
    pickup_month,
    sum_columns,
    trip_count,
)
from tripstrata.functions.predicates import all_not_null
from tripstrata.plans.trips import read_trips, read_valid_rows
from tripstrata.sources.layouts import ROUTE, TRIP_KEY
from tripstrata.sources.store import DAILY_SKETCHES, Store

# The rank error of an estimate is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 1000

# 2 ** 15 registers: 16 KB per sketch and a standard error of 0.6%.
SKETCH_BITS = 15


def fare_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare by month and pickup zone."""
    estimates = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    percentiles = ["fares[0] AS p50", "fares[1] AS p90", "fares[2] AS p99"]
    return (
        trips.dropna(subset="fare_amount")
        .groupBy("pickup_location_id", pickup_month())
        .agg(trip_count(), estimates.alias("fares"))
        .selectExpr("pickup_month", "pickup_location_id", "trip_count", *percentiles)
    )


def build_daily_sketches(valid_df: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of trip keys and routes for each pickup date."""
    route_hash = F.when(all_not_null(*ROUTE), F.xxhash64(*ROUTE))
    return valid_df.groupBy(pickup_date()).agg(
        F.count("*").alias("valid_rows"),
        F.hll_sketch_agg(F.xxhash64(*TRIP_KEY), SKETCH_BITS).alias("trips"),
        F.hll_sketch_agg(route_hash, SKETCH_BITS).alias("routes"),
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct trips and routes per date, per month and overall ("all")."""
    periods = F.array(
        F.col("pickup_date").cast("string"), month_label("pickup_date"), F.lit("all")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("trips", "routes")
    ]
    by_period = sketches.withColumn("period", F.explode(periods)).groupBy("period")
    return by_period.agg(*sum_columns("valid_rows"), *estimates)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate fare percentiles by pickup zone and month, cheaply enough for a dashboard."""
    return fare_percentiles(read_trips(spark, data_dir, ["fare_amount"]))


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Publish ``gold.daily_sketches`` and estimate distinct trips and routes without deduplicating."""
    sketches = build_daily_sketches(read_valid_rows(spark, data_dir))
    return estimate_distinct_by_period(
        Store(spark, storage).publish(DAILY_SKETCHES, sketches)
    )
