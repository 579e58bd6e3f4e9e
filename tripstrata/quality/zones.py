"""Data quality checks on the zone lookup: load contents and trips with no matching zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.codes import parse_zone_id
from tripstrata.functions.measures import trip_count
from tripstrata.operators import scd
from tripstrata.operators.scd import START_AT
from tripstrata.plans.locations import (
    ZONE_LOG,
    with_numeric_location_id,
    rename_lookup_columns,
    zone_changes,
)
from tripstrata.plans.trips import read_trips
from tripstrata.sources.dataset import read_lookup_loads
from tripstrata.sources.feeds import LOAD_TIME
from tripstrata.sources.layouts import ZONE_ATTRIBUTES


def uncovered_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per role, feed and zone ID where the ID is null or missing from ``zones``."""
    stack_expr = (
        "stack(2, 'pickup', pickup_location_id, 'dropoff', dropoff_location_id)"
    )
    return (
        trips.selectExpr(
            "trip_type", "pickup_datetime", f"{stack_expr} AS (role, location_id)"
        )
        .groupBy("role", "trip_type", "location_id")
        .agg(
            trip_count(),
            F.expr("date(min(pickup_datetime)) AS first_date"),
            F.expr("date(max(pickup_datetime)) AS last_date"),
        )
        .join(with_numeric_location_id(zones), "location_id", "left_anti")
        .select(
            "role", "trip_type", "location_id", "trip_count", "first_date", "last_date"
        )
    )


def load_findings(loads: DataFrame) -> DataFrame:
    """Summarize each lookup load: row count, null or malformed IDs, conflicts, and new or changed IDs."""
    attributes = F.struct(*ZONE_ATTRIBUTES)
    id_stats = loads.groupBy(LOAD_TIME, "locationid").agg(
        F.count("*").alias("copies"),
        (F.min(attributes) != F.max(attributes)).alias("conflicts"),
    )
    is_valid_id = F.coalesce(parse_zone_id("locationid") >= 0, F.lit(False))
    load_stats = (
        id_stats.withColumn("is_odd", F.isnotnull("locationid") & ~is_valid_id)
        .groupBy(LOAD_TIME)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(locationid IS NULL, copies, 0)) AS null_id_rows"),
            F.expr("sum(if(is_odd, copies, 0)) AS odd_id_rows"),
            F.expr("count_if(locationid IS NOT NULL AND conflicts) AS conflicting_ids"),
        )
    )
    version_no = F.row_number().over(
        Window.partitionBy("location_id").orderBy(START_AT)
    )
    change_counts = (
        scd.history(zone_changes(loads), ZONE_LOG)
        .select(F.col(START_AT).alias(LOAD_TIME), (version_no == 1).alias("is_first"))
        .groupBy(LOAD_TIME)
        .agg(
            F.expr("count_if(is_first) AS new_ids"),
            F.expr("count_if(NOT is_first) AS changed_ids"),
        )
    )
    return load_stats.join(change_counts, LOAD_TIME, "left").fillna(
        0, ["new_ids", "changed_ids"]
    )


def unmatched_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip zone IDs missing from the location dimension; zone reports silently drop these trips."""
    zone_ids = (
        rename_lookup_columns(read_lookup_loads(spark, data_dir))
        .select("location_id")
        .distinct()
    )
    return uncovered_locations(
        read_trips(spark, data_dir, ["trip_type", "dropoff_location_id"]), zone_ids
    )


def zone_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each lookup load for invalid IDs and conflicts, and count the zones it added or changed."""
    return load_findings(read_lookup_loads(spark, data_dir))
