"""Revenue reports by vendor, month and borough."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.measures import (
    pickup_month,
    revenue,
    share_of_trips,
    sum_columns,
    trip_count,
)
from tripstrata.operators.asof import History
from tripstrata.operators.scd import START_AT
from tripstrata.plans.locations import (
    alias_zones_for_role,
    with_numeric_location_id,
    open_versions,
    read_zone_history,
    read_zones,
)
from tripstrata.plans.trips import read_trips
from tripstrata.sources.layouts import ROUTE


def vendor_months(trips: DataFrame) -> DataFrame:
    """Aggregate revenue by vendor and month, with previous calendar month and year-to-date totals."""
    monthly_totals = (
        trips.filter("vendor_id IS NOT NULL")
        .withColumns(
            {"year": F.year("pickup_datetime"), "month": F.month("pickup_datetime")}
        )
        .groupBy("vendor_id", "year", "month")
        .agg(trip_count(), revenue())
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy(F.expr("year * 12 + month"))
    ytd_window = Window.partitionBy("vendor_id", "year").orderBy("month")
    return monthly_totals.withColumns(
        {
            "previous_revenue": F.sum("revenue").over(
                vendor_window.rangeBetween(-1, -1)
            ),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a cube of trip counts and revenue over month, pickup borough and service.

    ``level`` is the grouping ID, a bitmask of rolled-up dimensions: 4 for month, 2 for borough and
    1 for service. The cube expands each row eightfold, so trips are pre-aggregated by zone.
    """
    location = F.col("pickup_location_id").alias("location_id")
    return (
        trips.groupBy(pickup_month(), location, "trip_type")
        .agg(trip_count(), revenue())
        .join(with_numeric_location_id(zones), "location_id", "left")
        .cube("pickup_month", "borough", "trip_type")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *sum_columns("trip_count", "revenue")
        )
        .select(
            "level", "pickup_month", "borough", "trip_type", "trip_count", "revenue"
        )
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue between known boroughs, with each pair's share of its origin's trips."""
    zones_with_borough = with_numeric_location_id(zones).filter("borough IS NOT NULL")
    return (
        trips.groupBy(*ROUTE)
        .agg(trip_count(), revenue())
        .join(alias_zones_for_role(zones_with_borough, "pickup"), "pickup_location_id")
        .join(
            alias_zones_for_role(zones_with_borough, "dropoff"), "dropoff_location_id"
        )
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(*sum_columns("trip_count", "revenue"))
        .withColumn("origin_share", share_of_trips("pickup_borough"))
    )


def restated_boroughs(trips: DataFrame, zone_history: DataFrame) -> DataFrame:
    """Aggregate monthly trips and revenue by the pickup zone's historical and current borough.

    Trips with no valid zone version at pickup time are excluded.
    """
    history = History(with_numeric_location_id(zone_history), "location_id")
    asof_columns = {"borough_then": "borough", "held_since": START_AT}
    current_boroughs = open_versions(history.versions).selectExpr(
        "location_id AS pickup_location_id", "borough AS borough_now"
    )
    pickups = trips.select("pickup_location_id", "pickup_datetime", "fare_amount")
    return (
        history.attach(pickups, "pickup_location_id", "pickup_datetime", asof_columns)
        .filter("held_since IS NOT NULL")
        .groupBy(pickup_month(), "pickup_location_id", "borough_then")
        .agg(trip_count(), revenue())
        .join(current_boroughs, "pickup_location_id")
        .groupBy("pickup_month", "borough_then", "borough_now")
        .agg(*sum_columns("trip_count", "revenue"))
    )


def monthly_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per vendor with previous-month and year-to-date totals."""
    return vendor_months(read_trips(spark, data_dir, ["fare_amount"]))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue with all subtotals over month, borough and service, for dashboard filters."""
    return subtotals(
        read_trips(spark, data_dir, ["trip_type", "fare_amount"]),
        read_zones(spark, data_dir),
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue by origin and destination borough."""
    trips = read_trips(spark, data_dir, ["dropoff_location_id", "fare_amount"])
    return borough_flows(trips, read_zones(spark, data_dir))


def borough_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how trips and revenue shift between boroughs when restated with the current zone lookup."""
    return restated_boroughs(
        read_trips(spark, data_dir, ["fare_amount"]), read_zone_history(spark, data_dir)
    )
