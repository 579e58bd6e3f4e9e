"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import minutes_between, month_label


def trip_count() -> Column:
    """Count the trips in a group."""
    return F.expr("count(*) AS trip_count")


def revenue() -> Column:
    """Return the unrounded sum of fares, excluding tips and surcharges, or null if no trip has a fare."""
    return F.expr("sum(fare_amount) AS revenue")


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column under its original name, for rolling up pre-aggregated metrics."""
    return [F.expr(f"sum({name}) AS {name}") for name in col_names]


def share_of_trips(*partition_cols: str) -> Column:
    """Return each aggregated row's share of the total trip count in its ``partition_cols`` group."""
    return F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy(*partition_cols)
    )


def pickup_month() -> Column:
    """Return the pickup month as yyyy-MM."""
    return month_label("pickup_datetime").alias("pickup_month")


def pickup_date() -> Column:
    """Return the pickup date, without time zone conversion."""
    return F.expr("date(pickup_datetime) AS pickup_date")


def trip_minutes() -> Column:
    """Return the trip duration in fractional minutes."""
    return minutes_between("pickup_datetime", "dropoff_datetime").alias("minutes")
