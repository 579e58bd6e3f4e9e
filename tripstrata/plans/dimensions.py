"""Dimensions derived from trip data: vendor, date and rate code."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.clock import date_key, date_from_key
from tripstrata.functions.codes import RATE_DESCRIPTIONS, VENDOR_NAMES, code_to_label
from tripstrata.plans.trips import read_trips, read_valid_rows
from tripstrata.session import run_concurrently
from tripstrata.sources.store import DATES, RATE_CODES, VENDORS, Store


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row per distinct key in the trips and attributes derived from that key alone."""

    table: str
    key: str
    attributes: Callable[[str], dict[str, Column]]

    def describe(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null key and add the dimension's attribute columns."""
        return df.filter(F.isnotnull(self.key)).withColumns(self.attributes(self.key))

    def build(self, df: DataFrame) -> DataFrame:
        """Build the dimension from the distinct keys in ``df``."""
        return self.describe(df.select(self.key).distinct())


def _calendar_attributes(key: str) -> dict[str, Column]:
    date = date_from_key(key)
    return {
        "day": F.day(date),
        "month": F.month(date),
        "year": F.year(date),
        "weekday": F.dayname(date),
    }


VENDOR = Dimension(
    VENDORS, "vendor_id", lambda key: {"vendor_name": code_to_label(key, VENDOR_NAMES)}
)
DATE = Dimension(DATES, "date_key", _calendar_attributes)
RATE_CODE = Dimension(
    RATE_CODES,
    "ratecode_id",
    lambda key: {"rate_description": code_to_label(key, RATE_DESCRIPTIONS)},
)
DERIVED_DIMENSIONS = (VENDOR, DATE, RATE_CODE)


def with_date_key(trips: DataFrame) -> DataFrame:
    """Add the pickup date as a numeric yyyyMMdd key."""
    return trips.withColumn(DATE.key, date_key("pickup_datetime"))


def trip_codes(trips: DataFrame) -> DataFrame:
    """Return distinct vendor, date and rate code combinations, so one scan serves all three dimensions."""
    return (
        with_date_key(trips).select(*[dim.key for dim in DERIVED_DIMENSIONS]).distinct()
    )


def publish_dimensions(store: Store, codes: DataFrame) -> None:
    """Rebuild the three derived dimensions from the materialized output of :func:`trip_codes`."""
    publish_jobs = [
        partial(store.publish, dim.table, dim.build(codes))
        for dim in DERIVED_DIMENSIONS
    ]
    run_concurrently(store.spark, publish_jobs)


def dim_vendor(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Rebuild ``gold.dim_vendor``. The vendor is part of the trip key, so no merge is needed first."""
    return Store(spark, storage).publish(
        VENDORS, VENDOR.build(read_valid_rows(spark, data_dir))
    )


def dim_datetime(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Rebuild ``gold.dim_datetime``. The pickup time is part of the trip key, so no merge is needed first."""
    trips_with_date = with_date_key(read_valid_rows(spark, data_dir))
    return Store(spark, storage).publish(DATES, DATE.build(trips_with_date))


def dim_ratecode(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Rebuild ``gold.dim_ratecode``, excluding codes that appear only in discarded duplicates."""
    return Store(spark, storage).publish(
        RATE_CODES, RATE_CODE.build(read_trips(spark, data_dir))
    )
