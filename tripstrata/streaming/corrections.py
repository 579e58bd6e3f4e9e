"""Metered trips with corrections applied. The merged trips table keeps only each trip's first record."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.functions.clock import epoch_day, in_day_ranges
from tripstrata.plans.history import TRIP_LOG
from tripstrata.plans.trips import read_valid_rows, stream_valid_rows
from tripstrata.sources.feeds import METERED_FEEDS
from tripstrata.sources.layouts import TRIP_SCHEMA
from tripstrata.sources.store import CORRECTED_TRIPS, Store
from tripstrata.streaming.changes import ChangeFeed


def reports_of_same_days(data_dir: str, batch: DataFrame) -> DataFrame:
    """Read all valid metered rows for the batch's pickup dates, pushing the date filter down to the scans."""
    days = [
        day
        for (day,) in batch.select(epoch_day("pickup_datetime")).distinct().collect()
    ]
    return read_valid_rows(batch.sparkSession, data_dir, METERED_FEEDS).filter(
        in_day_ranges("pickup_datetime", days)
    )


def trip_corrections_upsert(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Upsert metered trips into ``silver.corrected_trips``, keeping the latest non-null value per column.

    Only the pickup date partitions affected by a batch are read and rewritten. Reversals are invalid
    rows, so they never delete a trip.
    """
    table = Store(spark, storage).table(CORRECTED_TRIPS)
    corrections = stream_valid_rows(spark, data_dir, METERED_FEEDS)
    ChangeFeed(
        TRIP_LOG, corrections, partial(reports_of_same_days, data_dir)
    ).keep_current_values(table)
    return table.read().select(*TRIP_SCHEMA.names)
