"""Sessionization of each vendor's pickups into activity periods; gaps between periods indicate outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import epoch_micros, window_start_micros
from tripstrata.operators.joins import union_all
from tripstrata.sources.dataset import stream_feed
from tripstrata.sources.feeds import METERED_FEEDS, Feed
from tripstrata.sources.store import VENDOR_PERIODS, Store
from tripstrata.sources.tables import CommitMetadata

GAP_SECONDS = 30 * 60

_VENDOR_KEY = ("trip_type", "vendorid")


def to_activity_periods(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert each raw row with a pickup time, valid or not, to a single-row activity period."""
    return raw_df.filter(F.isnotnull(feed.pickup_column)).selectExpr(
        f"'{feed.name}' AS trip_type",
        "vendorid",
        f"{feed.pickup_column} AS first_pickup",
        f"{feed.pickup_column} AS last_pickup",
        "1L AS row_count",
    )


def extend_periods(periods: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the new records in ``reports`` to ``periods``, extending, creating or merging periods as needed.

    The data is skewed towards one vendor, so a session window by vendor would sort most rows in one task.
    Records in the same ``GAP_SECONDS`` time bucket always share a period, so they are pre-aggregated
    per bucket. That leaves at most 48 rows per vendor and day to sort.
    """
    bucketed_df = reports.withColumn(
        "slot", window_start_micros(epoch_micros("first_pickup"), GAP_SECONDS)
    )
    vendor_window = Window.partitionBy(*_VENDOR_KEY).orderBy("first_pickup")
    max_prior_pickup = F.max("last_pickup").over(
        vendor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = F.expr(f"first_pickup >= reach + INTERVAL {GAP_SECONDS} SECONDS")
    intervals_df = periods.unionByName(
        _aggregate_periods(bucketed_df, "slot")
    ).withColumn("reach", max_prior_pickup)
    return _aggregate_periods(
        intervals_df.withColumn(
            "period", F.count_if(is_new_period).over(vendor_window)
        ),
        "period",
    )


def _aggregate_periods(intervals_df: DataFrame, group_column: str) -> DataFrame:
    return (
        intervals_df.groupBy(*_VENDOR_KEY, group_column)
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("row_count").alias("row_count"),
        )
        .drop(group_column)
    )


def stream_vendor_active_periods(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Maintain, per feed and vendor, the periods in which consecutive pickups are less than 30 minutes apart."""
    activity_df = union_all(
        to_activity_periods(stream_feed(spark, data_dir, feed), feed)
        for feed in METERED_FEEDS
    )
    table = Store(spark, storage).table(VENDOR_PERIODS)
    table.create_if_missing(activity_df.schema)

    def merge_batch(batch: DataFrame, marks: CommitMetadata) -> None:
        table.merge(batch, extend_periods, marks)

    table.apply_stream(activity_df, merge_batch)
    return table.read()
