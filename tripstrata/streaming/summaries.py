"""Incremental aggregations over the stream of merged trips.

The merge has already deduplicated redelivered trips, so each new trip is simply added to the aggregates.
There is deliberately no watermark, so arbitrarily late trips still update past aggregates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.measures import pickup_month, sum_columns
from tripstrata.plans.locations import with_numeric_location_id
from tripstrata.plans.trips import stream_valid_rows
from tripstrata.session import run_concurrently
from tripstrata.sources.dataset import stream_lookup_loads
from tripstrata.sources.store import (
    BOROUGH_TRIPS,
    HOURLY_DEMAND,
    TRIP_FARES,
    TRIP_KEYS,
    TRIPS,
    VENDOR_KPIS,
    ZONE_TRIPS,
    ZONES,
    Store,
)
from tripstrata.streaming.ingest import log_lookup_loads
from tripstrata.streaming.locations import zone_feed
from tripstrata.streaming.totals import RunningTotals
from tripstrata.streaming.trips import merge_stream

_VENDOR_KPI_AGGREGATIONS = {"trip_count": "sum", "revenue": "sum"}


def _select_vendor_month_metrics(trips: DataFrame) -> DataFrame:
    metrics = [F.expr("1L AS trip_count"), F.expr("nvl(fare_amount, 0) AS revenue")]
    return trips.select("vendor_id", pickup_month(), *metrics)


def _select_zone_hour_metrics(trips: DataFrame) -> DataFrame:
    return (
        trips.filter("pickup_location_id IS NOT NULL")
        .select("pickup_location_id", F.window("pickup_datetime", "1 hour"))
        .selectExpr(
            "pickup_location_id", "window.start AS hour_start", "1L AS trip_count"
        )
    )


def _select_zone_metrics(trips: DataFrame) -> DataFrame:
    return trips.selectExpr("pickup_location_id AS location_id", "1L AS trip_count")


def _roll_up_boroughs(store: Store) -> None:
    joined_df = store.read(ZONE_TRIPS).join(
        with_numeric_location_id(store.read(ZONES)), "location_id"
    )
    store.table(BOROUGH_TRIPS).replace(
        joined_df.groupBy("borough").agg(*sum_columns("trip_count"))
    )


def update_vendor_kpis(store: Store, source: str = TRIPS) -> None:
    """Add newly merged trips to the trip count and revenue per vendor and month."""
    RunningTotals(
        VENDOR_KPIS, _select_vendor_month_metrics, _VENDOR_KPI_AGGREGATIONS
    ).update(store, source)


def update_hourly_demand(store: Store, source: str = TRIPS) -> None:
    """Add newly merged trips to the pickup counts per zone and one-hour tumbling window."""
    RunningTotals(
        HOURLY_DEMAND, _select_zone_hour_metrics, _VENDOR_KPI_AGGREGATIONS
    ).update(store, source)


def update_borough_trips(store: Store, source: str = TRIPS) -> None:
    """Apply new zone changes and newly merged trips to the pickup counts per borough.

    Trips are counted per zone and rolled up after every micro-batch of either stream. If a zone changes
    borough or arrives late, its earlier trips count towards the correct borough without being reread.
    """
    roll_up = partial(_roll_up_boroughs, store)
    store.table(ZONE_TRIPS).create_if_missing(
        _select_zone_metrics(store.table(source).read(partitions=())).schema
    )
    zone_feed(store).keep_current_values(store.table(ZONES), after_batch=roll_up)
    RunningTotals(ZONE_TRIPS, _select_zone_metrics, _VENDOR_KPI_AGGREGATIONS).update(
        store, source, after_batch=roll_up
    )
    # Neither stream produces a batch if only the zones changed and a lakehouse run already applied that change.
    roll_up()


SUMMARIES = {
    VENDOR_KPIS: update_vendor_kpis,
    HOURLY_DEMAND: update_hourly_demand,
    ZONE_TRIPS: update_borough_trips,
}


def update_summaries(store: Store) -> None:
    """Update all summary tables in a lakehouse from its merged trips."""
    run_concurrently(
        store.spark, [partial(update, store) for update in SUMMARIES.values()]
    )


def stream_vendor_kpis(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Incrementally update trip count and revenue per vendor and month, deduplicating redelivered trips."""
    store = Store(spark, storage)
    merge_stream(store, stream_valid_rows(spark, data_dir), TRIP_FARES)
    update_vendor_kpis(store, TRIP_FARES)
    return store.read(VENDOR_KPIS)


def stream_hourly_zone_demand(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Incrementally update hourly pickup counts per zone, correcting past hours for late-arriving trips."""
    store = Store(spark, storage)
    merge_stream(store, stream_valid_rows(spark, data_dir), TRIP_KEYS)
    update_hourly_demand(store, TRIP_KEYS)
    return store.read(HOURLY_DEMAND)


def stream_borough_trips(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Incrementally update pickup counts per borough from the trip and zone change streams."""
    store = Store(spark, storage)
    merge_trips = partial(
        merge_stream, store, stream_valid_rows(spark, data_dir), TRIP_KEYS
    )
    log_loads = partial(log_lookup_loads, store, stream_lookup_loads(spark, data_dir))
    run_concurrently(spark, [merge_trips, log_loads])
    update_borough_trips(store, TRIP_KEYS)
    return store.read(BOROUGH_TRIPS)
