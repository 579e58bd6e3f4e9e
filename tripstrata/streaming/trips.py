"""Incremental silver layer processing: clean each feed's new rows, then merge them."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.functions.clock import epoch_day, in_day_ranges
from tripstrata.operators.dedup import first_sightings
from tripstrata.plans.trips import (
    DEDUP_ORDER,
    clean,
    required_order_columns,
    merge_by_day,
    select_trip_columns,
    stream_valid_rows,
)
from tripstrata.sources.dataset import stream_feed
from tripstrata.sources.feeds import FHV, GREEN, YELLOW, Feed
from tripstrata.sources.layouts import TRIP_KEY_BY_TIME
from tripstrata.sources.store import ON_TIME_TRIPS, TRIP_FARES, TRIP_KEYS, TRIPS, Store
from tripstrata.sources.tables import CommitMetadata, VersionedTable

# Non-key columns retained by each deduplicated trip table. A job that runs without
# a lakehouse keeps its deduplication state in the narrowest table that has the columns it needs.
RETAINED_COLUMNS = {
    TRIPS: DEDUP_ORDER,
    ON_TIME_TRIPS: DEDUP_ORDER,
    TRIP_FARES: ("fare_amount",),
    TRIP_KEYS: (),
}


def append_unseen_trips(
    store: Store,
    valid_rows: DataFrame,
    marks: CommitMetadata | None = None,
    name: str = TRIPS,
) -> None:
    """Deduplicate ``valid_rows`` and append the trips that are not already in the target table.

    The table itself is the deduplication state, so arbitrarily late duplicates are dropped
    without an unbounded state store. The operation is idempotent.
    """
    table = store.table(name)
    columns = RETAINED_COLUMNS[name]
    if table.exists() and not table.is_empty():
        table.append(get_new_trips(table, valid_rows, columns), marks)
    else:
        table.append(merge_by_day(valid_rows, columns), marks, arranged=True)


def get_new_trips(
    table: VersionedTable, valid_rows: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Return one row for each trip that is not already in ``table``.

    Pickup time is part of the key, and the table's files are clustered by it, so only the keys for
    the incoming rows' pickup days are read, regardless of how much history is stored.
    """
    daily_counts = (
        valid_rows.groupBy(table.filing.partition, epoch_day("pickup_datetime"))
        .count()
        .collect()
    )
    day_filter = in_day_ranges("pickup_datetime", [day for _, day, _ in daily_counts])
    existing_df = table.read({month for month, _, _ in daily_counts}).filter(day_filter)
    order_by = required_order_columns(columns)
    row_count = sum(count for _, _, count in daily_counts)
    new_df = first_sightings(
        select_trip_columns(valid_rows, order_by),
        existing_df,
        TRIP_KEY_BY_TIME,
        order_by,
        row_count,
    )
    return select_trip_columns(new_df, columns)


def merge_stream(store: Store, valid_rows: DataFrame, name: str = TRIPS) -> None:
    """Merge a stream of valid rows into a deduplicated trip table."""
    table = store.table(name)
    columns = RETAINED_COLUMNS[name]
    table.create_if_missing(select_trip_columns(valid_rows, columns).schema)
    # Spark does not prune columns across foreachBatch, so select the required columns up front.
    projected_df = select_trip_columns(valid_rows, required_order_columns(columns))
    table.apply_stream(projected_df, partial(append_unseen_trips, store, name=name))


def new_trips(store: Store, name: str = TRIPS) -> DataFrame:
    """Return a stream that emits each merged trip once, in the run that first ingested it."""
    return store.table(name).read_appends()


def _build_clean_table(
    spark: SparkSession, data_dir: str, feed: Feed, storage: str | None
) -> DataFrame:
    table = Store(spark, storage).clean(feed)
    table.append_stream(clean(stream_feed(spark, data_dir, feed), feed))
    return table.read()


def clean_yellow_trips(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Append new valid yellow taxi rows to ``silver.yellow_trips_clean`` and return that table."""
    return _build_clean_table(spark, data_dir, YELLOW, storage)


def clean_green_trips(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Append new valid green taxi rows to ``silver.green_trips_clean`` and return that table."""
    return _build_clean_table(spark, data_dir, GREEN, storage)


def clean_fhv_trips(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Append new valid for-hire rows to ``silver.fhv_trips_clean`` and return that table."""
    return _build_clean_table(spark, data_dir, FHV, storage)


def stream_silver_trips(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Merge the three feeds into ``silver.silver_trips``, dropping duplicates however late they arrive."""
    store = Store(spark, storage)
    merge_stream(store, stream_valid_rows(spark, data_dir))
    return store.read(TRIPS)
