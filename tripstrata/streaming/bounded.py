"""Deduplication of long-running trip streams with bounded state.

An on-time row arrives within a fixed delay of its pickup. Rows are merged in slices of load time, so
each slice is compared only with the keys in a bounded pickup range, and older keys are never reloaded.
Keys are read from the stored trips, so no row is dropped by a watermark, and a file that arrives long
after its recorded load time is still deduplicated against all matching trips.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.clock import epoch_day
from tripstrata.plans.trips import stream_valid_rows
from tripstrata.session import run_concurrently
from tripstrata.sources.feeds import LOAD_TIME
from tripstrata.sources.layouts import TRIP_SCHEMA
from tripstrata.sources.scratch import materialize
from tripstrata.sources.store import ON_TIME_TRIPS, OUT_OF_WINDOW_TRIPS, Store
from tripstrata.sources.tables import CommitMetadata
from tripstrata.streaming.trips import append_unseen_trips

logger = logging.getLogger(__name__)

MAX_DELAY_DAYS = 60
SLICE_DAYS = 30


def is_on_time(max_delay_days: int) -> Column:
    """Return a predicate for rows loaded between their pickup and ``max_delay_days`` later, inclusive."""
    deadline = f"pickup_datetime + INTERVAL {max_delay_days} DAYS"
    return F.expr(f"{LOAD_TIME} >= pickup_datetime AND {LOAD_TIME} <= {deadline}")


def merge_on_time(
    store: Store,
    valid_df: DataFrame,
    max_delay_days: int = MAX_DELAY_DAYS,
    slice_days: int = SLICE_DAYS,
) -> None:
    """Append new on-time trips to ``silver.on_time_trips`` and out-of-window rows to ``untimely_trips``.

    Regardless of backlog size, no step holds keys for more than ``max_delay_days + slice_days`` days of
    pickups. Lateness is evaluated per row, so one bad timestamp cannot make other rows late.
    """
    on_time = is_on_time(max_delay_days)
    table = store.table(ON_TIME_TRIPS)
    table.create_if_missing(TRIP_SCHEMA)
    merge_trips = partial(
        table.apply_stream,
        valid_df.filter(on_time),
        partial(_merge_in_slices, store, slice_days),
    )
    append_out_of_window = partial(
        store.sink(OUT_OF_WINDOW_TRIPS, TRIP_SCHEMA).append_stream,
        valid_df.filter(~on_time),
    )
    run_concurrently(store.spark, [merge_trips, append_out_of_window])


def _merge_in_slices(
    store: Store, slice_days: int, batch: DataFrame, marks: CommitMetadata
) -> None:
    """Commit a batch one load-time slice at a time. Replaying it after a failure adds no duplicates."""
    sliced_df = materialize(
        batch.withColumn("slice", F.floor(epoch_day(LOAD_TIME) / slice_days)), "backlog"
    )
    slice_ids = sorted(
        slice_id for (slice_id,) in sliced_df.select("slice").distinct().collect()
    )
    for position, slice_id in enumerate(slice_ids, start=1):
        trips_df = sliced_df.filter(F.col("slice") == slice_id).drop("slice")
        append_unseen_trips(
            store,
            trips_df,
            marks if position == len(slice_ids) else None,
            ON_TIME_TRIPS,
        )
        logger.debug("merged %d of %d slices of landing time", position, len(slice_ids))


def stream_dedup_bounded_state(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Deduplicate the feeds with bounded state, routing out-of-window rows to a separate table."""
    store = Store(spark, storage)
    merge_on_time(store, stream_valid_rows(spark, data_dir))
    return store.read(ON_TIME_TRIPS)
