"""The zone change feed and the SCD type 1 and type 2 location dimensions built from it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.plans.locations import (
    ZONE_LOG,
    drop_missing_location_ids,
    rename_lookup_columns,
    zone_changes,
)
from tripstrata.session import run_concurrently
from tripstrata.sources.dataset import stream_lookup_loads
from tripstrata.sources.store import (
    LOOKUP_LOADS,
    ZONE_CHANGES,
    ZONE_HISTORY,
    ZONES,
    Store,
)
from tripstrata.streaming.changes import ChangeFeed
from tripstrata.streaming.ingest import log_lookup_loads

CHANGE_VIEW = "lookup_zones_raw"


def create_change_view(store: Store) -> DataFrame:
    """Return a stream of load log appends with renamed columns, registered as the ``lookup_zones_raw`` view."""
    changes = rename_lookup_columns(store.table(LOOKUP_LOADS).read_appends())
    changes.createOrReplaceTempView(CHANGE_VIEW)
    return changes


def zone_feed(store: Store) -> ChangeFeed:
    """Build the change feed for both location dimensions, using the load log as its archive."""
    return ChangeFeed(
        ZONE_LOG,
        drop_missing_location_ids(create_change_view(store)),
        lambda batch: zone_changes(store.read(LOOKUP_LOADS)),
    )


def update_locations(
    store: Store, on_written: Callable[[str], None] = lambda table_name: None
) -> None:
    """Apply new lookup loads to both location dimensions concurrently."""
    change_feed = zone_feed(store)
    upsert_fns = {
        ZONES: change_feed.keep_current_values,
        ZONE_HISTORY: change_feed.keep_history,
    }

    def upsert(table_name: str) -> None:
        upsert_fns[table_name](store.table(table_name))
        on_written(table_name)

    run_concurrently(
        store.spark, [partial(upsert, table_name) for table_name in upsert_fns]
    )


def _init_store_with_lookup_log(
    spark: SparkSession, data_dir: str, storage: str | None
) -> Store:
    store = Store(spark, storage)
    log_lookup_loads(store, stream_lookup_loads(spark, data_dir))
    return store


def zone_change_feed(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Stream new lookup rows through ``lookup_zones_raw`` and return all changes emitted so far."""
    store = _init_store_with_lookup_log(spark, data_dir, storage)
    changes = create_change_view(store)
    sink = store.sink(ZONE_CHANGES, changes.schema)
    sink.append_stream(changes)
    return sink.read()


def stream_location_scd1(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Upsert new lookup loads into ``gold.dim_location_scd1``; nulls never overwrite existing values."""
    store = _init_store_with_lookup_log(spark, data_dir, storage)
    zone_feed(store).keep_current_values(store.table(ZONES))
    return store.read(ZONES)


def stream_location_scd2(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Merge new lookup loads into ``gold.dim_location_scd2``, inserting late arrivals in load-time order."""
    store = _init_store_with_lookup_log(spark, data_dir, storage)
    zone_feed(store).keep_history(store.table(ZONE_HISTORY))
    return store.read(ZONE_HISTORY)
