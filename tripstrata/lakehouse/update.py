"""Run the pipeline from landed files through the raw and cleaned layers to the star schema.

The landing folder contains these subfolders, each optional and possibly with nested folders::

    yellow/ green/ fhv/    trip files in Parquet
    lookup/                zone lookup CSV files, read together as one load
    lookup_loads/          zone lookup snapshots in Parquet that include their load time
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tripstrata.lakehouse.storage import (
    create_staging_store,
    get_live_store,
    publish_store,
)
from tripstrata.operators.joins import union_all
from tripstrata.plans.dimensions import DERIVED_DIMENSIONS
from tripstrata.plans.trips import clean
from tripstrata.session import run_concurrently
from tripstrata.sources.feeds import FEEDS, LOOKUP_LOAD_SCHEMA, Feed
from tripstrata.sources.store import (
    FACT,
    LOOKUP,
    TRIPS,
    Store,
    clean_table_name,
    raw_table_name,
)
from tripstrata.sources.streams import file_stream, as_glob_path
from tripstrata.streaming.facts import append_facts, refresh_dimensions
from tripstrata.streaming.ingest import ingest_trips, log_lookup_csv, log_lookup_loads
from tripstrata.streaming.locations import update_locations
from tripstrata.streaming.trips import merge_stream

LOOKUP_FOLDER = "lookup"
LOOKUP_LOADS_FOLDER = "lookup_loads"


def update_lakehouse(
    spark: SparkSession,
    landing: str,
    storage: str,
    full_refresh: bool = False,
    feed_paths: Mapping[str, str] | None = None,
    on_written: Callable[[str], None] = lambda table_name: None,
    load_time: datetime | None = None,
) -> Store:
    """Update all tables under ``storage`` from the files under ``landing``.

    Runs are incremental and only read unprocessed input. Each table is checkpointed separately, so
    an interrupted run can be resumed from any point by running it again.

    Args:
        full_refresh: discard all tables and checkpoints, and rebuild from the current landing files.
        feed_paths: landing path overrides, keyed by feed name.
        on_written: callback invoked with each table's name as soon as that table is up to date.
        load_time: effective timestamp of the zone lookup CSV files. Defaults to the current time.
    """
    store = (
        create_staging_store(spark, storage)
        if full_refresh
        else get_live_store(spark, storage)
    )
    paths = {feed.name: as_glob_path(landing, feed.name) for feed in FEEDS} | dict(
        feed_paths or {}
    )
    run = _PipelineRun(store, landing, paths, on_written, load_time)
    run_concurrently(spark, [run.trips, run.zones])
    run.facts()
    if full_refresh:
        publish_store(store)
    return store


@dataclass(frozen=True)
class _PipelineRun:
    """The steps of a pipeline run. Trips and zones are independent; facts depend on both."""

    store: Store
    landing: str
    feed_paths: Mapping[str, str]
    on_written: Callable[[str], None]
    load_time: datetime | None

    def feed(self, feed: Feed) -> None:
        ingest_trips(self.store, feed, self.feed_paths[feed.name])
        self.on_written(raw_table_name(feed))
        self.store.clean(feed).append_stream(
            clean(self.store.raw(feed).read_appends(), feed)
        )
        self.on_written(clean_table_name(feed))

    def trips(self) -> None:
        run_concurrently(self.store.spark, [partial(self.feed, feed) for feed in FEEDS])
        merge_stream(
            self.store,
            union_all(self.store.clean(feed).read_appends() for feed in FEEDS),
        )
        self.on_written(TRIPS)
        refresh_dimensions(self.store)
        for dimension in DERIVED_DIMENSIONS:
            self.on_written(dimension.table)

    def zones(self) -> None:
        log_lookup_csv(self.store, f"{self.landing}/{LOOKUP_FOLDER}", self.load_time)
        self.on_written(LOOKUP)
        lookup_loads_df = file_stream(self.store.spark, LOOKUP_LOAD_SCHEMA).parquet(
            as_glob_path(self.landing, LOOKUP_LOADS_FOLDER), recursiveFileLookup=True
        )
        log_lookup_loads(self.store, lookup_loads_df)
        update_locations(self.store, self.on_written)

    def facts(self) -> None:
        append_facts(self.store)
        self.on_written(FACT)
