"""Incremental gold layer load: refresh the derived dimensions, then append facts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.tasks import use_small_partitions
from tripstrata.plans.dimensions import publish_dimensions, trip_codes
from tripstrata.plans.facts import DimensionSnapshot, build_fact_rows, log_unmatched
from tripstrata.plans.locations import read_zones
from tripstrata.plans.trips import stream_valid_rows
from tripstrata.session import run_concurrently
from tripstrata.sources.store import FACT, TRIP_CODES, ZONES, Store
from tripstrata.sources.tables import CommitMetadata
from tripstrata.streaming.trips import merge_stream, new_trips

_UNMATCHED_KEYS_METRIC = "unmatched_keys"


def refresh_dimensions(store: Store) -> None:
    """Overwrite the vendor, date and rate code dimensions, reading only new trips.

    The distinct codes of earlier trips are persisted in the small ``silver.trip_codes`` table.
    """
    codes_table = store.table(TRIP_CODES)
    trips = new_trips(store).select("vendor_id", "pickup_datetime", "ratecode_id")
    codes_table.create_if_missing(trip_codes(trips).schema)

    def merge_codes(batch: DataFrame, marks: CommitMetadata) -> None:
        codes_table.merge(
            trip_codes(batch),
            lambda existing, new: existing.unionByName(new).distinct(),
            marks,
        )

    codes_table.apply_stream(trips, merge_codes)
    publish_dimensions(store, codes_table.read())


def append_facts(store: Store) -> None:
    """Append a fact row for each new merged trip, joining the stream to the stored dimensions.

    The trip files are already clustered by day, so each task converts a few of them to facts without a shuffle.
    """
    facts = build_fact_rows(
        new_trips(store), DimensionSnapshot.stored(store), _UNMATCHED_KEYS_METRIC
    )
    table = store.table(FACT)
    table.create_if_missing(facts.schema)
    with use_small_partitions(store.spark):
        progress_updates = table.apply_stream(
            facts, partial(table.append, arranged=True)
        )
    for progress in progress_updates:
        if _UNMATCHED_KEYS_METRIC in progress.observedMetrics:
            log_unmatched(progress.observedMetrics[_UNMATCHED_KEYS_METRIC].asDict())


def update_gold(store: Store) -> None:
    """Update the derived dimensions and then the fact table from the merged trips."""
    refresh_dimensions(store)
    append_facts(store)


def stream_fact_trips(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Merge new feed rows and append each new trip to ``gold.fact_trips``."""
    store = Store(spark, storage)
    merge_trips = partial(merge_stream, store, stream_valid_rows(spark, data_dir))
    run_concurrently(
        spark, [merge_trips, partial(store.publish, ZONES, read_zones(spark, data_dir))]
    )
    update_gold(store)
    return store.read(FACT)
