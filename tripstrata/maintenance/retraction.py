"""Retract a bad source file from the merged trips table."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.predicates import any_of
from tripstrata.maintenance.backfill import backfill_lakehouse, pickup_in_months
from tripstrata.maintenance.daily_summary import catch_up_daily_summary
from tripstrata.operators.joins import broadcast_if_small, join_null_safe
from tripstrata.plans.dimensions import publish_dimensions, trip_codes
from tripstrata.plans.trips import clean_feeds, merge
from tripstrata.sources.feeds import FEEDS, LOAD_TIME, Feed
from tripstrata.sources.layouts import TRIP_KEY, TRIP_KEY_BY_TIME, TRIP_SCHEMA
from tripstrata.sources.scratch import materialize
from tripstrata.sources.store import (
    DAILY_ZONE_SUMMARY,
    RETRACTED_FILES,
    TRIP_CODES,
    TRIPS,
    Store,
)
from tripstrata.streaming.summaries import SUMMARIES


def retract_from_trips(
    store: Store, valid_rows: DataFrame, feed: Feed, source_file: str
) -> DataFrame:
    """Remove a file's trips from ``silver.silver_trips``, falling back to duplicates from other files.

    ``valid_rows`` must contain all valid rows with their ``source_file``. Only the file's keys are
    re-merged, and only changed month partitions are rewritten. Retracted files are recorded in the
    table metadata, so a later retraction does not restore their rows.

    Returns one row per deleted or replaced trip, or no rows if the file was already retracted.
    """
    table = store.table(TRIPS)
    already_retracted = [
        tuple(file) for file in json.loads(table.marks().get(RETRACTED_FILES, "[]"))
    ]
    retracted = sorted({*already_retracted, (feed.name, source_file)})

    file_keys = (
        valid_rows.filter(_is_from_file(feed.name, source_file))
        .select(*TRIP_KEY)
        .distinct()
    )
    affected_keys = broadcast_if_small(materialize(file_keys, "retracted-keys"))
    months = table.partitions_of(affected_keys)
    remaining = valid_rows.filter(
        pickup_in_months(months) & ~any_of(_is_from_file(*file) for file in retracted)
    )
    candidates = join_null_safe(
        remaining.drop("source_file"), affected_keys, TRIP_KEY_BY_TIME, "left_semi"
    )
    stored = join_null_safe(
        table.read(months), affected_keys, TRIP_KEY_BY_TIME, "left_semi"
    )
    compared = join_null_safe(
        _pack_as_struct(stored, "old"),
        _pack_as_struct(merge(candidates), "new"),
        TRIP_KEY_BY_TIME,
        "left",
    )
    changes = materialize(compared.filter("old IS DISTINCT FROM new"), "retraction")

    table.merge(changes, _apply_changes, {RETRACTED_FILES: json.dumps(retracted)})
    return changes.selectExpr(
        *TRIP_KEY,
        "if(new IS NULL, 'deleted', 'replaced') AS action",
        "old.fare_amount AS old_fare",
        "new.fare_amount AS new_fare",
        "new.trip_type AS new_trip_type",
        f"new.{LOAD_TIME} AS new_landed_at",
    )


def retract_from_lakehouse(store: Store, feed: Feed, source_file: str) -> DataFrame:
    """Retract a file from the merged trips, the star schema and all existing summary tables.

    The raw and cleaned tables retain the file's rows as an audit trail. After a partial failure,
    rerun to complete the retraction.
    """
    valid_rows = clean_feeds(
        {raw_feed: store.raw(raw_feed).read() for raw_feed in FEEDS},
        keep=["source_file"],
    )
    changes = retract_from_trips(store, valid_rows, feed, source_file)

    trips = store.table(TRIPS)
    backfill_lakehouse(
        store,
        trips.partitions_of(valid_rows.filter(_is_from_file(feed.name, source_file))),
    )
    publish_dimensions(store, store.publish(TRIP_CODES, trip_codes(trips.read())))
    for name, update in {
        **SUMMARIES,
        DAILY_ZONE_SUMMARY: catch_up_daily_summary,
    }.items():
        if store.table(name).exists():
            update(store)
    return changes


def _is_from_file(feed_name: str, source_file: str) -> Column:
    return (F.col("trip_type") == feed_name) & (F.col("source_file") == source_file)


def _pack_as_struct(trips: DataFrame, name: str) -> DataFrame:
    return trips.select(*TRIP_KEY, F.struct(*TRIP_SCHEMA.names).alias(name))


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    changed_keys = broadcast_if_small(changes.select(*TRIP_KEY))
    unchanged = join_null_safe(stored, changed_keys, TRIP_KEY_BY_TIME, "left_anti")
    return unchanged.unionByName(changes.filter("new IS NOT NULL").select("new.*"))
