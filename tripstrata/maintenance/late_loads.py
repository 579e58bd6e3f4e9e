"""Merging late-arriving lookup loads into the SCD Type 2 location history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.scd import END_AT, START_AT
from tripstrata.sources.feeds import LOAD_TIME, LOOKUP_LOAD_SCHEMA
from tripstrata.sources.layouts import ZONE_ATTRIBUTES
from tripstrata.sources.store import LOOKUP_LOADS, ZONE_HISTORY, Store
from tripstrata.streaming.locations import zone_feed

_VERSION_KEY = ["location_id", START_AT]
_VERSION_VALUES = (*ZONE_ATTRIBUTES, LOAD_TIME, END_AT)


def merge_loads(store: Store, loads: DataFrame) -> DataFrame:
    """Merge loads of any date into ``gold.dim_location_scd2`` and return the action taken for each version.

    All inserts, updates and deletes are applied atomically. The merge is idempotent: merging the same
    loads again leaves every version unchanged.
    """
    history = store.table(ZONE_HISTORY)
    before = history.read() if history.exists() else None
    store.table(LOOKUP_LOADS).append(loads.select(*LOOKUP_LOAD_SCHEMA.names))
    zone_feed(store).keep_history(history)
    after = history.read()
    return compare_histories(after.limit(0) if before is None else before, after)


def compare_histories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two histories, labelling each version with its ``action``. Deleted versions keep their old values."""
    old = before.select(*_VERSION_KEY, F.struct(*_VERSION_VALUES).alias("old"))
    new = after.select(*_VERSION_KEY, F.struct(*_VERSION_VALUES).alias("new"))
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        old.join(new, _VERSION_KEY, "full")
        .withColumn("shown", F.coalesce("new", "old"))
        .select(*_VERSION_KEY, action.alias("action"), "shown.*")
    )
