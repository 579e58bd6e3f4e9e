"""Integrity checks for the stored star schema, to run after repairs or before publishing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.operators.joins import union_all
from tripstrata.operators.scd import END_AT, START_AT
from tripstrata.plans.dimensions import DERIVED_DIMENSIONS
from tripstrata.plans.facts import build_unchecked_fact_rows
from tripstrata.plans.trips import stream_valid_rows
from tripstrata.session import run_concurrently
from tripstrata.sources.dataset import stream_lookup_loads
from tripstrata.sources.layouts import TRIP_KEY_BY_TIME
from tripstrata.sources.store import FACT, TRIPS, ZONE_HISTORY, ZONES, Store
from tripstrata.streaming.facts import update_gold
from tripstrata.streaming.ingest import log_lookup_loads
from tripstrata.streaming.locations import update_locations
from tripstrata.streaming.trips import merge_stream


def check_star_schema(store: Store) -> DataFrame:
    """Return the number of ``violations`` per table and rule; all are 0 after a successful run."""
    trips, fact, zones, history = map(store.read, (TRIPS, FACT, ZONES, ZONE_HISTORY))
    open_versions = history.filter(F.isnull(END_AT)).select(*zones.columns)
    violations = {
        (TRIPS, "unique_key"): _count_duplicate_rows(trips, *TRIP_KEY_BY_TIME),
        (FACT, "equals_merged_trips"): _count_unmatched_rows(
            fact, build_unchecked_fact_rows(trips)
        ),
        (ZONES, "unique_key"): _count_duplicate_rows(zones, "location_id"),
        (ZONES, "equals_open_versions"): _count_unmatched_rows(zones, open_versions),
        (ZONE_HISTORY, "versions_adjoin"): _check_version_intervals(history),
    }
    for dimension in DERIVED_DIMENSIONS:
        dimension_keys = store.read(dimension.table).select(dimension.key)
        fact_keys = fact.select(dimension.key).dropna().distinct()
        violations[dimension.table, "lists_each_fact_key_once"] = _count_unmatched_rows(
            dimension_keys, fact_keys
        )
    return union_all(
        df.selectExpr(
            f"'{table}' AS table_name",
            f"'{rule}' AS rule",
            "nvl(sum(faults), 0) AS violations",
        )
        for (table, rule), df in violations.items()
    )


def _count_duplicate_rows(df: DataFrame, *key_columns: str) -> DataFrame:
    return df.groupBy(*key_columns).agg(F.expr("count(*) - 1 AS faults"))


def _count_unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    signed_rows = union_all(
        [left.withColumn("_sign", F.lit(1)), right.withColumn("_sign", F.lit(-1))]
    )
    return signed_rows.groupBy(*left.columns).agg(F.expr("abs(sum(_sign)) AS faults"))


def _check_version_intervals(history: DataFrame) -> DataFrame:
    """Flag SCD2 intervals with gaps, overlaps or zero length. The last version, and no other, must be open."""
    next_start = F.lead(START_AT).over(
        Window.partitionBy("location_id").orderBy(START_AT)
    )
    is_violation = ~F.equal_null(END_AT, next_start) | F.equal_null(END_AT, START_AT)
    return history.select(is_violation.cast("int").alias("faults"))


def star_schema_checks(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Validate the star schema in ``storage`` without modifying it.

    If it does not exist yet, it is first built from ``data_dir`` using the daily pipeline steps.
    """
    store = Store(spark, storage)
    if not store.table(FACT).exists():
        log_lookup_loads(store, stream_lookup_loads(spark, data_dir))
        merge_trips = partial(merge_stream, store, stream_valid_rows(spark, data_dir))
        run_concurrently(spark, [merge_trips, partial(update_locations, store)])
        update_gold(store)
    return check_star_schema(store)
