"""Backfills of individual pickup-month partitions (yyyyMM integers) of the stored fact table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.predicates import any_of
from tripstrata.plans.facts import build_unchecked_fact_rows
from tripstrata.sources.store import FACT, TRIPS, Store
from tripstrata.streaming.facts import update_gold


def pickup_in_months(months: Collection[int]) -> Column:
    """Build a filter for pickups in the given months, using ranges to allow Parquet predicate pushdown."""
    pickup = F.col("pickup_datetime")
    month_starts = [
        F.lit(f"{month // 100:04}-{month % 100}").cast("timestamp_ntz")
        for month in months
    ]
    return any_of(
        (pickup >= start) & (pickup < start + F.expr("INTERVAL 1 MONTH"))
        for start in month_starts
    )


def backfill_months(store: Store, trips: DataFrame, months: Collection[int]) -> None:
    """Overwrite the fact partitions for the given pickup months with rows built from the merged ``trips``.

    The backfill is idempotent and leaves the files of other partitions untouched. The pickup time
    is part of the trip key, so the filter is applied before any deduplication.
    """
    store.table(FACT).replace(
        build_unchecked_fact_rows(trips.filter(pickup_in_months(months))),
        partitions=months,
    )


def backfill_lakehouse(store: Store, months: Collection[int]) -> None:
    """Rebuild the given months of a lakehouse's fact table from its own merged trips."""
    # Process pending trips first; appending them after the backfill would create duplicate fact rows.
    update_gold(store)
    backfill_months(store, store.table(TRIPS).read(months), months)
