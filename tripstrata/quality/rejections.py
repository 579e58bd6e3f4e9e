"""Quarantine invalid rows and reconcile row counts between the raw feeds and the fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label
from tripstrata.operators.joins import union_all
from tripstrata.plans.trips import (
    clean_feeds,
    union_with_validity_flag,
    merge,
    rejection_rules,
    validity_condition,
)
from tripstrata.sources.dataset import read_feeds, read_feeds_with_source_schema
from tripstrata.sources.feeds import Feed
from tripstrata.sources.store import QUARANTINE, Store


def rejected_rows(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the invalid rows with all raw columns, the feed name and every applicable rejection reason.

    Timestamp column names are standardized across feeds. A raw ``trip_type`` column is renamed to
    ``raw_trip_type``, because ``trip_type`` identifies the feed everywhere else.
    """
    return union_all(
        (_with_rejection_reasons(raw, feed) for feed, raw in feeds.items()), pad=True
    )


def _with_rejection_reasons(raw: DataFrame, feed: Feed) -> DataFrame:
    reasons = [
        F.when(F.expr(rule), reason) for reason, rule in rejection_rules(feed).items()
    ]
    column_renames = {
        feed.pickup_column: "pickup_datetime",
        feed.dropoff_column: "dropoff_datetime",
        "trip_type": "raw_trip_type",
    }
    return (
        raw.filter(f"NOT ({validity_condition(feed)})")
        .withColumn("reasons", F.concat_ws(",", *reasons))
        .withColumnsRenamed(column_renames)
        .withColumn("trip_type", F.lit(feed.name))
    )


def reconcile_row_counts(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rejected, duplicate and kept rows per feed and pickup month, with fare totals.

    Valid rows and deduplicated trips are counted per distinct fare, and duplicates are the difference.
    Subtracting sums instead would let one NaN or very large kept fare corrupt the duplicate total.
    """
    group_exprs = [
        "trip_type",
        "trunc(date(pickup_datetime), 'month') AS month",
        "fare_amount",
    ]
    flagged_rows = union_with_validity_flag(feeds).selectExpr(
        *group_exprs, "NOT is_valid AS rejected", "is_valid AS valid"
    )
    trips = merge(clean_feeds(feeds), ["trip_type", "fare_amount"]).selectExpr(
        *group_exprs, "true AS kept"
    )
    counts_by_fare = (
        union_all([flagged_rows, trips], pad=True)
        .groupBy("trip_type", "month", "fare_amount")
        .agg(
            *[
                F.count_if(status).alias(status)
                for status in ("rejected", "valid", "kept")
            ]
        )
    )
    return counts_by_fare.groupBy(
        "trip_type", month_label("month").alias("pickup_month")
    ).agg(
        F.expr("sum(rejected + valid) AS raw_rows"),
        F.expr("sum(rejected) AS rejected_rows"),
        F.expr("sum(valid - kept) AS duplicate_rows"),
        F.expr("sum(kept) AS kept_rows"),
        F.expr("nvl(sum(fare_amount * nullif(kept, 0)), 0) AS kept_fare"),
        F.expr("nvl(sum(fare_amount * nullif(valid - kept, 0)), 0) AS duplicate_fare"),
    )


def rejected_trips_quarantine(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Quarantine full invalid rows in ``silver.rejected_trips`` and return the details suppliers need to fix them."""
    rejected = rejected_rows(read_feeds_with_source_schema(spark, data_dir))
    quarantined = Store(spark, storage).publish(QUARANTINE, rejected)
    return quarantined.select(
        "trip_type",
        "source_file",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "fare_amount",
        "trip_distance",
        "reasons",
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the landing layer and the fact table."""
    return reconcile_row_counts(read_feeds(spark, data_dir))
