"""Breakdown of fares and additional charges by payment type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.measures import pickup_month, trip_count
from tripstrata.operators.dedup import deduplicate_by_key
from tripstrata.operators.joins import union_all
from tripstrata.plans.trips import DEDUP_ORDER, clean
from tripstrata.sources.dataset import read_feeds
from tripstrata.sources.feeds import FHV, Feed
from tripstrata.sources.layouts import TRIP_KEY_BY_TIME

# Metered feed columns that are not part of the trip schema, in tiebreak order.
PAYMENT_COLUMNS = (
    "payment_type",
    "extra",
    "tip_amount",
    "tolls_amount",
    "congestion_fee",
)

_CHARGE_COLUMNS = {
    "fares": "fare_amount",
    "extras": "extra",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "congestion_fees": "congestion_fee",
    "charged": "total_amount",
}


def aggregate_charges(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Sum each charge per metered service, month and payment type, treating nulls as 0.

    Trips use the standard deduplication, so the fares reconcile with the dashboard's revenue. This requires
    the for-hire rows too, since one of them may be the record kept for a trip with a null vendor.
    """
    cleaned_feeds = [
        clean(raw, feed, PAYMENT_COLUMNS if feed.metered else ())
        for feed, raw in feeds.items()
    ]
    return (
        deduplicate_by_key(
            union_all(cleaned_feeds, pad=True),
            TRIP_KEY_BY_TIME,
            (*DEDUP_ORDER, *PAYMENT_COLUMNS),
        )
        .filter(F.col("trip_type") != FHV.name)
        .groupBy("trip_type", pickup_month(), "payment_type")
        .agg(
            trip_count(),
            *[
                F.expr(f"nvl(sum({column}), 0) AS {name}")
                for name, column in _CHARGE_COLUMNS.items()
            ],
        )
    )


def charges_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fares, surcharges, tips, tolls and fees per service, month and payment type."""
    return aggregate_charges(read_feeds(spark, data_dir))
