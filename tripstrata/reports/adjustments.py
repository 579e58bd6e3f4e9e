"""Revenue impact of fare corrections and reversals. The dashboard ignores both, as it uses each trip's first record.

NaN and infinite fares are treated as 0 here, so that a single one cannot mask all adjustments.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label
from tripstrata.functions.measures import pickup_month, trip_count
from tripstrata.operators.joins import broadcast_if_small, join_null_safe, union_all
from tripstrata.operators.scd import START_AT
from tripstrata.plans.history import build_fare_versions
from tripstrata.plans.trips import conform_to_trip_schema, read_trips, read_valid_rows
from tripstrata.sources.dataset import read_feeds
from tripstrata.sources.feeds import METERED_FEEDS, Feed
from tripstrata.sources.layouts import TRIP_KEY_BY_TIME
from tripstrata.sources.scratch import materialize


def _finite_fare() -> Column:
    return F.expr("if(fare_amount < double('infinity'), fare_amount, 0)")


def compute_revenue_history(fare_versions: DataFrame) -> DataFrame:
    """Compute each pickup month's revenue as of each landing month that changed it."""
    trip_window = Window.partitionBy(*TRIP_KEY_BY_TIME).orderBy(START_AT)
    fare_delta = _finite_fare() - F.lag(_finite_fare(), default=0.0).over(trip_window)
    monthly_changes = (
        fare_versions.withColumn("change", fare_delta)
        .filter("version_no = 1 OR change <> 0")
        .groupBy(pickup_month(), month_label(START_AT).alias("landing_month"))
        .agg(
            F.expr("count_if(version_no = 1) AS new_trips"),
            F.expr("sum(if(version_no = 1, change, 0)) AS new_revenue"),
            F.expr("count_if(version_no > 1) AS corrections"),
            F.expr("sum(if(version_no > 1, change, 0)) AS corrected_by"),
        )
    )
    cumulative_window = Window.partitionBy("pickup_month").orderBy("landing_month")
    return monthly_changes.withColumn(
        "known_revenue",
        F.expr("sum(new_revenue + corrected_by)").over(cumulative_window),
    )


def net_revenue(trips: DataFrame, feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute metered revenue per month and vendor, both gross and net of reversed trips.

    A reversal is a raw row with a trip's key and its fare negated. Validation rejects that row, so
    the trip that it cancels stays in the star schema.
    """
    negative_fares = union_all(
        conform_to_trip_schema(feeds[feed].filter("fare_amount < 0"), feed)
        for feed in METERED_FEEDS
    )
    reversals = negative_fares.selectExpr(
        *TRIP_KEY_BY_TIME, "-fare_amount AS fare_amount", "true AS reversed"
    )
    reversals = broadcast_if_small(materialize(reversals.distinct(), "reversals"))
    metered_trips = trips.filter("fare_amount IS NOT NULL").withColumn(
        "fare", _finite_fare()
    )
    return (
        join_null_safe(
            metered_trips, reversals, [*TRIP_KEY_BY_TIME, "fare_amount"], "left"
        )
        .groupBy(pickup_month(), "vendor_id")
        .agg(
            trip_count(),
            F.expr("count(reversed) AS reversed_trips"),
            F.expr("sum(fare) AS gross_revenue"),
            F.expr("sum(if(reversed, 0, fare)) AS net_revenue"),
        )
    )


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving trips and fare corrections changed each month's initially reported revenue."""
    return compute_revenue_history(
        build_fare_versions(read_valid_rows(spark, data_dir, METERED_FEEDS))
    )


def revenue_net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the dashboard overstates revenue by including reversed trips."""
    return net_revenue(
        read_trips(spark, data_dir, ["fare_amount"]), read_feeds(spark, data_dir)
    )
