"""Estimate total market revenue by imputing the fares that for-hire vehicle (FHV) trips do not report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.measures import pickup_month, trip_minutes
from tripstrata.models.regression import TripRegression
from tripstrata.plans.trips import read_trips
from tripstrata.sources.feeds import FHV
from tripstrata.sources.layouts import ROUTE, TRIP_KEY
from tripstrata.sources.scratch import materialize, release

HOLDOUT_MODULUS = 5

# Bucket durations on a log scale, which gives fewer than 100 buckets for any timestamps.
_DURATION_BUCKET_EXPR = "floor(2 * log2(minutes + 1)) AS band"


def market_size(
    trips: DataFrame, max_fare: float = 1000, curve_minutes: float = 180
) -> DataFrame:
    """Return metered revenue and estimated FHV revenue at metered rates for each month with FHV trips.

    The model uses only features common to both trip types: duration, zones and pickup time. A
    regression on trips of up to ``curve_minutes`` predicts a typical fare. Predictions are calibrated
    per duration bucket to the actual total of all metered trips, so an FHV trip recorded as lasting
    days is priced like metered trips of similar duration.

    Metered trips with a fare that is NaN or above ``max_fare`` are treated as invalid, excluded from
    training and counted as ``excluded_trips``. ``holdout_mae`` is the mean absolute error of the
    typical fare on a 20% holdout set. Estimates are null only if there are no metered trips to train on.
    """
    is_fhv = (F.col("trip_type") == FHV.name).alias("is_ride")
    is_holdout = (F.pmod(F.xxhash64(*TRIP_KEY), F.lit(HOLDOUT_MODULUS)) == 0).alias(
        "held_out"
    )
    model_input = materialize(
        trips.select(
            "pickup_datetime", trip_minutes(), *ROUTE, "fare_amount", is_fhv, is_holdout
        ),
        "market",
    )
    has_valid_fare = F.col("fare_amount") <= max_fare
    training = model_input.filter(has_valid_fare).filter(
        f"fare_amount > 0 AND minutes > 0 AND minutes <= {curve_minutes}"
    )
    holdout_predictions = _with_typical_fare(
        training.filter("held_out"), training.filter("NOT held_out")
    )
    holdout_mae = holdout_predictions.selectExpr(
        "avg(abs(fare_amount - typical))"
    ).first()[0]

    predictions = _with_typical_fare(model_input, training).selectExpr(
        "*", _DURATION_BUCKET_EXPR
    )
    buckets = predictions.filter(has_valid_fare).groupBy("band")
    scale_factors = buckets.agg(F.expr("sum(fare_amount) / sum(typical) AS scale"))
    mean_fare = F.lit(
        model_input.filter(has_valid_fare).selectExpr("avg(fare_amount)").first()[0]
    ).cast("double")
    unscaled = F.when(
        mean_fare.isNotNull() & (F.col("minutes") <= curve_minutes), F.col("typical")
    )
    estimate = F.coalesce(F.col("scale") * F.col("typical"), unscaled, mean_fare)
    monthly_revenue = (
        predictions.join(F.broadcast(scale_factors), "band", "left")
        .groupBy(pickup_month())
        .agg(
            F.count_if("is_ride").alias("fhv_trips"),
            F.sum(F.when(F.col("is_ride"), estimate)).alias("estimated_fhv_revenue"),
            F.expr("count_if(NOT is_ride) AS metered_trips"),
            F.expr("nvl(sum(nanvl(fare_amount, NULL)), 0) AS metered_revenue"),
            F.count_if(~has_valid_fare).alias("excluded_trips"),
        )
        .filter("fhv_trips > 0")
        .withColumn("market_revenue", F.expr("estimated_fhv_revenue + metered_revenue"))
        .withColumn(
            "fhv_share", F.try_divide("estimated_fhv_revenue", "market_revenue")
        )
        .withColumn("holdout_mae", F.lit(holdout_mae).cast("double"))
    )
    result = materialize(monthly_revenue, "market-months")
    release(model_input)
    return result


def _with_typical_fare(trips: DataFrame, training: DataFrame) -> DataFrame:
    return TripRegression.fit(training, target="fare_amount", size="minutes").predict(
        trips, "typical"
    )


def fhv_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly FHV revenue with a model trained on metered trips."""
    return market_size(
        read_trips(spark, data_dir, ["trip_type", "dropoff_location_id", "fare_amount"])
    )
