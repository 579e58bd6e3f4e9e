"""Estimate the effective standard tariff: base fare, price per mile and price per minute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.codes import STANDARD_RATE
from tripstrata.functions.measures import trip_count, trip_minutes
from tripstrata.plans.trips import read_trips

MAX_FARE = 1000
MAX_MILES = 100
MIN_MINUTES, MAX_MINUTES = 1, 180

# Distance and duration are treated as collinear when 1 - r^2 is at or below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def is_plausible() -> Column:
    """Match trips with a plausible distance and duration. Requires a ``minutes`` column."""
    miles = F.col("trip_distance")
    return (
        (miles > 0)
        & (miles <= MAX_MILES)
        & F.col("minutes").between(MIN_MINUTES, MAX_MINUTES)
    )


def fit_tariffs(trips: DataFrame, groups: Sequence[str] = ("trip_type",)) -> DataFrame:
    """Return the least-squares tariff and its RMSE per group, fitted on plausible standard-rate trips.

    With two features the normal equations have a closed form in means and covariances, so all groups
    are fitted in one aggregation. The results are null where the solution is not unique.
    """
    training = (
        trips.withColumn("minutes", trip_minutes())
        .filter(is_plausible())
        .filter(f"ratecode_id = {STANDARD_RATE} AND fare_amount <= {MAX_FARE}")
        .selectExpr(*groups, "trip_distance AS d", "minutes AS m", "fare_amount AS f")
    )
    moments = training.groupBy(*groups).agg(
        trip_count(),
        *[F.expr(f"avg({name}) AS mean_{name}") for name in "dmf"],
        *[
            F.expr(f"covar_pop({a}, {b}) AS {a}{b}")
            for a, b in ("dd", "mm", "ff", "dm", "df", "mf")
        ],
    )
    determinant = f"if(dd * mm - dm * dm > {_COLLINEARITY_TOLERANCE} * dd * mm, dd * mm - dm * dm, NULL)"
    coefficients = moments.selectExpr(
        "*",
        f"(df * mm - mf * dm) / {determinant} AS per_mile",
        f"(mf * dd - df * dm) / {determinant} AS per_minute",
    )
    return coefficients.selectExpr(
        *groups,
        "trip_count",
        "mean_f - per_mile * mean_d - per_minute * mean_m AS base_fare",
        "per_mile",
        "per_minute",
        "sqrt(abs(ff - per_mile * df - per_minute * mf)) AS rmse",
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effective standard tariff of each metered service."""
    return fit_tariffs(read_trips(spark, data_dir))
