"""Multiplicative regression that predicts one trip measure from another, plus pickup time and zones."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import broadcast_if_small
from tripstrata.sources.layouts import ROUTE
from tripstrata.sources.scratch import materialize

# Pseudo-count of zero-residual trips that shrinks each zone effect towards zero.
ZONE_PRIOR_TRIPS = 8

_SIZE_BUCKETS_PER_LOG_UNIT = 20
_RIDGE_PENALTY = 1e-4
_HOURS = range(24)


@dataclass(frozen=True)
class TripRegression:
    """Model of ``log(target)`` as a quadratic in ``log(size)`` plus hour and zone effects.

    Training shuffles only aggregates: the curve is fitted to weighted means per size bucket and hour,
    and zone effects are mean residuals computed from per-route sums. Unseen zones have no effect.
    """

    curve: Column
    zone_effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame, target: str, size: str) -> "TripRegression":
        """Fit in two scans of materialized trips. ``target`` and ``size`` must be positive and finite."""
        training = trips.withColumn("_hour", F.hour("pickup_datetime"))
        curve = _fit_curve(training, target, size)

        residual = F.sum(F.log(target) - curve).alias("residual")
        routes = materialize(
            training.groupBy(*ROUTE).agg(F.count("*").alias("trips"), residual),
            "routes",
        )
        zone_effects = {}
        for zone_column in ROUTE:
            effect = F.expr(
                f"sum(residual) / (sum(trips) + {ZONE_PRIOR_TRIPS}) AS _effect"
            )
            effects = materialize(
                routes.groupBy(zone_column).agg(effect), "zone-effects"
            )
            zone_effects[zone_column] = broadcast_if_small(effects)
            routes = routes.join(
                zone_effects[zone_column], zone_column, "left"
            ).selectExpr(
                *ROUTE, "trips", "residual - trips * nvl(_effect, 0) AS residual"
            )
        return cls(curve, zone_effects)

    def predict(self, trips: DataFrame, name: str) -> DataFrame:
        """Add the predicted target as column ``name``. Predictions are always positive and finite."""
        scored = trips.withColumn("_hour", F.hour("pickup_datetime")).withColumn(
            "_log", self.curve
        )
        for zone_column, effects in self.zone_effects.items():
            adjusted = F.expr("_log + nvl(_effect, 0)")
            scored = (
                scored.join(effects, zone_column, "left")
                .withColumn("_log", adjusted)
                .drop("_effect")
            )
        return scored.select(*trips.columns, F.exp("_log").alias(name))


def _fit_curve(training: DataFrame, target: str, size: str) -> Column:
    size_bucket = F.floor(F.log(size) * _SIZE_BUCKETS_PER_LOG_UNIT).alias("band")
    bucket_stats = training.groupBy(size_bucket, "_hour").agg(
        F.expr(f"avg(ln({size})) AS x"),
        F.expr(f"avg(ln({target})) AS label"),
        F.expr("count(*) AS trips"),
    )
    bucket_stats = materialize(bucket_stats, "cells")
    min_x, max_x = bucket_stats.selectExpr("min(x)", "max(x)").first()
    if min_x is None:
        # With no training data, assume the target is proportional to the size.
        return F.log(size)

    features_sql = ", ".join(
        ["x", "x * x", *[f"double(_hour = {hour})" for hour in _HOURS]]
    )
    examples = bucket_stats.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )
    model = LinearRegression(
        weightCol="trips", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(examples)
    linear_coef, quadratic_coef, *hour_effects = model.coefficients.toArray().tolist()
    # Clamp to the training range because a quadratic extrapolates poorly.
    x = F.least(F.greatest(F.log(size), F.lit(min_x)), F.lit(max_x))
    return (
        model.intercept
        + linear_coef * x
        + quadratic_coef * x * x
        + F.lit(hour_effects)[F.col("_hour")]
    )
