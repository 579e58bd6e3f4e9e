"""Forecast daily pickups per zone four weeks ahead, using all prior history.

Zone-level daily counts are noisy, so the forecast is top-down: the citywide total is modelled as a
trend plus weekly seasonality, then allocated to zones by their historical share of each weekday.
"""

import logging
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.models.split import DEFAULT_CUTOFF, picked_up_before
from tripstrata.plans.trips import read_trips
from tripstrata.reports.demand import count_daily_pickups
from tripstrata.sources.scratch import materialize

logger = logging.getLogger(__name__)

HORIZON_DAYS = 28

# A day that differs from its weekday's median by this factor gets weight 0.5. The weight drops steeply
# beyond that, so outliers from events, outages and bad timestamps barely affect the fit.
HALF_WEIGHT_FACTOR = 1.5
_WEIGHT_STEEPNESS = 8

# Pseudo-count, in trips per weekday, that shrinks a zone's weekly seasonality towards the city's.
PATTERN_PRIOR_TRIPS = 25


def forecast_pickups(
    trips: DataFrame, cutoff: date, half_weight_factor: float = HALF_WEIGHT_FACTOR
) -> DataFrame:
    """Return actual and predicted pickups per zone for the four weeks from ``cutoff``.

    Two models are backtested on the four weeks before the cutoff: top-down and seasonal naive, which
    repeats the latest week and does better on very short or abruptly changing history. The model with
    the lower squared error is used. The selection and both errors are logged.
    """
    horizon = timedelta(days=HORIZON_DAYS)
    daily = materialize(
        count_daily_pickups(trips.filter(picked_up_before(cutoff + horizon))),
        "daily-pickups",
    )
    error_exprs = [
        f"nvl(sum(pow({name} - actual_trips, 2)), 0) AS {name}"
        for name in ("latest_week", "top_down")
    ]
    errors = (
        _build_forecasts(daily, cutoff - horizon, half_weight_factor)
        .selectExpr(*error_exprs)
        .first()
        .asDict()
    )
    best_model = min(errors, key=errors.get)
    logger.info(
        "forecasting with %s; squared errors on the last four weeks: %s",
        best_model,
        errors,
    )
    return _build_forecasts(daily, cutoff, half_weight_factor).select(
        "pickup_location_id",
        F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
        "actual_trips",
        F.col(best_model).alias("predicted_trips"),
    )


def _build_forecasts(
    daily: DataFrame, start: date, half_weight_factor: float
) -> DataFrame:
    """Build both forecasts per zone and ``day`` offset from ``start``, training only on earlier days."""
    days = daily.withColumn("day", F.date_diff("pickup_date", F.lit(start)))
    city_totals = materialize(
        _weighted_daily_totals(days.filter("day < 0"), half_weight_factor), "city-days"
    )
    city_weekdays, city_forecast = _fit_city_trend(city_totals)

    def build_sum_array(terms: list[str]) -> str:
        return f"array({', '.join(f'nvl(sum({term}), 0)' for term in terms)})"

    zone_stats = (
        days.join(city_totals.select("day", "weekday", "weight"), "day", "left")
        .groupBy("pickup_location_id")
        .agg(
            F.expr("min(day) < 0 AS is_known"),
            F.expr(f"sum(weight * trip_count) / {city_weekdays.sum() or 1}D AS share"),
            F.expr(
                build_sum_array(
                    [f"if(weekday = {n}, weight * trip_count, 0)" for n in range(7)]
                )
            ).alias("weekdays"),
            F.expr(
                build_sum_array([f"if(day = {n}, trip_count, 0)" for n in range(-7, 0)])
            ).alias("last_week"),
            F.expr(
                build_sum_array(
                    [f"if(day = {n}, trip_count, 0)" for n in range(HORIZON_DAYS)]
                )
            ).alias("outcomes"),
        )
    )
    day, share = F.col("day"), F.col("share")
    expected_trips = share * F.lit(city_weekdays)[day % 7]
    seasonal_factor = (F.col("weekdays")[day % 7] + PATTERN_PRIOR_TRIPS) / (
        expected_trips + PATTERN_PRIOR_TRIPS
    )
    return (
        zone_stats.filter("is_known")
        .selectExpr("*", "posexplode(outcomes) AS (day, actual_trips)")
        .withColumn("top_down", F.lit(city_forecast)[day] * share * seasonal_factor)
        .withColumn("latest_week", F.col("last_week")[day % 7].cast("double"))
    )


def _weighted_daily_totals(history: DataFrame, half_weight_factor: float) -> DataFrame:
    """Return the citywide ``total`` and regression ``weight`` for each ``day`` with trips.

    Bad timestamps create many dates with a single trip, so the medians weight each day by its trip
    count, capped at the trip-weighted median daily total.
    """
    totals = history.groupBy("day", F.expr("pmod(day, 7) AS weekday")).agg(
        F.sum("trip_count").alias("total")
    )
    weight_cap = totals.selectExpr(
        "nvl(ceil(percentile(total, 0.5, total)), 1)"
    ).first()[0]
    medians = totals.groupBy("weekday").agg(
        F.expr(f"percentile(total, 0.5, least(total, {weight_cap})) AS median")
    )
    deviation = F.log(half_weight_factor, F.col("total") / F.col("median"))
    return totals.join(medians, "weekday").withColumn(
        "weight", 1 / (1 + deviation**_WEIGHT_STEEPNESS)
    )


def _fit_city_trend(city_totals: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit weekday intercepts and a shared slope; return weighted weekday totals and the daily forecast."""
    terms = [
        F.expr(f"sum(weight * {term})")
        for term in ("1", "day", "total", "day * day", "day * total")
    ]
    moments = np.zeros((7, len(terms)))
    for weekday, *sums in city_totals.groupBy("weekday").agg(*terms).collect():
        moments[weekday] = sums
    weight, day, total, day_squared, day_times_total = moments.T
    mean_day, mean_total = (
        np.divide(sums, weight, out=np.zeros(7), where=weight > 0)
        for sums in (day, total)
    )
    slope = (day_times_total - mean_day * total).sum() / max(
        (day_squared - mean_day * day).sum(), 1
    )
    forecast_days = np.arange(HORIZON_DAYS).reshape(-1, 7)
    return (
        total,
        np.maximum(
            mean_total + (weight > 0) * slope * (forecast_days - mean_day), 0
        ).ravel(),
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each zone's daily pickups four weeks ahead and compare with actuals."""
    return forecast_pickups(read_trips(spark, data_dir, []), cutoff)
