"""Models beat simple baselines on holdout trips, without data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.rows import day, make_trip
from tripstrata.models.duration import predicted_durations, trip_duration_model
from tripstrata.models.forecast import forecast_pickups, zone_demand_forecast
from tripstrata.models.market import fhv_revenue_estimate, market_size
from tripstrata.models.ratecodes import imputed_ratecodes, ratecode_imputation
from tripstrata.models.rhythms import zone_demand_clusters
from tripstrata.models.split import DEFAULT_CUTOFF, picked_up_before
from tripstrata.models.tariff import fare_model
from tripstrata.plans.trips import read_trips
from tripstrata.statements import statement

CUTOFF = pd.Timestamp(DEFAULT_CUTOFF)
CITY_DATASETS = pytest.mark.parametrize("data", ["small_city", "city"])
EDGE_CASE_DATASETS = pytest.mark.parametrize("data", ["awkward_city", "empty_city"])


def load_merged_trips(data_dir):
    trips = run_sql(data_dir, statement("silver_trips")).to_pandas()
    return trips.assign(
        minutes=(trips.dropoff_datetime - trips.pickup_datetime).dt.total_seconds() / 60
    )


def load_valid_trips(data_dir):
    return load_merged_trips(data_dir).query(
        "0 < trip_distance <= 100 and 1 <= minutes <= 180"
    )


def test_fare_model_recovers_exact_coefficients_and_returns_null_if_collinear(
    spark, folder
):
    def make_priced_trip(day_number, miles, minutes):
        return make_trip(
            day(day_number),
            minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
        )

    yellow = [
        make_priced_trip(1, 1.0, 4),
        make_priced_trip(2, 2.0, 20),
        make_priced_trip(3, 7.0, 15),
        make_priced_trip(4, 3.3, 9),
    ]
    green = [
        make_priced_trip(5, 1.1, 11),
        make_priced_trip(6, 2.2, 22),
        make_priced_trip(7, 3.3, 33),
    ]
    collinear_fit, exact_fit = to_sorted_tuples(
        fare_model(spark, folder.deliver(yellow=yellow, green=green))
    )
    assert collinear_fit == ("green", 3, None, None, None, None)
    assert exact_fit == pytest.approx(("yellow", 4, 3, 2.5, 0.5, 0), abs=1e-6)


@CITY_DATASETS
def test_duration_model_beats_linear_distance_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = load_valid_trips(data_dir)
    training = trips[trips.pickup_datetime < CUTOFF]
    holdout = trips[trips.pickup_datetime >= CUTOFF]
    coefficients = np.polyfit(training.trip_distance, training.minutes, 1)
    baseline_mae = np.abs(
        np.polyval(coefficients, holdout.trip_distance) - holdout.minutes
    ).mean()
    result = trip_duration_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(result.actual_minutes) == pytest.approx(sorted(holdout.minutes))
    assert (
        result.predicted_minutes - result.actual_minutes
    ).abs().mean() <= 0.7 * baseline_mae


@EDGE_CASE_DATASETS
def test_every_holdout_trip_gets_positive_finite_duration(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predicted = (
        trip_duration_model(spark, data_dir).toArrow().to_pandas().predicted_minutes
    )
    assert (
        len(predicted) == (load_valid_trips(data_dir).pickup_datetime >= CUTOFF).sum()
    )
    assert (np.isfinite(predicted) & (predicted > 0)).all()


@pytest.mark.parametrize("training_minutes", [[], [10], [1], [10, 10], [5, 20]])
def test_duration_model_handles_little_or_no_training_data(
    spark, folder, training_minutes
):
    training = [
        make_trip(day(1.1 * i), minutes) for i, minutes in enumerate(training_minutes)
    ]
    data_dir = folder.deliver(
        yellow=[*training, make_trip(day(100), trip_distance=1e-300, pulocationid=None)]
    )
    assert 0 < trip_duration_model(spark, data_dir).first().predicted_minutes < 1000


@CITY_DATASETS
def test_ratecode_imputation_beats_majority_class_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = ratecode_imputation(spark, data_dir).toArrow().to_pandas()
    labelled = result[result.ratecode_id.between(1, 6)]
    assert (labelled.pickup_datetime >= CUTOFF).all()
    assert (labelled.predicted_ratecode != labelled.ratecode_id).sum() <= 0.5 * (
        labelled.ratecode_id != 1
    ).sum()


@EDGE_CASE_DATASETS
def test_every_metered_trip_outside_training_set_gets_valid_ratecode(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    metered = load_merged_trips(data_dir).query("trip_type != 'fhv'")
    is_training = metered.ratecode_id.between(1, 6) & (metered.pickup_datetime < CUTOFF)
    predicted = (
        ratecode_imputation(spark, data_dir).toArrow().to_pandas().predicted_ratecode
    )
    assert len(predicted) == (~is_training).sum()
    assert predicted.between(1, 6).all()


def test_ratecode_imputation_is_empty_without_training_data(spark, folder):
    data_dir = folder.deliver(yellow=[make_trip(ratecodeid=99.0), make_trip(day(100))])
    assert ratecode_imputation(spark, data_dir).count() == 0


@pytest.mark.parametrize("data", ["small_city", "city", "awkward_city", "empty_city"])
def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = load_merged_trips(data_dir).dropna(subset="pickup_location_id")
    counts = (
        trips.groupby(["pickup_location_id", trips.pickup_datetime.dt.date])
        .size()
        .to_dict()
    )
    zones = set(trips[trips.pickup_datetime < CUTOFF].pickup_location_id)
    dates = [DEFAULT_CUTOFF + timedelta(days=offset) for offset in range(28)]
    rows = to_sorted_tuples(zone_demand_forecast(spark, data_dir))
    actuals = [
        (zone, pickup_date, counts.get((zone, pickup_date), 0))
        for zone in zones
        for pickup_date in dates
    ]
    assert sorted(row[:3] for row in rows) == sorted(actuals)

    model_error = naive_error = 0
    for zone, forecast_date, actual, predicted in rows:
        same_weekday = date(2025, 3, 25 + (forecast_date.day - 1) % 7)
        assert 0 <= predicted < np.inf
        model_error += (predicted - actual) ** 2
        naive_error += (counts.get((zone, same_weekday), 0) - actual) ** 2
    assert model_error <= 0.7 * naive_error


def test_forecast_uses_seasonal_naive_after_demand_shift(spark, folder):
    trips = [
        make_trip(day(day_number), pulocationid=1 if day_number < 50 else 2)
        for day_number in range(1, 120)
    ]
    forecast = zone_demand_forecast(spark, folder.deliver(fhv=trips))
    assert (
        forecast.count() == 56
        and forecast.where("predicted_trips <> actual_trips").isEmpty()
    )


def test_one_off_demand_spike_does_not_inflate_zone_forecast(spark, folder):
    uniform = random.Random(1).uniform
    steady_trips = [
        make_trip(day(uniform(-50, 119)), pulocationid=i % 20)
        for i in range(20 * 169 * 5)
    ]
    spike_trips = [make_trip(day(uniform(40, 41)), pulocationid=0) for _ in range(2000)]
    forecast = zone_demand_forecast(
        spark, folder.deliver(fhv=steady_trips + spike_trips)
    )
    predicted = [
        row[3] for row in to_sorted_tuples(forecast.where("pickup_location_id = 0"))
    ]
    assert predicted == pytest.approx([5] * 28, abs=1.5)


def test_forecast_uses_full_history_and_logs_selected_model(spark, small_city, caplog):
    trips = read_trips(spark, small_city, [])
    with caplog.at_level("INFO", "tripstrata"):
        full_history_total, from_december_total = (
            forecast_pickups(history, DEFAULT_CUTOFF)
            .agg(F.sum("predicted_trips"))
            .first()[0]
            for history in (
                trips,
                trips.where(
                    "NOT (year(pickup_datetime) = 2024 AND month(pickup_datetime) = 11)"
                ),
            )
        )
    assert full_history_total != pytest.approx(from_december_total, rel=1e-3)
    assert "forecasting with top_down" in caplog.text


def test_holdout_labels_do_not_leak_into_predictions(spark, small_city):
    trips = read_trips(spark, small_city)

    def overwrite_holdout(column, value):
        training_value = F.when(picked_up_before(DEFAULT_CUTOFF), F.col(column))
        return trips.withColumn(column, training_value.otherwise(value))

    dropoff_template = "pickup_datetime + INTERVAL {} MINUTES"
    cases = [
        (
            predicted_durations,
            "dropoff_datetime",
            dropoff_template,
            "predicted_minutes",
        ),
        (imputed_ratecodes, "ratecode_id", "{}", "predicted_ratecode"),
        (forecast_pickups, "pickup_location_id", "{}", "predicted_trips"),
    ]
    for model, column, template, prediction_col in cases:
        first, second = (
            model(overwrite_holdout(column, F.expr(template.format(n))), DEFAULT_CUTOFF)
            for n in (2, 5)
        )
        assert_same_rows(first.select(prediction_col), second.select(prediction_col))


@pytest.mark.parametrize("data", ["city", "awkward_city", "empty_city"])
def test_zones_are_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = load_merged_trips(data_dir)
    counts = pd.crosstab(trips.pickup_location_id, trips.pickup_datetime.dt.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        zone_demand_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("pickup_location_id")
    )
    assert list(result.pickup_location_id) == list(profiles.index)
    assert list(result.trip_count) == list(counts.sum(axis=1))
    assert result.cluster_id.nunique() == min(4, len(profiles.drop_duplicates()))
    assert (
        result.cluster_id
        == result.groupby("cluster_id").pickup_location_id.transform("min")
    ).all()
    centroids = profiles.groupby(result.cluster_id.to_numpy()).mean()
    for zone in result.itertuples():
        distances = ((centroids - profiles.loc[zone.pickup_location_id]) ** 2).sum(
            axis=1
        )
        assert zone.squared_distance == pytest.approx(distances[zone.cluster_id])
        assert zone.squared_distance <= distances.min() + 1e-9


@pytest.mark.parametrize("hours", [[8, 8, 20], [8] * 30 + [9, 10, 11, 12]])
def test_identical_hourly_profiles_share_cluster_and_no_cluster_is_empty(
    spark, folder, hours
):
    trips = [
        make_trip(datetime(2025, 1, 1 + offset, hour), pulocationid=zone)
        for zone, hour in enumerate(hours)
        for offset in range(20)
    ]
    rows = to_sorted_tuples(zone_demand_clusters(spark, folder.deliver(fhv=trips)))
    assert len({row[2] for row in rows}) == min(4, len(set(hours)))
    assert {cluster for zone, _, cluster, _ in rows if hours[zone] == 8} == {0}


def test_market_size_recovers_revenue_of_metered_trips_masked_as_fhv(spark, city):
    metered = read_trips(spark, city).where(
        "trip_type <> 'fhv' AND fare_amount <= 1000"
    )
    is_masked = F.expr("pmod(hash(pickup_datetime), 3) = 0")
    masked_cols = {
        name: F.when(~is_masked, F.col(name))
        for name in ("fare_amount", "trip_distance", "ratecode_id")
    }
    masked_trips = metered.withColumns(
        masked_cols | {"trip_type": F.when(is_masked, "fhv").otherwise("yellow")}
    )
    estimate = (
        market_size(masked_trips)
        .agg(F.sum("estimated_fhv_revenue"), F.sum("fhv_trips"))
        .first()
    )
    expected = metered.where(is_masked).agg(F.sum("fare_amount"), F.count("*")).first()
    assert estimate[1] == expected[1]
    assert estimate[0] == pytest.approx(expected[0], rel=0.03)


def test_fhv_revenue_is_finite_on_edge_cases_and_null_without_fares(
    spark, awkward_city, folder
):
    estimates = (
        fhv_revenue_estimate(spark, awkward_city)
        .toArrow()
        .to_pandas()
        .estimated_fhv_revenue
    )
    assert len(estimates) and (np.isfinite(estimates) & (estimates > 0)).all()
    no_fares_estimate = fhv_revenue_estimate(spark, folder.deliver(fhv=[make_trip()]))
    assert_same_rows(
        no_fares_estimate.select("fhv_trips", "estimated_fhv_revenue"), [(1, None)]
    )


def test_fhv_revenue_can_be_estimated_from_partial_month_or_single_trip(
    spark, city, folder
):
    partial_month = read_trips(spark, city).where(
        "date(pickup_datetime) BETWEEN '2025-01-15' AND '2025-01-31'"
    )
    [january] = market_size(partial_month).collect()
    assert (
        0 < january.estimated_fhv_revenue < np.inf and 0 < january.holdout_mae < np.inf
    )
    data_dir = folder.deliver(
        yellow=[make_trip(), make_trip(day(2), fare_amount=5000.0)], fhv=[make_trip()]
    )
    estimate = fhv_revenue_estimate(spark, data_dir)
    assert_same_rows(
        estimate.select("estimated_fhv_revenue", "excluded_trips"), [(10.0, 1)]
    )


def test_long_fhv_trip_estimates_match_long_metered_fares(spark, folder):
    metered = [
        make_trip(day(minutes // 5), minutes, fare_amount=float(minutes))
        for minutes in range(5, 250, 5)
    ]
    fhv_trips = [
        make_trip(day(1), 179),
        make_trip(day(40), 181),
        make_trip(day(70), 240),
    ]
    months = fhv_revenue_estimate(
        spark, folder.deliver(yellow=metered, fhv=fhv_trips)
    ).orderBy("pickup_month")
    assert [month.estimated_fhv_revenue for month in months.collect()] == pytest.approx(
        [179, 181, 240], rel=0.2
    )
