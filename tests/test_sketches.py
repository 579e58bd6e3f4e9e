"""Test that approximate aggregates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from tests.compare import run_sql, to_sorted_tuples
from tests.rows import delete_last_commits, make_trip
from tripstrata.reports.sketches import approx_distinct_trips, approx_fare_quantiles
from tripstrata.sources.layouts import ROUTE, TRIP_KEY
from tripstrata.statements import statement
from tripstrata.streaming.heavy_routes import MAX_TRACKED_ROUTES, approx_heavy_routes

ALL_DATASETS = pytest.mark.parametrize("data", ["city", "awkward_city", "empty_city"])


def extract_routes(rows):
    return [
        route
        for row in rows
        if None not in (route := tuple(row[name] for name in ROUTE))
    ]


def assert_heavy_routes(result_df, data_dir):
    exact_counts = Counter(
        extract_routes(run_sql(data_dir, statement("trips_union")).to_pylist())
    )
    total = exact_counts.total()
    rows = to_sorted_tuples(result_df)
    reported_routes = [row[:2] for row in rows]
    assert len(set(reported_routes)) == len(reported_routes)
    assert {
        route for route, count in exact_counts.items() if count >= total / 500
    } <= set(reported_routes)
    for src, dst, estimate, total_rows in rows:
        assert total_rows == total
        assert exact_counts[src, dst] >= total / 1000
        assert abs(estimate - exact_counts[src, dst]) <= total / 1000


@ALL_DATASETS
def test_fare_quantiles_are_observed_values_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""SELECT strftime(pickup_datetime, '%Y-%m'), pickup_location_id, list_sort(list(fare_amount))
              FROM ({statement("silver_trips")}) WHERE NOT isnan(fare_amount) GROUP BY ALL"""
    fares_by_group = {
        (month, zone): fares
        for month, zone, fares in to_sorted_tuples(run_sql(data_dir, sql))
    }
    rows = to_sorted_tuples(approx_fare_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(fares_by_group.keys())
    for month, zone, count, *estimates in rows:
        fares = fares_by_group[month, zone]
        assert count == len(fares) and estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            rank_errors = [
                abs(rank - q * count)
                for rank, fare in enumerate(fares, 1)
                if fare == estimate
            ]
            assert min(rank_errors) <= 0.005 * count + 1


@ALL_DATASETS
def test_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows_by_period = defaultdict(list)
    for row in run_sql(data_dir, statement("trips_union")).to_pylist():
        for period in (
            f"{row['pickup_datetime']:%Y-%m-%d}",
            f"{row['pickup_datetime']:%Y-%m}",
            "all",
        ):
            rows_by_period[period].append(row)
    estimates = to_sorted_tuples(approx_distinct_trips(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(rows_by_period)
    for period, valid_row_count, trip_count, route_count in estimates:
        rows = rows_by_period[period]
        keys = {tuple(row[name] for name in TRIP_KEY) for row in rows}
        assert valid_row_count == len(rows)
        assert trip_count == pytest.approx(len(keys), rel=0.05, abs=3)
        assert route_count == pytest.approx(
            len(set(extract_routes(rows))), rel=0.05, abs=3
        )


@ALL_DATASETS
def test_finds_heavy_routes(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_heavy_routes(approx_heavy_routes(spark, data_dir), data_dir)


def test_finds_heavy_routes_across_restarts_when_sketch_capacity_is_exceeded(
    spark, folder, storage
):
    for batch_index in range(2):
        rare_trips = [
            make_trip(pulocationid=10 + batch_index, dolocationid=zone)
            for zone in range(3 * MAX_TRACKED_ROUTES)
        ]
        frequent_trips = [make_trip(pulocationid=-1, dolocationid=-(2**31))] * 61
        infrequent_trips = [make_trip()] * 29
        data_dir = folder.deliver(fhv=frequent_trips + infrequent_trips + rare_trips)
        result_df = approx_heavy_routes(spark, data_dir, storage)
        assert_heavy_routes(result_df, data_dir)
        assert result_df.count() == 1
        delete_last_commits(storage)
