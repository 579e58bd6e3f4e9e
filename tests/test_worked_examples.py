"""Test reports on small datasets against manually calculated results."""

from datetime import date, timedelta

from tests.compare import assert_same_rows
from tests.rows import NOON, day, load, make_trip
from tripstrata.quality.deliveries import late_arrival_report
from tripstrata.quality.duplicates import fhv_merge_loss
from tripstrata.reports.charges import charges_by_payment_type
from tripstrata.reports.demand import (
    daily_volume_anomalies,
    fhv_pickup_allocation,
    peak_concurrent_trips,
)
from tripstrata.reports.revenue import borough_restatement


def after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def test_peak_concurrency_includes_multi_day_trips_and_excludes_trips_at_dropoff_time(
    spark, folder
):
    yellow_trips = [
        make_trip(day(13), minutes=3 * 24 * 60),
        make_trip(NOON, 10),
        make_trip(after_noon(5), 10),
        make_trip(after_noon(10), 10),
        make_trip(after_noon(11), 0),
        make_trip(day(20), 0),
    ]
    assert_same_rows(
        peak_concurrent_trips(spark, folder.deliver(yellow=yellow_trips)),
        [
            (date(2025, 1, 13), 1, day(13)),
            (date(2025, 1, 15), 3, after_noon(5)),
            (date(2025, 1, 20), 0, day(20)),
        ],
    )


def test_flags_double_and_half_baseline_volume_after_four_active_weeks(spark, folder):
    def make_weekly_trips(vendor, counts):
        trip_args = [
            (day(1 + 7 * week), 1 + i)
            for week, count in enumerate(counts)
            for i in range(count)
        ]
        return [make_trip(*args, vendorid=vendor) for args in trip_args]

    feeds = {
        "yellow": make_weekly_trips(1, [1, 3, 2, 2, 4, 2]),
        "green": make_weekly_trips(2, [2, 2, 2, 2, 0, 9]),
        "fhv": make_weekly_trips(None, [2, 2, 2, 2, 1, 3]),
    }
    assert_same_rows(
        daily_volume_anomalies(spark, folder.deliver(**feeds)),
        [
            ("yellow", date(2025, 1, 29), 4, 2.0, "spike"),
            ("green", date(2025, 1, 29), 0, 2.0, "drop"),
            ("fhv", date(2025, 1, 29), 1, 2.0, "drop"),
        ],
    )


def test_allocates_fhv_trips_with_null_pickup_zone_proportionally_by_dropoff(
    spark, folder
):
    routes = [(1, 7), (1, 7), (2, 7), (2, None), (None, 7), (None, 9), (None, None)]
    fhv_trips = [
        make_trip(day(i), pulocationid=src, dolocationid=dst)
        for i, (src, dst) in enumerate(routes)
    ]
    allocation_df = fhv_pickup_allocation(
        spark, folder.deliver(fhv=fhv_trips, yellow=[make_trip(pulocationid=3)])
    )
    assert_same_rows(allocation_df, [(1, 2, 2 + 2 / 3 + 1), (2, 2, 2 + 1 / 3 + 1)])


def test_merge_loss_is_two_thirds_per_trip_in_three_way_key_collision(spark, folder):
    base_zone_pairs = [("B1", 5), (" b1 ", 5), ("B1", 6), ("", 5), (None, 5)]
    fhv_trips = [
        make_trip(dispatching_base_num=base, dolocationid=zone)
        for base, zone in base_zone_pairs
    ]
    fhv_trips += [
        make_trip(day(2), dispatching_base_num="B1"),
        make_trip(day(3), 0, dispatching_base_num="B2"),
    ]
    assert_same_rows(
        fhv_merge_loss(spark, folder.deliver(fhv=fhv_trips)),
        [("B1", 3, 2, 4 / 3), (None, 1, 1, 2 / 3)],
    )


def test_arrival_lag_counts_calendar_months_to_first_ingestion(spark, folder):
    ingestion_times = {1: [day(-40)], 2: [day(1), day(70)], 6: [day(31)], 7: [day(60)]}
    yellow_trips = [
        make_trip(day(0.9), vendorid=vendor, landed_at=time)
        for vendor, times in ingestion_times.items()
        for time in times
    ]
    assert_same_rows(
        late_arrival_report(spark, folder.deliver(yellow=yellow_trips)),
        [
            ("yellow", "2024-12", -1, 1, 0.25),
            ("yellow", "2024-12", 1, 2, 0.75),
            ("yellow", "2024-12", 3, 1, 1.0),
        ],
    )


def test_borough_change_restates_historical_trips(spark, folder):
    loads = [load("1", day(5), "North"), load("1", day(10), "South")]
    loads += [load("01", day(1), "West"), load("2", day(1), None)]
    yellow_trips = [
        make_trip(day(4)),
        make_trip(day(5)),
        make_trip(day(9.99), fare_amount=5.0),
        make_trip(day(10)),
    ]
    assert_same_rows(
        borough_restatement(
            spark,
            folder.deliver(loads, yellow=yellow_trips, fhv=[make_trip(pulocationid=2)]),
        ),
        [
            ("2025-01", "North", "South", 2, 15.0),
            ("2025-01", "South", "South", 1, 10.0),
            ("2025-01", None, None, 1, None),
        ],
    )


def test_all_charges_come_from_record_kept_by_dedup(spark, folder):
    yellow_trips = [
        make_trip(payment_type=2, tip_amount=1.0, extra=9.0),
        make_trip(payment_type=1, tip_amount=3.0, tolls_amount=-1.0),
        make_trip(day(2), congestion_fee=0.75),
        make_trip(day(3), vendorid=None, tip_amount=50.0),
    ]
    assert_same_rows(
        charges_by_payment_type(
            spark, folder.deliver(yellow=yellow_trips, fhv=[make_trip(day(3))])
        ),
        [
            ("yellow", "2025-01", 1, 1, 10.0, 0.0, 3.0, -1.0, 0.0, 12.0),
            ("yellow", "2025-01", None, 1, 10.0, 0.0, 0.0, 0.0, 0.75, 12.0),
        ],
    )
