"""Tests for fare corrections and reversals, using hand-written rows."""

from tests.compare import assert_same_rows
from tests.rows import NAN, day, make_trip
from tripstrata.reports.adjustments import revenue_as_known, revenue_net_of_reversals


def test_late_arriving_trips_and_corrections_update_as_of_revenue(spark, folder):
    february_rows = [
        make_trip(vendorid=1, fare_amount=10.0),
        make_trip(vendorid=2, fare_amount=NAN),
    ]
    march_rows = [
        make_trip(vendorid=vendor_id, fare_amount=7.0, landed_at=day(70))
        for vendor_id in (1, 2, 3)
    ]
    total_only_correction = make_trip(
        vendorid=3, fare_amount=7.0, total_amount=99.0, landed_at=day(100)
    )
    assert_same_rows(
        revenue_as_known(
            spark,
            folder.deliver(yellow=[*february_rows, *march_rows, total_only_correction]),
        ),
        [
            ("2025-01", "2025-02", 2, 10.0, 0, 0.0, 10.0),
            ("2025-01", "2025-03", 1, 7.0, 2, 4.0, 21.0),
        ],
    )


def test_reversal_requires_negated_fare_of_same_trip_and_applies_once(spark, folder):
    charges = [
        make_trip(vendorid=None),
        make_trip(vendorid=None, minutes=20),
        make_trip(vendorid=1),
    ]
    reversal_candidates = [
        *[make_trip(vendorid=None, fare_amount=-10.0)] * 2,
        make_trip(vendorid=1, fare_amount=-4.0),
    ]
    assert_same_rows(
        revenue_net_of_reversals(
            spark, folder.deliver(yellow=charges, green=reversal_candidates)
        ),
        [("2025-01", None, 2, 1, 20.0, 10.0), ("2025-01", 1, 1, 0, 10.0, 10.0)],
    )
