"""Test cleaning, deduplication and star schema rules on hand-written rows."""

from datetime import datetime

from tests.compare import assert_same_rows
from tests.rows import INGESTION_TIME, NAN, NOON, day, load, make_trip
from tripstrata.plans.dimensions import dim_datetime, dim_ratecode, dim_vendor
from tripstrata.plans.facts import fact_trips, trip_star_view
from tripstrata.plans.trips import read_trips, trips_union
from tripstrata.quality.rejections import rejected_trips_quarantine
from tripstrata.sources.store import QUARANTINE


def test_metered_validation_accepts_zero_fare_distance_and_duration(spark, folder):
    rows = [
        make_trip(vendorid=1, fare_amount=0.0, trip_distance=0.0, minutes=0),
        make_trip(vendorid=2, fare_amount=-0.01),
        make_trip(vendorid=3, trip_distance=None),
        make_trip(vendorid=4, minutes=-1 / 60),
        make_trip(vendorid=5, pickup=None),
    ]
    valid_df = trips_union(spark, folder.deliver(yellow=rows, green=rows))
    assert_same_rows(
        valid_df.select("trip_type", "vendor_id"), [("yellow", 1), ("green", 1)]
    )


def test_nan_fare_is_kept_when_file_statistics_show_only_negative_fares(spark, folder):
    data_dir = folder.deliver(
        yellow=[make_trip(fare_amount=-5.0), make_trip(fare_amount=NAN)]
    )
    assert_same_rows(trips_union(spark, data_dir).select("fare_amount"), [(NAN,)])


def test_fhv_trips_require_positive_duration_allow_null_zone_and_are_null_padded(
    spark, folder
):
    data_dir = folder.deliver(
        fhv=[make_trip(minutes=0), make_trip(minutes=60, pulocationid=None)]
    )
    expected_row = (
        None,
        NOON,
        NOON.replace(hour=13),
        None,
        2,
        None,
        None,
        None,
        None,
        INGESTION_TIME,
        None,
        "fhv",
    )
    assert_same_rows(trips_union(spark, data_dir), [expected_row])


def test_code_casts_truncate_toward_zero_and_return_null_for_invalid_values(
    spark, folder
):
    row = make_trip(
        passenger_count=1.9, ratecodeid=NAN, dolocationid=2**31, vendorid=-7
    )
    valid_df = trips_union(spark, folder.deliver(yellow=[row]))
    converted_df = valid_df.select(
        "passenger_count", "ratecode_id", "dropoff_location_id", "vendor_id"
    )
    assert_same_rows(converted_df, [(1, None, None, -7)])


def test_dedup_keeps_earliest_ingested_valid_row_intact(spark, folder):
    data_dir = folder.deliver(
        yellow=[
            make_trip(landed_at=day(30), fare_amount=-10.0),
            make_trip(landed_at=day(50), fare_amount=1.0, dolocationid=1),
        ],
        green=[
            make_trip(
                landed_at=day(40), fare_amount=99.0, dolocationid=9, total_amount=None
            )
        ],
    )
    trips_df = read_trips(spark, data_dir)
    result_df = trips_df.select(
        "trip_type", "fare_amount", "dropoff_location_id", "total_amount"
    )
    assert_same_rows(result_df, [("green", 99.0, 9, None)])


def test_deduplicates_fhv_trips_with_same_timestamps_and_null_pickup_zone(
    spark, folder
):
    fhv_trips = [
        make_trip(pulocationid=None, dolocationid=zone) for zone in (5, None, 4)
    ]
    trips_df = read_trips(spark, folder.deliver(fhv=fhv_trips))
    assert_same_rows(trips_df.select("dropoff_location_id"), [(None,)])


def test_dimensions_label_observed_codes(spark, folder):
    end_of_day = datetime(2025, 1, 15, 23, 59, 59)
    rows = [
        make_trip(end_of_day, vendorid=7, ratecodeid=2.0),
        make_trip(end_of_day, vendorid=7, ratecodeid=6.0, landed_at=day(99)),
        make_trip(vendorid=5, ratecodeid=99.0),
        make_trip(vendorid=None, ratecodeid=None),
    ]
    data_dir = folder.deliver(yellow=rows)
    assert_same_rows(dim_vendor(spark, data_dir), [(7, "Helix"), (5, "Unknown")])
    assert_same_rows(
        dim_ratecode(spark, data_dir), [(2, "JFK Airport"), (99, "Unknown")]
    )
    assert_same_rows(dim_datetime(spark, data_dir), [(20250115, 15, 1, 2025, "Wed")])


def test_non_canonical_zone_ids_do_not_match_or_fan_out_joins(spark, folder, caplog):
    loads = [
        load(zone_id, day(1), zone=zone_id)
        for zone_id in ("1", "01", " 1", "1.0", "02", "N/A")
    ]
    data_dir = folder.deliver(
        yellow=[make_trip(pulocationid=1, dolocationid=2)], loads=loads
    )
    assert_same_rows(
        trip_star_view(spark, data_dir).select("pickup_zone", "dropoff_zone"),
        [("1", None)],
    )
    with caplog.at_level("INFO", logger="tripstrata"):
        assert fact_trips(spark, data_dir).count() == 1
    assert caplog.messages == [
        "1 new fact rows have a dropoff_location_id that its dimension lacks"
    ]


def test_quarantine_keeps_all_raw_columns_and_all_reasons(
    spark, folder, storage, store
):
    invalid_trip = make_trip(
        fare_amount=None, trip_distance=-1.0, minutes=-5, tip_amount=3.0, trip_type=2
    )
    rejected_trips_quarantine(
        spark, folder.deliver(green=[invalid_trip, make_trip()]), storage
    )
    assert_same_rows(
        store.read(QUARANTINE).select(
            "trip_type", "raw_trip_type", "tip_amount", "reasons"
        ),
        [("green", 2, 3.0, "missing_fare,negative_distance,bad_time_order")],
    )
