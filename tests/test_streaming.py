"""Test that incremental jobs match a full rebuild regardless of batching, input order or replays."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
)
from tests.rows import (
    NOON,
    make_edge_case_rows,
    day,
    delete_last_commits,
    load,
    split_by_ingestion_time,
    split_randomly,
    make_trip,
)
from tripstrata.plans.trips import trips_union
from tripstrata.sources.layouts import TRIP_KEY, TRIP_SCHEMA
from tripstrata.sources.store import (
    CORRECTED_TRIPS,
    HOURLY_DEMAND,
    LOOKUP_LOADS,
    OUT_OF_WINDOW_TRIPS,
)
from tripstrata.statements import statement
from tripstrata.streaming import (
    bounded,
    corrections,
    facts,
    locations,
    periods,
    summaries,
    trips,
)

KEYS = ", ".join(TRIP_KEY)
ON_TIME = (
    "ingestion_timestamp BETWEEN pickup_datetime AND pickup_datetime + INTERVAL 60 DAY"
)


def run_batches_with_restarts(spark, job, folder, storage, batches):
    """Run the job per batch, simulating a crash after each, and return the result of a final run with no new input."""
    for batch in batches:
        job(spark, folder.deliver(**batch), storage)
        delete_last_commits(storage)
    return job(spark, str(folder.path), storage)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (trips.stream_silver_trips, "silver_trips"),
        (facts.stream_fact_trips, "fact_trips"),
        (summaries.stream_vendor_kpis, "vendor_kpis"),
        (corrections.trip_corrections_upsert, "corrected_trips"),
    ],
)
def test_batches_in_ingestion_order_match_full_rebuild(
    spark, folder, storage, job, name
):
    result_df = run_batches_with_restarts(
        spark,
        job,
        folder,
        storage,
        split_by_ingestion_time(make_edge_case_rows(), day(25), day(100)),
    )
    assert_matches_sql(result_df, str(folder.path), statement(name))


def test_deduplicated_trips_match_source_rows_and_are_append_only(
    spark, folder, storage
):
    first_batch, second_batch = split_randomly(make_edge_case_rows(), parts=2)
    before_df = trips.stream_silver_trips(spark, folder.deliver(**first_batch), storage)
    data_dir = folder.deliver(**second_batch)
    after_df = trips.stream_silver_trips(spark, data_dir, storage)
    assert_matches_sql(
        after_df.select(*TRIP_KEY),
        data_dir,
        f"SELECT {KEYS} FROM ({statement('silver_trips')})",
    )
    assert before_df.exceptAll(after_df).isEmpty()
    assert after_df.exceptAll(trips_union(spark, data_dir)).isEmpty()


def test_change_feed_is_streaming_view_and_ignores_source_rewrites(
    spark, folder, storage, store
):
    locations.zone_change_feed(
        spark, folder.deliver(loads=[load("1", day(1))]), storage
    )
    assert spark.table(locations.CHANGE_VIEW).isStreaming
    store.publish(
        LOOKUP_LOADS, store.read(LOOKUP_LOADS).withColumn("zone", F.upper("zone"))
    )
    changes_df = locations.zone_change_feed(
        spark, folder.deliver(loads=[load("2", day(2))]), storage
    )
    assert_same_rows(
        changes_df.select("location_id", "zone"), [("1", "Quay"), ("2", "Quay")]
    )


def test_borough_change_reassigns_historical_trips(spark, folder, storage):
    def ingest_and_count(**rows):
        return summaries.stream_borough_trips(spark, folder.deliver(**rows), storage)

    assert_same_rows(ingest_and_count(yellow=[make_trip(), make_trip(vendorid=2)]), [])
    assert_same_rows(
        ingest_and_count(loads=[load("1", day(1), "North")]), [("North", 2)]
    )
    assert_same_rows(
        ingest_and_count(loads=[load("1", day(2), "South")], fhv=[make_trip()]),
        [("South", 3)],
    )


def test_late_trip_rewrites_only_affected_hourly_demand_partition(
    spark, folder, storage, store
):
    summaries.stream_hourly_zone_demand(
        spark, folder.deliver(yellow=[make_trip(day(1)), make_trip(day(40))]), storage
    )
    february_files = store.table(HOURLY_DEMAND).read([202502]).inputFiles()
    counts_df = summaries.stream_hourly_zone_demand(
        spark, folder.deliver(fhv=[make_trip(day(1))]), storage
    )
    assert_same_rows(counts_df, [(1, day(1), 2), (1, day(40), 1)])
    assert store.table(HOURLY_DEMAND).read([202502]).inputFiles() == february_files


def test_late_row_merges_two_active_periods(spark, folder, storage):
    later_pickup = NOON + timedelta(minutes=30)
    data_dir = folder.deliver(yellow=[make_trip(NOON), make_trip(later_pickup)])
    assert periods.stream_vendor_active_periods(spark, data_dir, storage).count() == 2
    folder.deliver(yellow=[make_trip(NOON + timedelta(minutes=1), fare_amount=None)])
    merged_df = periods.stream_vendor_active_periods(spark, data_dir, storage)
    assert_same_rows(merged_df, [("yellow", 1, NOON, later_pickup, 3)])


def test_bounded_dedup_keeps_on_time_trips_and_quarantines_out_of_window_rows(
    spark, folder, storage, store
):
    batches = split_by_ingestion_time(make_edge_case_rows(), day(25), day(100))
    deduplicated_df = run_batches_with_restarts(
        spark, bounded.stream_dedup_bounded_state, folder, storage, batches
    )
    data_dir = str(folder.path)
    valid_sql = statement("trips_union")
    keys_sql = f"SELECT DISTINCT {KEYS} FROM ({valid_sql}) WHERE {ON_TIME}"
    assert_matches_sql(deduplicated_df.select(*TRIP_KEY), data_dir, keys_sql)
    on_time_rows = run_sql(data_dir, f"FROM ({valid_sql}) WHERE {ON_TIME}")
    assert set(map(repr, to_sorted_tuples(deduplicated_df))) <= set(
        map(repr, to_sorted_tuples(on_time_rows))
    )
    out_of_window_df = store.sink(OUT_OF_WINDOW_TRIPS, TRIP_SCHEMA).read()
    assert_matches_sql(
        out_of_window_df, data_dir, f"FROM ({valid_sql}) WHERE NOT ({ON_TIME})"
    )


def test_dedup_state_stays_bounded_for_six_month_backlog(
    spark, folder, storage, monkeypatch
):
    key_counts = []
    original_dedup = trips.first_sightings

    def count_keys(batch_df, seen_df, keys, *args):
        key_counts.append(
            batch_df.select(*keys).union(seen_df.select(*keys)).distinct().count()
        )
        if len(key_counts) == 3:
            raise InterruptedError("stopped between slices")
        return original_dedup(batch_df, seen_df, keys, *args)

    monkeypatch.setattr(trips, "first_sightings", count_keys)
    fhv_trips = [
        make_trip(day(day_number), landed_at=day(day_number + delay))
        for day_number in range(180)
        for delay in (1, 9, 40)
    ]
    with pytest.raises(Exception, match="stopped between slices"):
        bounded.stream_dedup_bounded_state(
            spark, folder.deliver(fhv=fhv_trips), storage
        )
    deduplicated_df = bounded.stream_dedup_bounded_state(
        spark, str(folder.path), storage
    )
    assert_same_rows(
        deduplicated_df.select("pickup_datetime", "ingestion_timestamp"),
        [(day(n), day(n + 1)) for n in range(180)],
    )
    assert max(key_counts) <= 40 + bounded.SLICE_DAYS


def test_row_at_lateness_threshold_and_backdated_file_are_written_once(
    spark, folder, storage
):
    def restart_and_get_pickups(**rows):
        delete_last_commits(storage)
        return bounded.stream_dedup_bounded_state(
            spark, folder.deliver(**rows), storage
        ).select("pickup_datetime")

    restart_and_get_pickups(
        fhv=[
            make_trip(day(100), landed_at=day(100)),
            make_trip(day(9000), landed_at=day(100)),
        ]
    )
    assert_same_rows(
        restart_and_get_pickups(fhv=[make_trip(day(40), landed_at=day(100))]),
        [(day(100),), (day(40),)],
    )
    for _ in range(2):
        assert_same_rows(
            restart_and_get_pickups(green=[make_trip(day(1), landed_at=day(35))]),
            [(day(100),), (day(40),), (day(1),)],
        )


def test_late_correction_rewrites_only_affected_pickup_date_partition(
    spark, folder, storage, store
):
    data_dir = folder.deliver(
        yellow=[make_trip(day(1)), make_trip(day(2), ratecodeid=None)]
    )
    corrections.trip_corrections_upsert(spark, data_dir, storage)
    files_before = set(store.read(CORRECTED_TRIPS).inputFiles())
    stale_correction = make_trip(
        day(2), fare_amount=7.0, ratecodeid=2.0, landed_at=day(3)
    )
    result_df = corrections.trip_corrections_upsert(
        spark, folder.deliver(green=[stale_correction]), storage
    )
    assert_same_rows(
        result_df.select("fare_amount", "ratecode_id"), [(10.0, 1), (10.0, 2)]
    )
    assert [
        "partition=20250102" in path
        for path in files_before ^ set(result_df.inputFiles())
    ] == [True, True]
