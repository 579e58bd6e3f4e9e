"""Maintenance jobs are idempotent and modify only the affected data."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import day, load, make_trip
from tripstrata.maintenance.backfill import backfill_months
from tripstrata.maintenance.compaction import compact, get_partition_file_stats
from tripstrata.maintenance.daily_summary import update_daily_summary
from tripstrata.maintenance.late_loads import merge_loads
from tripstrata.maintenance.retraction import retract_from_trips
from tripstrata.operators.tasks import ROWS_PER_TASK_SETTING
from tripstrata.plans.facts import build_unchecked_fact_rows
from tripstrata.plans.trips import merge, read_trips, read_valid_rows
from tripstrata.sources.dataset import read_lookup_loads
from tripstrata.sources.feeds import GREEN, YELLOW
from tripstrata.sources.store import DAILY_ZONE_SUMMARY, FACT, TRIPS
from tripstrata.streaming.trips import append_unseen_trips


def test_backfill_overwrites_only_target_partition(spark, folder, store):
    data_dir = folder.deliver(yellow=[make_trip(day(31.99)), make_trip(day(32))])
    store.publish(FACT, build_unchecked_fact_rows(read_trips(spark, data_dir)))
    february_files = store.table(FACT).read([202502]).inputFiles()
    folder.deliver(fhv=[make_trip(day(1)), make_trip(day(32)), make_trip(day(0.99))])
    for _ in range(2):
        backfill_months(store, read_trips(spark, data_dir), [202501])
        assert_same_rows(
            store.read(FACT).select("date_key"), [(20250101,), (20250131,), (20250201,)]
        )
        assert store.table(FACT).read([202502]).inputFiles() == february_files


def test_retraction_reports_deleted_and_replaced_trips(spark, folder, store):
    bad_trips = [
        make_trip(vendorid=vendor, source_file="bad") for vendor in (1, 2, 3, 4)
    ]
    other_trips = [
        make_trip(vendorid=2, fare_amount=11.0, landed_at=day(90)),
        make_trip(vendorid=3),
        make_trip(vendorid=4, landed_at=day(20)),
    ]
    data_dir = folder.deliver(
        yellow=bad_trips + other_trips, green=[make_trip(vendorid=5, source_file="bad")]
    )
    store.publish(TRIPS, read_trips(spark, data_dir))
    changes = retract_from_trips(
        store, read_valid_rows(spark, data_dir, keep=["source_file"]), YELLOW, "bad"
    )
    assert_same_rows(
        changes.select("vendor_id", "action", "old_fare", "new_fare", "new_landed_at"),
        [(1, "deleted", 10.0, None, None), (2, "replaced", 10.0, 11.0, day(90))],
    )


def test_retractions_match_rebuild_without_retracted_files(spark, awkward_city, store):
    deliveries = read_valid_rows(spark, awkward_city, keep=["source_file"])
    file_name = "2025-01_0.parquet"
    store.publish(TRIPS, read_trips(spark, awkward_city))
    assert not retract_from_trips(store, deliveries, GREEN, file_name).isEmpty()
    assert not retract_from_trips(store, deliveries, YELLOW, file_name).isEmpty()
    assert retract_from_trips(store, deliveries, GREEN, file_name).isEmpty()
    assert retract_from_trips(store, deliveries, GREEN, "never delivered").isEmpty()
    remaining = deliveries.filter(
        (F.col("source_file") != file_name) | (F.col("trip_type") == "fhv")
    )
    assert_same_rows(store.read(TRIPS), merge(remaining.drop("source_file")))


def test_daily_summary_updates_only_groups_with_new_trips(spark, folder, store):
    def run_batch(run_no, **feeds):
        append_unseen_trips(store, read_valid_rows(spark, folder.deliver(**feeds)))
        return update_daily_summary(store, run_no)

    run_batch(1, yellow=[make_trip(day(1)), make_trip(day(2)), make_trip(day(40))])
    february_files = store.table(DAILY_ZONE_SUMMARY).read([202502]).inputFiles()
    second_batch = {
        "green": [make_trip(day(1)), make_trip(day(2.5))],
        "fhv": [make_trip(day(3), pulocationid=None)],
    }
    expected = [
        (20250101, 1, 1, 10.0, 1, 1),
        (20250102, 1, 2, 20.0, 2, 2),
        (20250103, None, 1, None, None, 2),
        (20250209, 1, 1, 10.0, 1, 1),
    ]
    assert_same_rows(run_batch(2, **second_batch), expected)
    assert_same_rows(run_batch(3, **second_batch), expected)
    assert store.table(DAILY_ZONE_SUMMARY).read([202502]).inputFiles() == february_files


def test_late_load_inserts_updates_and_deletes_versions(spark, folder, store):
    def apply_loads(*loads):
        changes = merge_loads(
            store, read_lookup_loads(spark, folder.deliver(loads=loads))
        )
        return changes.select("location_id", "__start_at", "action", "__end_at")

    apply_loads(load("1", day(1)), load("1", day(9), zone="Pier"), load("2", day(1)))
    late_load = load("1", day(5), zone="Pier")
    assert_same_rows(
        apply_loads(late_load),
        [
            ("1", day(1), "updated", day(5)),
            ("1", day(5), "inserted", None),
            ("1", day(9), "deleted", None),
            ("2", day(1), "unchanged", None),
        ],
    )
    assert_same_rows(apply_loads(late_load).select("action"), [("unchanged",)] * 3)


def test_compaction_merges_small_files_into_one_sorted_file_and_preserves_rows(
    spark, folder, store
):
    for day_number in (20, 3, 11, 40):
        append_unseen_trips(
            store,
            read_valid_rows(spark, folder.deliver(fhv=[make_trip(day(day_number))])),
        )
    table = store.table(TRIPS)
    rows_before = to_sorted_tuples(table.read())
    february_files = table.read([202502]).inputFiles()
    assert compact(store, TRIPS) == [202501]
    assert compact(store, TRIPS) == []
    assert_same_rows(table.read(), rows_before)
    [january_file] = table.read([202501]).inputFiles()
    assert pq.read_table(january_file)["pickup_datetime"].to_pylist() == [
        day(3),
        day(11),
        day(20),
    ]
    assert table.read([202502]).inputFiles() == february_files
    assert (
        store.superseded_folders() == []
    ), "streams that start later still need the appended files"


def test_compaction_splits_large_partitions_to_target_size_and_preserves_duplicates(
    spark, small_city, store
):
    table = store.table(FACT)
    facts = build_unchecked_fact_rows(read_trips(spark, small_city)).filter(
        "date_key div 10000 = 2025"
    )
    for _ in range(6):
        table.append(facts)
    rows_before, (_, _, size) = (
        to_sorted_tuples(table.read()),
        get_partition_file_stats(table).filter("partition = 202501").first(),
    )
    size_options = {"target_bytes": size * 3 // 4, "small_bytes": size // 5}
    assert 202501 in compact(store, FACT, **size_options)
    assert compact(store, FACT, **size_options) == []
    assert all(
        file_count <= 2
        for _, file_count, _ in to_sorted_tuples(get_partition_file_stats(table))
    )
    assert_same_rows(table.read(), rows_before)


@pytest.mark.parametrize("file_count", [1, 3])
def test_compaction_bounds_rows_sorted_per_task_for_any_file_size(
    spark, store, configure, monkeypatch, file_count
):
    table = store.table(FACT)
    # Skew the data: half of the rows share one date key.
    df = spark.range(2000).selectExpr(
        "int(20250101 + if(id % 2 = 0, 14, id % 31)) AS date_key"
    )
    for _ in range(6):
        table.append(df)
    rows_before, (_, _, size) = (
        to_sorted_tuples(table.read()),
        get_partition_file_stats(table).first(),
    )
    max_partition_sizes = []
    original_sort = type(df).sortWithinPartitions

    def spy_sort(unsorted, *sort_cols):
        max_partition_sizes.append(
            max(
                count
                for _, count in unsorted.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
        )
        return original_sort(unsorted, *sort_cols)

    monkeypatch.setattr(type(df), "sortWithinPartitions", spy_sort)
    configure(ROWS_PER_TASK_SETTING, "1000")
    small_bytes = size // (2 * file_count) + 1
    assert compact(
        store, FACT, target_bytes=2 * small_bytes, small_bytes=small_bytes
    ) == [202501]
    assert max(max_partition_sizes) < 2000
    keys_per_file = sorted(
        pq.read_table(path)["date_key"].to_pylist()
        for path in table.read().inputFiles()
    )
    assert [(key,) for keys in keys_per_file for key in keys] == rows_before


def test_replace_files_preserves_rows_and_order_per_file(spark, store):
    table = store.table(FACT)
    key_ranges = [(20250101, 20250111), (20250111, 20250131), (20250201, 20250220)]
    table.replace_files(
        [
            spark.range(*bounds, numPartitions=3).toDF("date_key")
            for bounds in key_ranges
        ],
        [202501, 202502],
    )
    keys_per_file = sorted(
        pq.read_table(path)["date_key"].to_pylist()
        for path in table.read().inputFiles()
    )
    assert keys_per_file == [list(range(*bounds)) for bounds in key_ranges]
