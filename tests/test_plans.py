"""Check the plan optimizations that keep jobs efficient at scale: scan pruning, partial aggregation, few shuffles."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import day, make_df, make_trip
from tripstrata.functions.clock import MAX_DAY_RANGES, epoch_day, in_day_ranges
from tripstrata.maintenance.backfill import pickup_in_months
from tripstrata.operators import dedup
from tripstrata.operators.tasks import ROWS_PER_TASK_SETTING
from tripstrata.plans.facts import fact_trips, trip_star_view
from tripstrata.plans.trips import (
    DEDUP_ORDER,
    merge_by_day,
    select_trip_columns,
    read_trips,
    read_valid_rows,
    silver_trips,
)
from tripstrata.quality.deliveries import delivery_audit
from tripstrata.quality.duplicates import duplicate_trip_groups
from tripstrata.reports.dashboard import (
    dashboard_refresh,
    revenue_by_vendor,
    top_routes,
    trips_by_month,
)
from tripstrata.reports.demand import zone_net_flow
from tripstrata.sources.layouts import TRIP_KEY
from tripstrata.sources.store import TRIPS
from tripstrata.streaming.corrections import reports_of_same_days
from tripstrata.streaming.facts import stream_fact_trips
from tripstrata.streaming.trips import (
    append_unseen_trips,
    stream_silver_trips,
    get_new_trips,
)


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {column for schema in schemas for column in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize("column", DEDUP_ORDER)
def test_column_pruning_preserves_dedup_result(spark, awkward_city, column):
    full_df = read_trips(spark, awkward_city)
    assert_same_rows(
        read_trips(spark, awkward_city, [column]),
        select_trip_columns(full_df, [column]),
    )


def test_dedup_partially_aggregates_before_single_shuffle(spark, small_city):
    plan = get_physical_plan(read_trips(spark, small_city))
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan.partition("Exchange")[2]


def test_trip_count_skips_tiebreak_columns_and_sort(spark, small_city):
    result = trips_by_month(spark, small_city)
    assert not {"landed_at", "dolocationid", "total_amount"} & get_scanned_columns(
        result
    )
    assert "Sort" not in get_physical_plan(result)


def test_top_routes_prunes_tiebreak_columns_after_dropoff_zone(spark, small_city):
    columns = get_scanned_columns(top_routes(spark, small_city))
    assert (
        "dolocationid" in columns
        and not {"total_amount", "ratecodeid", "passenger_count"} & columns
    )


def test_revenue_by_vendor_skips_fhv_feed(spark, small_city):
    assert "fhv_trips" not in get_physical_plan(revenue_by_vendor(spark, small_city))


def test_null_pickup_zone_filter_is_pushed_down(spark, small_city):
    plan = get_physical_plan(zone_net_flow(spark, small_city))
    assert len(re.findall(r"PushedFilters: .*IsNotNull\(pulocationid\)", plan)) == 3


def test_month_filter_is_pushed_down_to_every_scan(spark, small_city):
    plan = get_physical_plan(
        read_trips(spark, small_city).filter(pickup_in_months([202412]))
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*LessThan\(\w*pickup_datetime,2025-01-01", plan
            )
        )
        == 3
    )


def test_star_view_uses_broadcast_joins_and_scans_each_feed_once(
    spark, small_city, only_measured_broadcasts, written_plans
):
    plan = get_physical_plan(trip_star_view(spark, small_city))
    assert re.findall(r"(\w+Join) ", plan) == ["BroadcastHashJoin"] * 2
    assert "".join([plan, *written_plans]).count("yellow_trips.parquet") == 1


def test_fact_trips_broadcasts_all_five_dimension_joins(
    spark, small_city, only_measured_broadcasts, written_plans
):
    fact_trips(spark, small_city)
    assert re.findall(r"(\w+Join) ", written_plans[-1]) == ["BroadcastHashJoin"] * 5
    assert "".join(written_plans).count("yellow_trips.parquet") == 1


def test_dashboard_scans_each_feed_once_and_fact_table_twice(
    spark, small_city, written_plans
):
    dashboard_refresh(spark, small_city)
    scans = re.findall(r"FileScan .*", "".join(written_plans))
    assert [
        sum(table in scan for scan in scans)
        for table in ("yellow_trips.parquet", "/fact_trips/")
    ] == [1, 2]


def test_delivery_audit_scans_each_feed_twice(spark, small_city, written_plans):
    plan = get_physical_plan(delivery_audit(spark, small_city))
    scans = re.findall(r"FileScan .*", "".join([plan, *written_plans]))
    assert [
        sum(f"{feed}_trips.parquet" in scan for scan in scans)
        for feed in ("yellow", "green", "fhv")
    ] == [2] * 3


@pytest.mark.parametrize(
    ("most_hashes", "join"), [(5, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_sort_merge_join_is_used_only_if_duplicate_keys_exceed_partition_limit(
    spark,
    folder,
    only_measured_broadcasts,
    written_plans,
    monkeypatch,
    most_hashes,
    join,
):
    rows = [make_trip(day(i)) for i in range(40)]
    data_dir = folder.deliver(yellow=rows, green=rows[::2])
    expected = duplicate_trip_groups(spark, data_dir)
    monkeypatch.setattr(dedup, "MAX_BROADCAST_HASHES", most_hashes)
    assert_same_rows(duplicate_trip_groups(spark, data_dir), expected)
    assert expected.count() == 20 and set(
        re.findall(r"(\w+Join) ", written_plans[-1])
    ) == {join}


def test_delivery_audit_counts_keys_in_small_splits_and_uses_shuffled_hash_join(
    spark, folder, only_measured_broadcasts, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []
    original_materialize = dedup.materialize

    def spy_materialize(*args):
        split_sizes.append(spark.conf.get(conf_key))
        return original_materialize(*args)

    monkeypatch.setattr(dedup, "materialize", spy_materialize)
    monkeypatch.setattr(dedup, "MAX_BROADCAST_HASHES", 5)
    rows = [make_trip(day(i)) for i in range(40)]
    redelivered = [row | {"landed_at": day(90)} for row in rows[::2]]
    audit = delivery_audit(spark, folder.deliver(yellow=rows, green=redelivered))
    assert re.findall(r"(\w+Join) ", get_physical_plan(audit)) == ["ShuffledHashJoin"]
    assert split_sizes == ["16m"] and spark.conf.get(conf_key, None) is None
    assert_same_rows(
        audit.select("trip_type", "row_count", "seen_before_rows"),
        [("yellow", 40, 0), ("green", 20, 20)],
    )


def test_late_row_scans_only_same_day_keys_and_source_rows(
    spark, small_city, folder, storage, store
):
    silver_trips(spark, small_city, storage)
    late_df = read_valid_rows(spark, folder.deliver(fhv=[make_trip(day(15.5))]))
    day_filter_pattern = r"PushedFilters: .*OrEqual\(\w+,2025-01-15T00:00\).*LessThan\(\w*pickup_datetime,2025-01-16T00:00"
    [scan] = re.findall(
        r"FileScan .*/silver_trips/.*",
        get_physical_plan(get_new_trips(store.table(TRIPS), late_df, DEDUP_ORDER)),
    )
    assert re.search(day_filter_pattern, scan) and re.findall(
        r"partition=(\d+)", scan
    ) == ["202501"]
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == set(
        TRIP_KEY
    )
    assert (
        len(
            re.findall(
                day_filter_pattern,
                get_physical_plan(reports_of_same_days(small_city, late_df)),
            )
        )
        == 2
    )


@pytest.mark.parametrize("job", [silver_trips, stream_silver_trips])
def test_each_day_is_in_one_sorted_file_regardless_of_shuffle_partitions(
    spark, small_city, configure, job
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    days = []
    for path in job(spark, small_city).inputFiles():
        pickups = pq.read_table(path)["pickup_datetime"].to_pylist()
        assert pickups == sorted(pickups)
        days += {pickup.date() for pickup in pickups}
    assert len(days) == len(set(days))


def test_initial_load_deduplicates_and_partitions_trips_in_one_shuffle(
    spark, folder, store, configure, written_plans
):
    configure(ROWS_PER_TASK_SETTING, "50")
    rows = [make_trip(day(i / 8)) for i in range(200)]
    data_dir = folder.deliver(yellow=rows, green=rows[::3])
    append_unseen_trips(store, read_valid_rows(spark, data_dir))
    assert "".join(written_plans).count("Exchange") == 1
    assert_same_rows(store.read(TRIPS), read_trips(spark, data_dir))
    pickups_per_file = [
        pq.read_table(path)["pickup_datetime"].to_pylist()
        for path in store.read(TRIPS).inputFiles()
    ]
    days = [
        pickup_date
        for pickups in pickups_per_file
        for pickup_date in {pickup.date() for pickup in pickups}
    ]
    assert len(pickups_per_file) > 2 and len(days) == len(set(days))


def test_stream_writes_facts_without_shuffle(spark, folder, written_plans):
    facts = stream_fact_trips(
        spark, folder.deliver(yellow=[make_trip(day(1)), make_trip(day(40))])
    )
    assert not re.search(r"\bExchange", written_plans[-1])
    assert_same_rows(facts.select("date_key"), [(20250101,), (20250209,)])


@pytest.mark.parametrize("task_rows", ["60", "250", "100000"])
def test_merge_by_day_matches_global_dedup(spark, awkward_city, configure, task_rows):
    configure(ROWS_PER_TASK_SETTING, task_rows)
    assert_same_rows(
        merge_by_day(read_valid_rows(spark, awkward_city)),
        read_trips(spark, awkward_city),
    )


def test_merge_by_day_splits_skewed_day_and_aggregates_duplicates_before_shuffle(
    spark, folder, configure
):
    configure(ROWS_PER_TASK_SETTING, "100")
    skewed_rows = [make_trip(day(1 + i / 600)) for i in range(600)]
    trips = merge_by_day(
        read_valid_rows(
            spark, folder.deliver(yellow=skewed_rows + [make_trip(day(9))] * 500)
        )
    )
    assert "partial_min" in get_physical_plan(trips).rpartition("Exchange")[2]
    partition_sizes = [
        count for _, count in trips.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 601 and max(partition_sizes) < 200


def test_day_ranges_cover_all_requested_days_within_range_limit(spark):
    times = make_df(
        spark, [(day(i * 0.75),) for i in range(-30_000, 9000)], "time timestamp_ntz"
    )
    requested_days = [i**2 - 500 for i in range(150)]
    covered_df = (
        times.filter(in_day_ranges("time", requested_days))
        .select(epoch_day("time"))
        .distinct()
    )
    covered_days = {n for (n,) in covered_df.collect()}
    assert (
        set(requested_days) <= covered_days
        and sum(n - 1 not in covered_days for n in covered_days) == MAX_DAY_RANGES
    )
