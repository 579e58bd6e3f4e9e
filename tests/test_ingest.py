"""Tests that files are ingested into the raw tables unchanged and exactly once."""

import os
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_tuples
from tests.rows import LandingFolder, make_feed_table, delete_last_commits, make_trip
from tripstrata.sources.feeds import LOAD_TIME, YELLOW
from tripstrata.sources.files import Folder
from tripstrata.sources.store import LOOKUP_LOADS, ZONES, unreadable_table_name
from tripstrata.streaming import ingest
from tripstrata.streaming.locations import update_locations


@pytest.fixture
def landing(tmp_path):
    return LandingFolder(tmp_path / "landing")


@pytest.fixture
def run(landing, store):
    """Provide a function that ingests new yellow files and returns the raw table with its evolved schema."""

    def ingest_new_files():
        ingest.ingest_trips(store, YELLOW, str(landing.path / "yellow"))
        return store.raw(YELLOW).read_evolved()

    return ingest_new_files


@pytest.mark.parametrize("data", ["awkward_city", "empty_city"])
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.ingest_yellow_files, "yellow_trips"),
        (ingest.ingest_green_files, "green_trips"),
        (ingest.ingest_fhv_files, "fhv_trips"),
    ],
)
def test_preserves_raw_rows_and_adds_load_time(spark, request, data, job, table):
    data_dir = request.getfixturevalue(data)
    raw_df = job(spark, data_dir)
    assert raw_df.dtypes[-1] == (LOAD_TIME, "timestamp")
    assert_matches_sql(
        raw_df.dropna(subset=LOAD_TIME).drop(LOAD_TIME),
        data_dir,
        f"SELECT * FROM {table}",
    )


def test_ingests_each_file_exactly_once_across_runs_and_crashes(spark, folder, storage):
    def ingest_and_read_vendors():
        return ingest.ingest_yellow_files(spark, str(folder.path), storage).select(
            "vendorid"
        )

    folder.deliver(yellow=[make_trip(vendorid=1), make_trip(vendorid=1)])
    assert_same_rows(ingest_and_read_vendors(), [(1,), (1,)])
    assert_same_rows(ingest_and_read_vendors(), [(1,), (1,)])
    delete_last_commits(storage)
    folder.deliver(yellow=[make_trip(vendorid=2)])
    assert_same_rows(ingest_and_read_vendors(), [(1,), (1,), (2,)])


def test_ingests_late_arriving_file_with_old_modification_time(spark, folder, storage):
    ingest.ingest_yellow_files(spark, folder.deliver(yellow=[make_trip()]), storage)
    late_file = folder.write(
        "yellow_trips.parquet", make_feed_table(YELLOW, [make_trip()])
    )
    os.utime(late_file, (1e9, 1e9))
    assert ingest.ingest_yellow_files(spark, str(folder.path), storage).count() == 2


def test_schema_evolution_handles_new_columns_and_case_changes(landing, run):
    old_table = make_feed_table(YELLOW, [make_trip(vendorid=1)]).drop_columns(
        "congestion_fee"
    )
    landing.write(
        "yellow",
        old_table.rename_columns([name.upper() for name in old_table.column_names]),
    )
    assert run().columns == [*old_table.column_names, LOAD_TIME]

    new_table = make_feed_table(YELLOW, [make_trip(vendorid=2, congestion_fee=0.75)])
    landing.write("yellow", new_table.append_column("Airport_Fee", pa.array([1.75])))
    raw_df = run()
    assert raw_df.columns == [*YELLOW.columns, "airport_fee", LOAD_TIME]
    fees_df = raw_df.select("vendorid", "congestion_fee", "airport_fee")
    assert_same_rows(fees_df, [(1, None, None), (2, 0.75, 1.75)])


def test_casts_source_types_to_declared_schema_and_adds_metadata_columns(
    landing, store, run
):
    source_table = pa.table(
        {
            "VendorID": pa.array([2], pa.int32()),
            "passenger_count": pa.array([3], pa.int64()),
        }
    )
    path = landing.write("yellow", source_table)
    run()
    raw_df = store.raw(YELLOW).read()
    actual_df = raw_df.selectExpr(
        "vendorid", "passenger_count", "source_file", "landed_at IS NOT NULL"
    )
    assert_same_rows(actual_df, [(2, 3.0, path.name, True)])


@pytest.mark.parametrize("runs", [1, 2])
def test_ingests_mismatched_column_types_without_data_loss(landing, run, runs):
    narrow_columns = {
        "vendorid": pa.array([1], pa.int32()),
        "passenger_count": [3],
        "toll": pa.array([2], pa.int16()),
    }
    wide_columns = {
        "vendorid": [2**40, 7],
        "passenger_count": [1.5, None],
        "toll": [4.0, 4.5],
    }
    landing.write("yellow", pa.table(narrow_columns))
    if runs == 2:
        run()
    landing.write("yellow", pa.table(wide_columns))
    landing.write("yellow/late [1], 50%", pa.table({"VENDORID": ["6", "six"]}))
    assert_same_rows(
        run().select("vendorid", "passenger_count", "toll", "rescued_values"),
        [
            (1, 3.0, 2, None),
            (2**40, 1.5, 4, None),
            (7, None, 4, '{"toll":4.5}'),
            (6, None, None, None),
            (None, None, None, '{"vendorid":"six"}'),
        ],
    )


def test_converts_timezone_aware_timestamps_to_naive_utc(landing, run):
    path = landing.write(
        "yellow",
        pa.table({"tpep_pickup_datetime": [datetime(2025, 11, 2, 6, 30, tzinfo=UTC)]}),
    )
    os.utime(path, (86_400, 86_400))
    timestamps_df = run().select("tpep_pickup_datetime", "landed_at")
    assert_same_rows(
        timestamps_df, [(datetime(2025, 11, 2, 6, 30), datetime(1970, 1, 2))]
    )


def test_quarantines_unreadable_files_once_without_failing(
    landing, store, storage, run
):
    valid_file, truncated_file, corrupt_file = (
        landing.write("yellow", make_feed_table(YELLOW, [make_trip(vendorid=n)]))
        for n in (1, 2, 6)
    )
    # Deliberately corrupt two files: truncate one before its footer and overwrite the other's first pages.
    truncated_file.write_bytes(valid_file.read_bytes()[:100])
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 200 + valid_file.read_bytes()[204:])
    for _ in range(2):
        assert_same_rows(run().select("vendorid"), [(1,)])
        quarantined = to_sorted_tuples(
            store.read(unreadable_table_name(YELLOW)).select("path", "reason")
        )
        assert [os.path.basename(path) for path, reason in quarantined if reason] == [
            truncated_file.name,
            corrupt_file.name,
        ]
        delete_last_commits(storage)


def test_quarantines_files_with_unsupported_schemas(landing, store, run):
    landing.write(
        "yellow", pa.table({"vendorid": [1], "shift": pa.array([5], pa.time64("ns"))})
    )
    landing.write("yellow", pa.table({"vendorid": [2], "VendorID": [2]}))
    landing.write("yellow", pa.table({"vendorid": [6], "fare_amount": [[1.5]]}))
    assert_same_rows(
        run().select("vendorid", "rescued_values"), [(6, '{"fare_amount":[1.5]}')]
    )
    assert store.read(unreadable_table_name(YELLOW)).count() == 2


def test_storage_outage_fails_run_without_quarantining_files(
    landing, store, run, monkeypatch
):
    def raise_storage_error(file):
        raise PySparkException("the storage is away")

    landing.write("yellow", make_feed_table(YELLOW, [make_trip()]))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="storage is away"
    ):
        patch.setattr(Folder, "parquet_layout", raise_storage_error)
        patch.setattr(Folder, "read_through", raise_storage_error)
        run()
    assert run().count() == 1 and store.read(unreadable_table_name(YELLOW)).isEmpty()


def test_does_not_reopen_ingested_files(landing, store, run):
    ingested_file = landing.write(
        "yellow", make_feed_table(YELLOW, [make_trip(vendorid=1)])
    )
    run()
    ingested_file.write_bytes(b"overwritten by the test, so that opening it would show")
    run()
    landing.write("yellow", make_feed_table(YELLOW, [make_trip(vendorid=2)]))
    assert_same_rows(run().select("vendorid"), [(1,), (2,)])
    assert store.read(unreadable_table_name(YELLOW)).isEmpty()


def test_reads_csv_fields_as_strings_even_in_malformed_files(landing, store):
    # Synthetic files, deliberately malformed.
    landing.write_csv(
        "a.csv",
        '\ufeff"LocationID","Borough","Zone","service_zone"\r\n"007","","Quay, Süd",N/A\r\n\r\n   \r\n',
    )
    header = "LocationID,Borough,Zone,service_zone\n"
    landing.write_csv("b.csv", f"\n  \n{header}8\n8\n#9, x ,NULL,a\\b,extra\n,,,")
    landing.write_csv("c.csv", header)
    lookup_df = ingest.ingest_lookup_csv(store, str(landing.path / "lookup"))
    assert lookup_df.select(LOAD_TIME).dropna().distinct().count() == 1
    assert_same_rows(
        lookup_df.drop(LOAD_TIME),
        [
            ("007", None, "Quay, Süd", "N/A"),
            ("8", None, None, None),
            ("8", None, None, None),
            ("#9", " x ", "NULL", "a\\b"),
            (None, None, None, None),
        ],
    )


def test_logs_lookup_load_only_when_csv_files_change(landing, store):
    def log_and_read_zones():
        ingest.log_lookup_csv(store, str(landing.path / "lookup"))
        return store.read(LOOKUP_LOADS).select("zone")

    assert_same_rows(log_and_read_zones(), [])
    landing.write_csv("zones.csv", "header\n1,North,Quay,Core\n")
    assert_same_rows(log_and_read_zones(), [("Quay",)])
    assert_same_rows(log_and_read_zones(), [("Quay",)])
    landing.write_csv("zones.csv", "header\n1,North,Old Quay,Core\n")
    assert_same_rows(log_and_read_zones(), [("Quay",), ("Old Quay",)])


def test_csv_splits_only_on_line_feeds_and_treats_only_spaces_as_blank(landing, store):
    # Synthetic file, deliberately malformed.
    landing.write_csv("zones.csv", 'id,borough\n1,"x\ry"\n\t\nid,borough\n2,a\rb,c\r\n')
    lookup_df = ingest.ingest_lookup_csv(store, str(landing.path / "lookup")).select(
        "locationid", "borough", "zone"
    )
    assert_same_rows(
        lookup_df,
        [
            ("1", "x\ry", None),
            ("\t", None, None),
            ("id", "borough", None),
            ("2", "a\rb", "c"),
        ],
    )


def test_uses_latest_load_regardless_of_session_time_zone(landing, store, configure):
    for time_zone, zone_name in (
        ("Asia/Tokyo", "Old"),
        ("America/Los_Angeles", "Newer"),
    ):
        configure("spark.sql.session.timeZone", time_zone)
        landing.write_csv("zones.csv", f"header\n1,North,{zone_name},Core\n")
        ingest.log_lookup_csv(store, str(landing.path / "lookup"))
        update_locations(store)
    assert_same_rows(store.read(ZONES).select("zone"), [("Newer",)])


def test_preserves_load_order_across_dst_fall_back(landing, store):
    load_times = [datetime(2025, 11, 2, 5, 45), datetime(2025, 11, 2, 6, 15)]
    landing.write_csv("zones.csv", "header\n1,North,Quay,Core\n")
    for load_time in load_times:
        ingest.log_lookup_csv(
            store, str(landing.path / "lookup"), load_time.replace(tzinfo=UTC)
        )
    assert_same_rows(
        store.read(LOOKUP_LOADS).select(LOAD_TIME),
        [(load_time,) for load_time in load_times],
    )
