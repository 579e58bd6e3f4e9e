"""End-to-end tests for incremental, interrupted, full-refresh, file-triggered and CLI runs."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import (
    LandingFolder,
    day,
    make_feed_table,
    load,
    make_trip,
)
from tripstrata import cli
from tripstrata.lakehouse.arrivals import watch_landing
from tripstrata.lakehouse.runs import RunPolicy
from tripstrata.lakehouse.storage import (
    read_core_tables,
    get_live_store,
    superseded_folders,
    count_table_rows,
)
from tripstrata.lakehouse.update import update_lakehouse
from tripstrata.maintenance.daily_summary import update_daily_summary
from tripstrata.sources import store as names
from tripstrata.sources.feeds import YELLOW
from tripstrata.sources.streams import FILES_PER_BATCH_SETTING
from tripstrata.statements import statement

HEADER = "LocationID,Borough,Zone,service_zone\n"

SQL_NAME_BY_TABLE = {
    "silver.yellow_trips_clean": "clean_yellow_trips",
    "silver.green_trips_clean": "clean_green_trips",
    "silver.fhv_trips_clean": "clean_fhv_trips",
    names.TRIPS: "silver_trips",
    names.VENDORS: "dim_vendor",
    names.DATES: "dim_datetime",
    names.RATE_CODES: "dim_ratecode",
    names.ZONES: "dim_location_scd1",
    names.ZONE_HISTORY: "dim_location_scd2",
    names.FACT: "fact_trips",
}


@pytest.fixture
def landing(tmp_path):
    return LandingFolder(tmp_path / "landing")


@pytest.fixture
def run(spark, storage, capsys):
    """Provide a function that runs a CLI command against the storage directory and returns its stdout."""

    def run_command(command, *args):
        no_retry_args = ["--retries", "0"] if command == "update" else []
        cli.main([command, "--storage", storage, *args, *no_retry_args])
        return capsys.readouterr().out

    return run_command


def stop_after(last_table):
    def on_written(table):
        if table == last_table:
            raise InterruptedError(table)

    return on_written


def read_fact_vendors(spark, storage):
    return get_live_store(spark, storage).read(names.FACT).select("vendor_id")


def test_incremental_runs_add_only_new_rows_and_apply_lookup_changes(
    spark, landing, storage
):
    landing.write_csv("zones.csv", f"{HEADER}1,North,Quay,Core\n")
    written_tables = []
    store = update_lakehouse(
        spark,
        landing.deliver(yellow=[make_trip()]),
        storage,
        on_written=written_tables.append,
    )
    assert (
        sorted(written_tables) == sorted(read_core_tables(store))
        and written_tables[-1] == names.FACT
    )

    rows_before = {
        name: to_sorted_tuples(df)
        for name, df in read_core_tables(store).items()
        if name != names.LOOKUP
    }
    tables_after = read_core_tables(update_lakehouse(spark, str(landing.path), storage))
    assert all(
        to_sorted_tuples(tables_after[name]) == rows
        for name, rows in rows_before.items()
    )

    landing.write_csv("zones.csv", f"{HEADER}1,,Old Quay,Core\n")
    update_lakehouse(
        spark, landing.deliver(green=[make_trip(), make_trip(vendorid=2)]), storage
    )
    assert_same_rows(read_fact_vendors(spark, storage), [(1,), (2,)])
    assert_same_rows(
        store.read(names.ZONE_HISTORY).selectExpr(
            "borough", "zone", "__end_at IS NULL"
        ),
        [("North", "Quay", False), ("North", "Old Quay", True)],
    )


def test_processes_backlog_in_multiple_micro_batches(
    spark, landing, storage, configure
):
    configure(FILES_PER_BATCH_SETTING, "1")
    for vendor_ids in ([1, 2], [2, 6]):
        landing.write(
            "yellow",
            make_feed_table(
                YELLOW, [make_trip(vendorid=vendor_id) for vendor_id in vendor_ids]
            ),
        )
    store = update_lakehouse(spark, str(landing.path), storage)
    assert store.table(names.TRIPS).marks() == {"last_batch": 1}
    assert_same_rows(read_fact_vendors(spark, storage), [(1,), (2,), (6,)])


def test_run_without_input_files_creates_empty_tables(spark, landing, storage, run):
    row_counts = to_sorted_tuples(
        count_table_rows(update_lakehouse(spark, str(landing.path), storage))
    )
    assert len(row_counts) == 14 and not any(count for _, count in row_counts)
    assert "rewrote nothing" in run("optimize")


def test_full_refresh_drops_rows_from_deleted_files_and_publishes_atomically(
    spark, landing, storage
):
    update_lakehouse(
        spark,
        landing.deliver(yellow=[make_trip(vendorid=1), make_trip(vendorid=2)]),
        storage,
    )
    original_root = get_live_store(spark, storage).root
    for path in (landing.path / "yellow").iterdir():
        path.unlink()
    landing_dir = landing.deliver(green=[make_trip(vendorid=2)])

    with pytest.raises(InterruptedError):
        update_lakehouse(
            spark,
            landing_dir,
            storage,
            full_refresh=True,
            on_written=stop_after(names.TRIPS),
        )
    assert_same_rows(read_fact_vendors(spark, storage), [(1,), (2,)])

    store = update_lakehouse(spark, landing_dir, storage, full_refresh=True)
    assert_same_rows(read_fact_vendors(spark, storage), [(2,)])
    assert_same_rows(store.read(names.VENDORS).select("vendor_id"), [(2,)])
    assert (
        original_root in superseded_folders(spark, storage)
        and Path(original_root).exists()
    )


def test_watcher_queues_new_files_and_continues_after_failed_run(
    spark, landing, storage
):
    events, calls = [], []

    def flaky_job():
        calls.append(len(calls))
        if len(calls) == 1:
            landing.write_csv("b.csv", HEADER)
            landing.write_csv("c.csv", HEADER)
        if len(calls) in (2, 3):
            raise OSError("storage is away")

    def watch_until_idle():
        policy = RunPolicy(retry_wait_seconds=0, listeners=[events.append])
        watcher = watch_landing(
            spark, str(landing.path), storage, policy, poll_seconds=0.1, job=flaky_job
        )
        watcher.processAllAvailable()
        watcher.stop()

    landing.write_csv("a.csv", HEADER)
    watch_until_idle()
    watch_until_idle()
    landing.write_csv("d.csv", HEADER)
    watch_until_idle()
    assert [event.status for event in events[1::2]] == [
        "succeeded",
        "failed",
        "failed",
        "succeeded",
    ]
    assert [event.detail[0] for event in events[::2]] == ["1", "2", "2", "1"]


def test_cli_updates_queries_retracts_and_backfills(spark, landing, storage, run):
    bad_rows = [
        make_trip(vendorid=6, source_file="bad"),
        make_trip(vendorid=7, fare_amount=500.0, source_file="bad"),
    ]
    landing_dir = landing.deliver(
        yellow=bad_rows,
        green=[make_trip(vendorid=7, fare_amount=21.5, landed_at=day(90))],
    )
    revenue_query = (
        "SELECT sum(fare_amount) FROM fact_trips JOIN dim_vendor USING (vendor_id)"
    )
    run("update", "--landing", landing_dir)
    assert "510.0" in run("sql", revenue_query)
    assert "gold.fact_trips" in run("tables")

    assert "replaced" in run("retract", "yellow", "bad")
    run("backfill", "2025-01")
    run("update", "--landing", landing_dir)
    assert "21.5" in run("sql", revenue_query)
    assert "fact_trips" in run("superseded")
    assert "whole" in run("verify")
    store = get_live_store(spark, storage)
    assert_same_rows(store.read(names.VENDORS), [(7, "Helix")])
    assert ("revenue_by_vendor", "Helix", None, 21.5) in to_sorted_tuples(
        store.read(names.DASHBOARD)
    )


def test_cli_reports_predicts_and_verifies(spark, landing, storage, run, tmp_path):
    landing.write_csv("zones.csv", f"{HEADER}1,North,Quay,Core\n")
    run(
        "update",
        "--landing",
        landing.deliver(yellow=[make_trip(day(1)), make_trip(day(9))]),
        "--summaries",
    )
    assert "|North  |2" in run("sql", "SELECT * FROM borough_trips")
    assert "2025-01-09" in run("predict", "ratecode_imputation", "2025-01-05")
    assert "rewrote nothing" in run("optimize")

    output_dir = str(tmp_path / "report")
    run("report", "monthly_vendor_revenue", "--output", output_dir)
    assert_same_rows(
        spark.read.parquet(output_dir), [(1, 2025, 1, 2, 20.0, None, 20.0)]
    )

    fact_table = get_live_store(spark, storage).table(names.FACT)
    fact_table.append(fact_table.read())
    with pytest.raises(SystemExit, match="gold.fact_trips: 2 violations"):
        run("verify")


def test_incremental_aggregates_reflect_zone_change_and_retraction(
    spark, landing, storage, run
):
    rows = [make_trip(), make_trip(vendorid=2, source_file="bad")]
    run(
        "update",
        "--landing",
        landing.deliver(yellow=rows, loads=[load("1", day(1))]),
        "--summaries",
    )
    landing.write_csv("zones.csv", f"{HEADER}1,South,Quay,Core\n")
    run("update", "--landing", str(landing.path), "--summaries")
    store = get_live_store(spark, storage)
    assert_same_rows(store.read(names.BOROUGH_TRIPS), [("South", 2)])

    update_daily_summary(store, run_no=1)
    run("retract", "yellow", "bad")
    assert_same_rows(
        store.read(names.DAILY_ZONE_SUMMARY), [(20250115, 1, 1, 10.0, 1, 1)]
    )
    assert_same_rows(store.read(names.BOROUGH_TRIPS), [("South", 1)])
    assert_same_rows(store.read(names.VENDOR_KPIS), [(1, "2025-01", 1, 10.0)])
    assert_same_rows(store.read(names.HOURLY_DEMAND).select("trip_count"), [(1,)])


def test_aggregates_created_after_retraction_exclude_retracted_trips(
    spark, landing, storage, run
):
    run(
        "update",
        "--landing",
        landing.deliver(
            yellow=[
                make_trip(),
                make_trip(day(2), fare_amount=500.0, source_file="bad"),
            ]
        ),
    )
    run("retract", "yellow", "bad")
    store = get_live_store(spark, storage)
    for count in (2, 3):
        run(
            "update",
            "--landing",
            landing.deliver(yellow=[make_trip(day(count + 1))]),
            "--summaries",
        )
        assert_same_rows(
            store.read(names.VENDOR_KPIS), [(1, "2025-01", count, 10.0 * count)]
        )
        assert (
            store.read(names.HOURLY_DEMAND).count()
            == update_daily_summary(store, count).count()
            == count
        )

    assert run("optimize").splitlines() == [
        f"{name}: rewrote 202501" for name in (names.TRIPS, names.FACT)
    ]
    assert len(store.read(names.FACT).inputFiles()) == 1 and "whole" in run("verify")
