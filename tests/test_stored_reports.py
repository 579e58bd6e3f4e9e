"""Test that lakehouse reports match reports on the raw feeds and that integrity checks detect corruption."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import LandingFolder, make_edge_case_rows, day, load, make_trip
from tripstrata.lakehouse.reports import REPORTS
from tripstrata.lakehouse.update import update_lakehouse
from tripstrata.models.market import fhv_revenue_estimate
from tripstrata.models.rhythms import zone_demand_clusters
from tripstrata.network.zones import zone_communities, zone_flow_rank, zone_travel_times
from tripstrata.quality.star_schema import check_star_schema, star_schema_checks
from tripstrata.reports.dashboard import publish_dashboard
from tripstrata.reports.sketches import approx_fare_quantiles
from tripstrata.sources.store import FACT, TRIPS, VENDORS, ZONE_HISTORY, ZONES
from tripstrata.statements import statement

JOBS_WITHOUT_SQL = {
    job.__name__: job
    for job in (
        approx_fare_quantiles,
        fhv_revenue_estimate,
        zone_communities,
        zone_demand_clusters,
        zone_flow_rank,
        zone_travel_times,
    )
}
SPECIAL_REPORTS = ("dashboard", "rejected_trips", *JOBS_WITHOUT_SQL)


@pytest.fixture(scope="module")
def lakehouse(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lakehouse")
    landing_dir = LandingFolder(root / "landing").deliver(**make_edge_case_rows())
    return update_lakehouse(spark, landing_dir, str(root / "storage"))


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in SPECIAL_REPORTS]
)
def test_report_matches_reference_sql(lakehouse, awkward_city, name):
    assert_matches_sql(REPORTS[name](lakehouse), awkward_city, statement(name))


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_report_matches_job_on_raw_feeds(spark, lakehouse, awkward_city, name):
    assert_same_rows(
        REPORTS[name](lakehouse), JOBS_WITHOUT_SQL[name](spark, awkward_city)
    )


def test_dashboard_and_rejected_trips_match_reference_sql(lakehouse, awkward_city):
    publish_dashboard(lakehouse)
    assert_matches_sql(
        REPORTS["dashboard"](lakehouse), awkward_city, statement("dashboard_widgets")
    )
    reasons_df = REPORTS["rejected_trips"](lakehouse).select("reasons")
    assert_matches_sql(
        reasons_df, awkward_city, f"SELECT reasons FROM ({statement('rejected_trips')})"
    )


@pytest.mark.parametrize("data", ["awkward_city", "empty_city"])
def test_rebuilt_star_schema_has_no_violations(spark, request, data):
    checks_df = star_schema_checks(spark, request.getfixturevalue(data))
    assert_same_rows(checks_df.select("violations"), [(0,)] * 8)


def test_counts_each_violation_type(spark, folder, storage, store):
    loads = [load("1", day(1)), load("1", day(2), zone="Pier")]
    star_schema_checks(
        spark,
        folder.deliver(yellow=[make_trip(), make_trip(vendorid=2)], loads=loads),
        storage,
    )
    store.table(TRIPS).append(store.read(TRIPS).filter("vendor_id = 1"))
    store.publish(VENDORS, store.read(VENDORS).filter("vendor_id = 1"))
    store.publish(
        ZONE_HISTORY, store.read(ZONE_HISTORY).filter(F.isnotnull("__end_at"))
    )
    assert_same_rows(
        check_star_schema(store).filter("violations > 0"),
        [
            (TRIPS, "unique_key", 1),
            (FACT, "equals_merged_trips", 1),
            (VENDORS, "lists_each_fact_key_once", 1),
            (ZONES, "equals_open_versions", 1),
            (ZONE_HISTORY, "versions_adjoin", 1),
        ],
    )


def test_checks_existing_star_schema_without_modifying_it(
    spark, folder, storage, store
):
    data_dir = folder.deliver(yellow=[make_trip()])
    star_schema_checks(spark, data_dir, storage)
    store.table(VENDORS).append(store.read(VENDORS))
    files_before = set(Path(storage).rglob("*"))
    violations_df = star_schema_checks(spark, data_dir, storage).filter(
        "violations > 0"
    )
    assert_same_rows(violations_df, [(VENDORS, "lists_each_fact_key_once", 1)])
    assert set(Path(storage).rglob("*")) == files_before
