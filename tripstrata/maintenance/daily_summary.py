"""An incrementally updated summary table with one row per day and pickup zone."""

from pyspark.sql import DataFrame

from tripstrata.plans.dimensions import with_date_key
from tripstrata.sources.store import DAILY_ZONE_SUMMARY, Store
from tripstrata.streaming.totals import RunningTotals

_METRIC_AGGREGATIONS = {
    "trip_count": "sum",
    "revenue": "sum",
    "passengers": "sum",
    "last_run": "max",
}


def update_daily_summary(store: Store, run_no: int) -> DataFrame:
    """Add the trips merged since the last call to ``gold.daily_zone_summary`` and return the table.

    Rows with new trips are tagged with ``run_no``, which should increase with each call. A run with
    no new trips, such as a replay, updates no rows; a run that follows a retraction recomputes
    all rows.
    """

    def select_trip_metrics(trips: DataFrame) -> DataFrame:
        return with_date_key(trips).selectExpr(
            "date_key",
            "pickup_location_id",
            "1L AS trip_count",
            "fare_amount AS revenue",
            "bigint(passenger_count) AS passengers",
            f"{run_no:d} AS last_run",
        )

    RunningTotals(DAILY_ZONE_SUMMARY, select_trip_metrics, _METRIC_AGGREGATIONS).update(
        store
    )
    return store.read(DAILY_ZONE_SUMMARY)


def catch_up_daily_summary(store: Store) -> None:
    """Update an existing summary, reusing its latest run number."""
    update_daily_summary(
        store,
        store.read(DAILY_ZONE_SUMMARY).selectExpr("nvl(max(last_run), 0)").first()[0],
    )
