"""Trip history: point-in-time zone lookups and versioned fare amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.operators import scd
from tripstrata.operators.asof import History
from tripstrata.operators.scd import END_AT, START_AT, ChangeLog
from tripstrata.plans.locations import with_numeric_location_id, read_zone_history
from tripstrata.plans.trips import TIEBREAK_ORDER, read_trips, read_valid_rows
from tripstrata.sources.feeds import LOAD_TIME, METERED_FEEDS
from tripstrata.sources.layouts import TRIP_KEY, TRIP_KEY_BY_TIME
from tripstrata.sources.store import FARE_HISTORY, Store

# Treat valid rows as a change log keyed by trip. After tie-breaking, a trip has at most one row per
# load, so no time slicing is needed.
TRIP_LOG = ChangeLog(
    TRIP_KEY_BY_TIME, sequence=LOAD_TIME, values=TIEBREAK_ORDER, greatest_wins=False
)

AMOUNT_COLUMNS = ("fare_amount", "total_amount")


def with_historic_zones(trips: DataFrame, zone_history: DataFrame) -> DataFrame:
    """Add the borough and name of each trip's pickup and dropoff zones, as of pickup and dropoff time."""
    trips = trips.select(*TRIP_KEY, "dropoff_location_id")
    history = History(with_numeric_location_id(zone_history), "location_id")
    for role in ("pickup", "dropoff"):
        columns = {f"{role}_borough": "borough", f"{role}_zone": "zone"}
        trips = history.attach(
            trips, f"{role}_location_id", f"{role}_datetime", columns
        )
    return trips


def build_fare_versions(valid_rows: DataFrame) -> DataFrame:
    """Build numbered SCD type 2 versions per trip, starting a new one whenever a load changes its amounts."""
    version_no = F.row_number().over(
        Window.partitionBy(*TRIP_LOG.keys).orderBy(START_AT)
    )
    versions = scd.history(valid_rows, TRIP_LOG, tracked=AMOUNT_COLUMNS)
    return versions.select(
        *TRIP_KEY, version_no.alias("version_no"), *AMOUNT_COLUMNS, START_AT, END_AT
    )


def trips_with_historic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with the zone names and boroughs in effect at the time of the trip."""
    trips = read_trips(spark, data_dir, ["dropoff_location_id"])
    return with_historic_zones(trips, read_zone_history(spark, data_dir))


def trip_fare_history(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Rebuild ``silver.trip_fare_history``, which supports point-in-time revenue queries."""
    versions = build_fare_versions(read_valid_rows(spark, data_dir, METERED_FEEDS))
    return Store(spark, storage).publish(FARE_HISTORY, versions)
