"""Catalog of lakehouse tables. Table ``layer.name`` is stored at ``<root>/layer/name``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.functions.clock import date_key, month_key
from tripstrata.sources.feeds import Feed
from tripstrata.sources.files import Folder
from tripstrata.sources.filing import PartitionSpec
from tripstrata.sources.layouts import TRIP_SCHEMA
from tripstrata.sources.raw import RawTable
from tripstrata.sources.scratch import scratch_folder
from tripstrata.sources.tables import SinkTable, VersionedTable

LAYERS = ("bronze", "silver", "gold")

LOOKUP = "bronze.lookup"
LOOKUP_LOADS = "bronze.lookup_loads"

TRIPS = "silver.silver_trips"
TRIP_KEYS = "silver.trip_keys"
TRIP_FARES = "silver.trip_fares"
TRIP_CODES = "silver.trip_codes"
CORRECTED_TRIPS = "silver.corrected_trips"
FARE_HISTORY = "silver.trip_fare_history"
ON_TIME_TRIPS = "silver.on_time_trips"
OUT_OF_WINDOW_TRIPS = "silver.untimely_trips"
QUARANTINE = "silver.rejected_trips"
ZONE_CHANGES = "silver.zone_changes"

VENDORS = "gold.dim_vendor"
DATES = "gold.dim_datetime"
RATE_CODES = "gold.dim_ratecode"
ZONES = "gold.dim_location_scd1"
ZONE_HISTORY = "gold.dim_location_scd2"
FACT = "gold.fact_trips"
DASHBOARD = "gold.dashboard"
DAILY_ZONE_SUMMARY = "gold.daily_zone_summary"
DAILY_SKETCHES = "gold.daily_sketches"
VENDOR_KPIS = "gold.vendor_kpis"
HOURLY_DEMAND = "gold.hourly_zone_demand"
ZONE_TRIPS = "gold.zone_trips"
BOROUGH_TRIPS = "gold.borough_trips"
VENDOR_PERIODS = "gold.vendor_active_periods"
HEAVY_ROUTES = "gold.heavy_routes"

# Commit metadata key under which the merged trips and their downstream aggregates list retracted files.
RETRACTED_FILES = "retracted_files"

# Tables that grow over time are partitioned by the month (yyyyMM) of this column, so an update reads
# and rewrites only the affected months.
PARTITION_SOURCE_COLUMNS = {
    TRIPS: "pickup_datetime",
    TRIP_KEYS: "pickup_datetime",
    TRIP_FARES: "pickup_datetime",
    ON_TIME_TRIPS: "pickup_datetime",
    CORRECTED_TRIPS: "pickup_datetime",
    FARE_HISTORY: "pickup_datetime",
    FACT: "date_key",
    DAILY_ZONE_SUMMARY: "date_key",
    HOURLY_DEMAND: "hour_start",
}

# A single correction rewrites its whole partition, so this table is partitioned by day (yyyyMMdd).
_DAILY_PARTITIONED_TABLES = (CORRECTED_TRIPS,)

_STREAM_SOURCE_TABLES = (LOOKUP_LOADS, TRIPS, TRIP_KEYS, TRIP_FARES)


class Store:
    """Provides access to the tables under a storage root, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark, "store")

    def table(self, name: str) -> VersionedTable:
        """Return the named versioned table, configured with its partition spec if it has one."""
        column = PARTITION_SOURCE_COLUMNS.get(name)
        if column is None:
            return VersionedTable(self.spark, self._path(name))
        day = F.col(column) if column == "date_key" else date_key(column)
        month = (
            F.expr("date_key div 100") if column == "date_key" else month_key(column)
        )
        partition_spec = PartitionSpec(
            day if name in _DAILY_PARTITIONED_TABLES else month, day, F.col(column)
        )
        return VersionedTable(self.spark, self._path(name), partition_spec)

    def versioned_names(self) -> list[str]:
        """List the names of all existing versioned tables."""
        root = Folder(self.spark, self.root)
        names = [f"{layer}.{name}" for layer in LAYERS for name in root.names(layer)]
        return [name for name in names if self.table(name).exists()]

    def superseded_folders(self) -> list[str]:
        """List the data folders no longer needed by any table or its streaming readers."""
        return [
            folder
            for name in self.versioned_names()
            for folder in self.table(name).superseded_folders(
                keep_appends=name in _STREAM_SOURCE_TABLES
            )
        ]

    def sink(self, name: str, schema: StructType) -> SinkTable:
        """Return the named append-only table, written by a single stream."""
        return SinkTable(self.spark, self._path(name), schema)

    def raw(self, feed: Feed) -> RawTable:
        """Return the bronze table holding a feed's rows as delivered."""
        return RawTable(feed, self.table(raw_table_name(feed)))

    def clean(self, feed: Feed) -> SinkTable:
        """Return the silver table holding a feed's valid rows in the common trip schema."""
        return self.sink(clean_table_name(feed), TRIP_SCHEMA)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a versioned table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new snapshot."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def _path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"


def raw_table_name(feed: Feed) -> str:
    """Return the name of a feed's raw table."""
    return f"bronze.{feed.table}"


def unreadable_table_name(feed: Feed) -> str:
    """Return the name of the table that lists a feed's unreadable files."""
    return f"bronze.{feed.name}_unreadable_files"


def clean_table_name(feed: Feed) -> str:
    """Return the name of a feed's cleaned table."""
    return f"silver.{feed.table}_clean"
