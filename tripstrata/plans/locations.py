"""The location dimension (SCD types 1 and 2), built from zone lookup loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.codes import parse_zone_id
from tripstrata.operators import scd
from tripstrata.operators.scd import END_AT, START_AT, ChangeLog
from tripstrata.sources.dataset import read_lookup_loads
from tripstrata.sources.feeds import LOAD_TIME
from tripstrata.sources.layouts import ZONE_ATTRIBUTES
from tripstrata.sources.store import ZONE_HISTORY, ZONES, Store

ZONE_LOG = ChangeLog(
    keys=("location_id",),
    sequence=LOAD_TIME,
    values=ZONE_ATTRIBUTES,
    greatest_wins=True,
    slice_seconds=3600,
)


def rename_lookup_columns(loads: DataFrame) -> DataFrame:
    """Rename lookup columns to match the dimension schema. IDs remain strings and nothing is trimmed."""
    return loads.select(
        F.col("locationid").alias("location_id"), *ZONE_ATTRIBUTES, LOAD_TIME
    )


def drop_missing_location_ids(changes: DataFrame) -> DataFrame:
    """Drop changes with a null ``location_id``. Malformed IDs are kept."""
    return changes.filter("location_id IS NOT NULL")


def zone_changes(loads: DataFrame) -> DataFrame:
    """Convert lookup loads to a zone change log."""
    return drop_missing_location_ids(rename_lookup_columns(loads))


def with_numeric_location_id(zones: DataFrame) -> DataFrame:
    """Parse ``location_id`` as a numeric join key for trips, dropping rows where parsing fails."""
    return zones.withColumn("location_id", parse_zone_id("location_id")).dropna(
        subset="location_id"
    )


def alias_zones_for_role(zones: DataFrame, role: str) -> DataFrame:
    """Select each zone's numeric ID, borough and name, prefixed with the "pickup" or "dropoff" role."""
    return zones.selectExpr(
        *[f"{name} AS {role}_{name}" for name in ("location_id", "borough", "zone")]
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy DataFrame of the current values of every zone in ``data_dir``."""
    return scd.current_values(
        zone_changes(read_lookup_loads(spark, data_dir)), ZONE_LOG
    )


def read_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy DataFrame of all versions of every zone in ``data_dir``."""
    return scd.history(zone_changes(read_lookup_loads(spark, data_dir)), ZONE_LOG)


def open_versions(history: DataFrame) -> DataFrame:
    """Return each zone's current version with its effective start time."""
    return history.filter(F.isnull(END_AT)).select(
        "location_id", *ZONE_ATTRIBUTES, START_AT
    )


def attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per attribute that changed between consecutive versions of a zone."""
    window = Window.partitionBy("location_id").orderBy(START_AT)
    change_structs = [
        F.expr(
            f"struct('{name}' AS attribute, before.{name} AS old_value, {name} AS new_value)"
        )
        for name in ZONE_ATTRIBUTES
    ]
    return (
        history.withColumn("before", F.lag(F.struct(*ZONE_ATTRIBUTES)).over(window))
        .filter("before IS NOT NULL")
        .select(
            "location_id",
            F.col(START_AT).alias("changed_at"),
            F.inline(F.array(*change_structs)),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def dim_location_scd1(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Rebuild ``gold.dim_location_scd1`` with each zone's latest non-null values."""
    return Store(spark, storage).publish(ZONES, read_zones(spark, data_dir))


def dim_location_scd2(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Rebuild ``gold.dim_location_scd2`` with one version per change of borough, name or service zone."""
    return Store(spark, storage).publish(
        ZONE_HISTORY, read_zone_history(spark, data_dir)
    )


def location_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each zone in the location history."""
    return open_versions(read_zone_history(spark, data_dir))


def zone_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a zone's name, borough or service zone, with the old and new values."""
    return attribute_changes(read_zone_history(spark, data_dir))
