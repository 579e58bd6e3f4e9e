"""Schemas and keys shared by all layers downstream of the raw layer."""

from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from tripstrata.sources.feeds import LOAD_TIME, struct_of

TRIP_SCHEMA = struct_of(
    {
        "vendor_id": IntegerType(),
        "pickup_datetime": TimestampNTZType(),
        "dropoff_datetime": TimestampNTZType(),
        "pickup_location_id": IntegerType(),
        "dropoff_location_id": IntegerType(),
        "passenger_count": IntegerType(),
        "trip_distance": DoubleType(),
        "fare_amount": DoubleType(),
        "total_amount": DoubleType(),
        LOAD_TIME: TimestampNTZType(),
        "ratecode_id": IntegerType(),
        "trip_type": StringType(),
    }
)

# Trips have no ID, so these columns form the natural key, compared with null-safe equality.
TRIP_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id")

# The same key, reordered for grouping. Spark sorts on a prefix of the first column, so pickup time goes first.
TRIP_KEY_BY_TIME = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "vendor_id",
)

ROUTE = ("pickup_location_id", "dropoff_location_id")

FACT_COLUMNS = (
    "vendor_id",
    "date_key",
    "pickup_location_id",
    "dropoff_location_id",
    "ratecode_id",
    "fare_amount",
    "trip_distance",
    "total_amount",
    "passenger_count",
)

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
