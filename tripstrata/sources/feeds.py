"""Names and raw schemas of the three trip feeds and the zone lookup."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LOAD_TIME = "ingestion_timestamp"

# Lineage columns: a row's source file and when that file arrived in the landing directory.
DELIVERY_COLUMNS = {"source_file": StringType(), "landed_at": TimestampNTZType()}


def struct_of(columns: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns from a name-to-type mapping."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A source of trip files from one provider. Only metered feeds report vendor, fare and distance."""

    name: str
    metered: bool
    pickup_column: str
    dropoff_column: str
    columns: dict[str, DataType]

    @property
    def table(self) -> str:
        """The name of the feed's raw table."""
        return f"{self.name}_trips"

    @property
    def schema(self) -> StructType:
        """The schema of the feed's source files."""
        return struct_of(self.columns)

    @property
    def raw_schema(self) -> StructType:
        """The schema of the feed's raw table: the source columns plus the ingestion timestamp."""
        return struct_of({**self.columns, LOAD_TIME: TimestampType()})


def _metered_feed(name: str, time_prefix: str, **extra_columns: DataType) -> Feed:
    pickup_col = f"{time_prefix}_pickup_datetime"
    dropoff_col = f"{time_prefix}_dropoff_datetime"
    columns = {
        "vendorid": LongType(),
        pickup_col: TimestampNTZType(),
        dropoff_col: TimestampNTZType(),
        "passenger_count": DoubleType(),
        "trip_distance": DoubleType(),
        "ratecodeid": DoubleType(),
        "store_and_fwd_flag": StringType(),
        "pulocationid": LongType(),
        "dolocationid": LongType(),
        "payment_type": LongType(),
        "fare_amount": DoubleType(),
        "extra": DoubleType(),
        "tip_amount": DoubleType(),
        "tolls_amount": DoubleType(),
        "total_amount": DoubleType(),
        "congestion_fee": DoubleType(),
        **extra_columns,
        **DELIVERY_COLUMNS,
    }
    return Feed(
        name,
        metered=True,
        pickup_column=pickup_col,
        dropoff_column=dropoff_col,
        columns=columns,
    )


YELLOW = _metered_feed("yellow", "tpep")
GREEN = _metered_feed("green", "lpep", trip_type=LongType())
FHV = Feed(
    "fhv",
    metered=False,
    pickup_column="pickup_datetime",
    dropoff_column="dropoff_datetime",
    columns={
        "dispatching_base_num": StringType(),
        "pickup_datetime": TimestampNTZType(),
        "dropoff_datetime": TimestampNTZType(),
        "pulocationid": LongType(),
        "dolocationid": LongType(),
        "sr_flag": LongType(),
        "affiliated_base_number": StringType(),
        **DELIVERY_COLUMNS,
    },
)

FEEDS = (YELLOW, GREEN, FHV)
METERED_FEEDS = (YELLOW, GREEN)

# All lookup columns are strings, including the ID, because loads contain malformed IDs.
_LOOKUP_COLUMNS = dict.fromkeys(
    ("locationid", "borough", "zone", "service_zone"), StringType()
)
LOOKUP_CSV_SCHEMA = struct_of(_LOOKUP_COLUMNS)
LOOKUP_LOAD_SCHEMA = struct_of({**_LOOKUP_COLUMNS, LOAD_TIME: TimestampNTZType()})
