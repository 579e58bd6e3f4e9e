"""Transform raw feed rows into merged trips: validation, schema conformance, union and deduplication."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.clock import (
    epoch_day,
    epoch_micros,
    in_day_ranges,
    window_start_micros,
)
from tripstrata.operators.dedup import deduplicate_by_key
from tripstrata.operators.joins import union_all
from tripstrata.operators.tasks import rows_per_task, task_count
from tripstrata.sources.dataset import read_feed, stream_feed
from tripstrata.sources.feeds import FEEDS, LOAD_TIME, Feed
from tripstrata.sources.layouts import TRIP_KEY, TRIP_KEY_BY_TIME, TRIP_SCHEMA
from tripstrata.sources.store import TRIPS, Store

# Breaks ties between duplicates with the same load time: the row that sorts first is kept.
TIEBREAK_ORDER = (
    "trip_type",
    "dropoff_location_id",
    "total_amount",
    "fare_amount",
    "trip_distance",
    "passenger_count",
    "ratecode_id",
)
DEDUP_ORDER = (LOAD_TIME, *TIEBREAK_ORDER)

_BUCKETS_PER_DAY = 4096


def rejection_rules(feed: Feed) -> dict[str, str]:
    """Map each rejection reason to the SQL predicate that matches the invalid raw rows.

    Zero and NaN amounts are valid. The predicates use ``isnan`` because Parquet statistics ignore NaN:
    a plain comparison would be pushed down to the scan and skip row groups that contain valid NaN rows.
    """
    pickup = feed.pickup_column
    dropoff = feed.dropoff_column
    missing_time = f"{pickup} IS NULL OR {dropoff} IS NULL"
    if not feed.metered:
        return {
            "missing_time": missing_time,
            "bad_time_order": f"{dropoff} <= {pickup}",
        }
    return {
        "missing_fare": "fare_amount IS NULL",
        "negative_fare": "fare_amount < 0 AND NOT isnan(fare_amount)",
        "missing_distance": "trip_distance IS NULL",
        "negative_distance": "trip_distance < 0 AND NOT isnan(trip_distance)",
        "missing_time": missing_time,
        "bad_time_order": f"{dropoff} < {pickup}",
    }


def validity_condition(feed: Feed) -> str:
    """Return a SQL predicate that is true when a raw row passes every rule. It never evaluates to null."""
    return " AND ".join(f"NOT ({rule})" for rule in rejection_rules(feed).values())


def conform_to_trip_schema(
    raw: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename, cast and null-pad raw columns to match the trip schema, then append the ``keep`` columns.

    IDs and counts are truncated toward zero. Values that cannot be cast become null instead of raising.
    """
    source_exprs = {
        "pickup_datetime": feed.pickup_column,
        "dropoff_datetime": feed.dropoff_column,
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
        LOAD_TIME: "landed_at",
        "trip_type": f"'{feed.name}'",
    }
    if feed.metered:
        measures = ("passenger_count", "trip_distance", "fare_amount", "total_amount")
        source_exprs |= {"vendor_id": "vendorid", "ratecode_id": "ratecodeid"}
        source_exprs |= {name: name for name in measures}
    columns = [
        f"try_cast({source_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) {field.name}"
        for field in TRIP_SCHEMA
    ]
    return raw.selectExpr(*columns, *keep)


def clean(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Return a feed's valid rows in the trip schema, including duplicates. Supports batch and streaming."""
    return conform_to_trip_schema(raw.filter(validity_condition(feed)), feed, keep)


def clean_feeds(feeds: Mapping[Feed, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Clean each feed and union the results by column name."""
    return union_all(clean(raw, feed, keep) for feed, raw in feeds.items())


def union_with_validity_flag(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union all raw rows in the trip schema, adding ``source_file`` and ``is_valid``."""
    return union_all(
        conform_to_trip_schema(
            raw, feed, keep=["source_file", f"{validity_condition(feed)} AS is_valid"]
        )
        for feed, raw in feeds.items()
    )


def required_order_columns(columns: Collection[str]) -> tuple[str, ...]:
    """Return the prefix of ``DEDUP_ORDER`` that covers ``columns``; later sort keys cannot affect their values."""
    return DEDUP_ORDER[: 1 + max(map(DEDUP_ORDER.index, columns), default=0)]


def select_trip_columns(trips: DataFrame, columns: Collection[str]) -> DataFrame:
    """Select the trip key and ``columns`` in trip schema order."""
    return trips.select(
        *[name for name in TRIP_SCHEMA.names if name in (*TRIP_KEY, *columns)]
    )


def merge(valid_rows: DataFrame, columns: Collection[str] = DEDUP_ORDER) -> DataFrame:
    """Deduplicate by trip key, keeping the earliest-loaded row intact so that rebuilds are deterministic.

    Returns the trip key and ``columns``. Requesting fewer columns reduces scan and shuffle size.
    """
    order_by = required_order_columns(columns)
    return select_trip_columns(
        deduplicate_by_key(
            select_trip_columns(valid_rows, order_by), TRIP_KEY_BY_TIME, order_by
        ),
        columns,
    )


def merge_by_day(
    valid_rows: DataFrame, columns: Collection[str] = DEDUP_ORDER
) -> DataFrame:
    """Like :func:`merge`, but range-partitioned by pickup day so deduplication and the write share one shuffle.

    Rows are counted eagerly to detect skew. A day too large for one task is split into hash buckets. If a single
    hour is too large, one heavily duplicated trip key may be the cause, so that day is deduplicated first.
    """
    spark = valid_rows.sparkSession
    order_by = required_order_columns(columns)
    df = select_trip_columns(valid_rows, order_by)
    pickup = "pickup_datetime"
    max_rows = rows_per_task(spark)
    hourly_counts = df.groupBy(
        epoch_day(pickup).alias("day"), window_start_micros(epoch_micros(pickup), 3600)
    ).count()
    daily_counts = (
        hourly_counts.groupBy("day").agg(F.sum("count"), F.max("count")).collect()
    )

    if skewed_days := [
        day for day, _, max_hourly_count in daily_counts if max_hourly_count > max_rows
    ]:
        is_skewed = in_day_ranges(pickup, skewed_days)
        df = union_all(
            [
                df.filter(~is_skewed),
                deduplicate_by_key(df.filter(is_skewed), TRIP_KEY_BY_TIME, order_by),
            ]
        )
    partition_keys = {"_day": epoch_day(pickup)}
    if oversized_days := [
        day for day, row_count, _ in daily_counts if row_count > max_rows
    ]:
        partition_keys["_share"] = F.when(
            in_day_ranges(pickup, oversized_days),
            F.pmod(F.hash(*TRIP_KEY), F.lit(_BUCKETS_PER_DAY)),
        )
    partitioned = df.withColumns(partition_keys).repartitionByRange(
        task_count(spark, sum(count for _, count, _ in daily_counts)), *partition_keys
    )
    # The trip key determines the partition keys, so grouping by both gives the same groups without another shuffle.
    return select_trip_columns(
        deduplicate_by_key(partitioned, (*TRIP_KEY_BY_TIME, *partition_keys), order_by),
        columns,
    )


def read_valid_rows(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read and union the valid rows of the given feeds, including the raw ``keep`` columns."""
    return clean_feeds({feed: read_feed(spark, data_dir, feed) for feed in feeds}, keep)


def stream_valid_rows(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read the valid rows of the given feeds as a single stream."""
    return clean_feeds({feed: stream_feed(spark, data_dir, feed) for feed in feeds})


def read_trips(
    spark: SparkSession, data_dir: str, columns: Collection[str] = DEDUP_ORDER
) -> DataFrame:
    """Lazily read and deduplicate the trips in ``data_dir``, returning the trip key and ``columns``."""
    return merge(read_valid_rows(spark, data_dir), columns)


def trips_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid rows of all feeds without deduplicating, for jobs that need rides sharing a trip key."""
    return read_valid_rows(spark, data_dir)


def silver_trips(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Rebuild ``silver.silver_trips`` from all deliveries."""
    return Store(spark, storage).publish(TRIPS, read_trips(spark, data_dir))
