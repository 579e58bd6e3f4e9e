"""Data quality checks on delivered trip files: contents, late arrivals and duplicate files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label, month_index
from tripstrata.functions.measures import pickup_month, trip_count
from tripstrata.operators.dedup import find_duplicate_hashes
from tripstrata.operators.joins import broadcast_if_small, union_all
from tripstrata.plans.trips import union_with_validity_flag, read_trips
from tripstrata.session import run_concurrently
from tripstrata.sources.dataset import read_feeds, read_feeds_with_source_schema
from tripstrata.sources.feeds import DELIVERY_COLUMNS, LOAD_TIME, Feed
from tripstrata.sources.layouts import TRIP_KEY_BY_TIME
from tripstrata.sources.scratch import materialize

_FILE_KEY = ["trip_type", "source_file"]
_HASH_SEEDS = range(100)


def audit_files(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the total, invalid, out-of-month and previously delivered rows in each file.

    The first pass finds candidate duplicate keys. The second counts each candidate per delivery and
    pre-aggregates the delivery's remaining rows into a single row before the shuffle.
    """
    flagged_rows = union_with_validity_flag(feeds)
    duplicate_hashes = find_duplicate_hashes(
        flagged_rows.filter("is_valid"), TRIP_KEY_BY_TIME
    )
    candidate_key = F.when(
        F.col("is_valid") & F.isnotnull("_hash"), F.struct(*TRIP_KEY_BY_TIME)
    )
    key_counts = (
        flagged_rows.join(
            duplicate_hashes, F.xxhash64(*TRIP_KEY_BY_TIME) == F.col("_hash"), "left"
        )
        .groupBy(*_FILE_KEY, LOAD_TIME, candidate_key.alias("trip"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_valid")).alias("invalid_rows"),
            F.count_if(
                ~F.contains("source_file", month_label("pickup_datetime"))
            ).alias("out_of_month_rows"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    # Pre-aggregated rows have a null trip key and are unrelated, so partition them by file instead.
    trip_window = Window.partitionBy(
        "trip", F.when(F.isnull("trip"), F.col("source_file"))
    )
    seen_before = F.isnotnull("trip") & (
        F.col(LOAD_TIME) > F.min(LOAD_TIME).over(trip_window)
    )
    count_columns = [
        "row_count",
        "invalid_rows",
        "out_of_month_rows",
        "seen_before_rows",
    ]
    return (
        key_counts.withColumn(
            "seen_before_rows", F.when(seen_before, F.col("row_count")).otherwise(0)
        )
        .groupBy(*_FILE_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )


def completeness(trips: DataFrame) -> DataFrame:
    """Count trips per feed, pickup month and arrival lag in calendar months, with the cumulative share."""
    lag = (month_index(LOAD_TIME) - month_index("pickup_datetime")).alias("lag_months")
    month_window = Window.partitionBy("trip_type", "pickup_month")
    cumulative_share = F.sum("trip_count").over(
        month_window.orderBy("lag_months")
    ) / F.sum("trip_count").over(month_window)
    lag_counts = trips.groupBy("trip_type", pickup_month(), lag).agg(trip_count())
    return lag_counts.withColumn("complete_share", cumulative_share)


def repeated_files(raw: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Find the files in a feed that contain the same multiset of rows as an earlier file.

    Files are grouped by an order-independent fingerprint, which shuffles one row per file. Files
    with matching fingerprints are then compared row by row. On a hash collision the search is
    retried with another seed, so the result is exact.
    """
    data_columns = [f"`{name}`" for name in raw.columns if name not in DELIVERY_COLUMNS]
    for seed in _HASH_SEEDS:
        candidates = materialize(
            _find_fingerprint_matches(raw, data_columns, seed, hash_bits), "alike-files"
        )
        if _have_identical_rows(raw, data_columns, candidates):
            duplicates = candidates.filter("source_file <> original_file")
            return duplicates.select("source_file", "original_file", "row_count")
    raise RuntimeError("files that differ got the same fingerprint with every hash")


def find_duplicate_files_by_feed(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Run :func:`repeated_files` on each feed and union the results, tagged with the feed name."""
    spark = next(iter(feeds.values())).sparkSession
    duplicates_by_feed = run_concurrently(
        spark, [partial(repeated_files, raw) for raw in feeds.values()]
    )
    return union_all(
        files.select(F.lit(feed.name).alias("trip_type"), "*")
        for feed, files in zip(feeds, duplicates_by_feed, strict=True)
    )


def _find_fingerprint_matches(
    raw: DataFrame, data_columns: list[str], seed: int, hash_bits: int
) -> DataFrame:
    # xxhash64 skips nulls, so hash a null flag alongside each column.
    row_hash = f"xxhash64({seed}, {', '.join(f'{name}, isnull({name})' for name in data_columns)})"
    fingerprints = raw.groupBy("source_file").agg(
        F.expr("count(*) AS row_count"),
        F.expr(
            f"sum(CAST(shiftright({row_hash}, {64 - hash_bits}) AS DECIMAL(28))) AS fingerprint"
        ),
        F.expr("min(landed_at) AS landed_at"),
    )
    groups = fingerprints.groupBy("row_count", "fingerprint").agg(
        F.expr("min(struct(landed_at, source_file)).source_file AS original_file"),
        F.expr("count(*) AS group_size"),
    )
    matches = fingerprints.join(
        groups.filter("group_size > 1"), ["row_count", "fingerprint"]
    )
    return matches.drop("fingerprint")


def _have_identical_rows(
    raw: DataFrame, data_columns: list[str], candidates: DataFrame
) -> bool:
    """Return whether every row occurs the same number of times in every file of its candidate group."""
    group_row_key = ["original_file", "group_size", *data_columns]
    return (
        raw.join(broadcast_if_small(candidates.drop("landed_at")), "source_file")
        .groupBy(*group_row_key, "source_file")
        .agg(F.count("*").alias("_copies"))
        .groupBy(*group_row_key)
        .agg(F.expr("count(*) < group_size OR min(_copies) < max(_copies) AS _differs"))
        .filter("_differs")
        .isEmpty()
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file for row count and for invalid, out-of-month and previously delivered rows."""
    return audit_files(read_feeds(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's completeness by arrival lag, to show when its metrics become reliable."""
    return completeness(read_trips(spark, data_dir, [LOAD_TIME, "trip_type"]))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a new name, which once-per-file ingestion cannot detect."""
    return find_duplicate_files_by_feed(read_feeds_with_source_schema(spark, data_dir))
