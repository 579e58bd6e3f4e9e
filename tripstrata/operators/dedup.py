"""Duplicate detection and deterministic deduplication by key. Null keys compare as equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import MAX_BROADCAST_BYTES, join_null_safe
from tripstrata.operators.tasks import use_small_partitions
from tripstrata.sources.scratch import materialize

MAX_BROADCAST_HASHES = MAX_BROADCAST_BYTES // 16


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], keep_max: bool = False
) -> DataFrame:
    """Keep the minimum (or maximum) row per key by the ``order`` columns. Nulls sort first, NaN last.

    ``keys`` and ``order`` must cover all columns. Using an aggregate instead of a window removes
    duplicates map-side before the shuffle, so even heavily skewed keys are safe. If only key columns
    are used downstream, the optimizer reduces this to a hash-based distinct.
    """
    agg_func = F.max if keep_max else F.min
    deduplicated = rows.groupBy(*keys).agg(agg_func(F.struct(*order)).alias("_row"))
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )


def first_sightings(
    rows: DataFrame,
    seen: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Deduplicate ``rows`` with :func:`deduplicate_by_key` and drop keys already in ``seen``.

    Only the key columns of ``seen`` are read. If ``row_count``, the number of ``rows``, is small
    enough, their key hashes are broadcast so that most of ``seen`` is never shuffled.
    """
    seen_keys = seen.select(*keys)
    if row_count <= MAX_BROADCAST_HASHES:
        hashes = F.broadcast(rows.select(F.xxhash64(*keys).alias("_hash")))
        seen_keys = seen_keys.join(
            hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi"
        )
    return join_null_safe(
        deduplicate_by_key(rows, keys, order), seen_keys, keys, "left_anti"
    )


def find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``_hash`` (the ``xxhash64`` of the keys) that occurs more than once.

    The result is hinted to avoid a sort-merge join: broadcast if small, otherwise shuffle hash.
    Per-partition hash tables cannot spill, so the hint is omitted if they would be too large.
    """
    hashes = (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"))
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    # Most keys are unique, so each task's aggregation holds an entry for nearly every input row.
    with use_small_partitions(rows.sparkSession):
        duplicates = materialize(hashes, "repeated-keys")
    count = duplicates.count()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if count <= MAX_BROADCAST_HASHES:
        return F.broadcast(duplicates)
    return (
        duplicates.hint("shuffle_hash")
        if count <= MAX_BROADCAST_HASHES * num_partitions
        else duplicates
    )


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions.

    Only 8 bytes per key are shuffled to find them, so expensive duplicate handling can skip the vast
    majority of rows.
    """
    return rows.join(
        find_duplicate_hashes(rows, keys),
        F.xxhash64(*keys) == F.col("_hash"),
        "left_semi",
    )
