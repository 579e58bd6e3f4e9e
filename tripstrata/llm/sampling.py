"""Bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 40


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest hashes, in hash order, regardless of partitioning.

    Rows are prefiltered by a hash threshold, so tasks emit only a small multiple of ``size`` rows.
    The input is not deduplicated; pass distinct rows to get a distinct sample.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_BUCKETS))
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash < fraction * _HASH_BUCKETS)
        .orderBy(row_hash, *df.columns)
        .limit(size)
    )
