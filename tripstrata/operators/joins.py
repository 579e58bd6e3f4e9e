"""Join and union helpers: null-safe joins, salted joins and size-checked broadcasts."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.predicates import all_of

MAX_BROADCAST_BYTES = 32 << 20

MAX_SALTED_KEYS = 2000
ROWS_PER_SALT = 200
_SALT_COUNTS = (1024, 128, 16, 2)


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe key equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    ``key_counts`` has one row per ``key``, with its approximate row count in ``df`` as ``copies``; it
    affects only the plan. The ``MAX_SALTED_KEYS`` most frequent keys are salted by the ``salt_by``
    column, so no key beyond that limit can hold more than ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    salts = _salts_per_key(key_counts, key)
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), salts))
    exploded = lookup.withColumn("_salts", F.sequence(F.lit(0), salts - 1)).withColumn(
        "_salt", F.explode_outer("_salts")
    )
    return salted.join(exploded.drop("_salts"), [key, "_salt"], how).drop("_salt")


def _salts_per_key(key_counts: DataFrame, key: str) -> Column:
    """Return the number of salts per key. Keys are matched by hash, since collisions are harmless."""
    frequent_keys = key_counts.filter(F.col("copies") > ROWS_PER_SALT).select(
        F.hash(key), "copies"
    )
    hot_keys = frequent_keys.orderBy(F.desc("copies")).limit(MAX_SALTED_KEYS).collect()
    cases = []
    for salts, lower_tier in pairwise((*_SALT_COUNTS, 1)):
        if hashes := [
            str(key_hash)
            for key_hash, count in hot_keys
            if count > lower_tier * ROWS_PER_SALT
        ]:
            cases.append(
                F.when(F.expr(f"hash(`{key}`) IN ({', '.join(hashes)})"), salts)
            )
    return F.coalesce(*cases, F.lit(1))


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size. Supports numeric, datetime, string and numeric array columns."""
    fixed_bytes = 8 * (len(df.columns) + 1)
    string_sizes = [
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    array_sizes = [
        f"8 * nvl(array_size(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    return F.expr(" + ".join([f"{fixed_bytes}L", *string_sizes, *array_sizes]))


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a materialized DataFrame's estimated size is at most ``max_bytes``."""
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized lookup if its estimated size is at most ``max_bytes``.

    A larger lookup is returned unchanged and uses a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    return F.broadcast(lookup) if is_small(lookup, max_bytes) else lookup
