"""Exact quantiles per group, without ever sorting or holding a large group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.measures import sum_columns
from tripstrata.functions.predicates import any_of
from tripstrata.operators.joins import broadcast_if_small, union_all
from tripstrata.sources.scratch import materialize

MAX_SORTED_VALUES = 250_000
BUCKETS_PER_QUANTILE = 32


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    means: Mapping[str, str] | None = None,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return each group's ``row_count`` n and, for each quantile q, the value at rank ``ceil(q * n)``.

    Rows are counted per value with map-side aggregation, and only those counts are sorted. Groups
    with more than ``max_sorted_values`` distinct values are first compressed in parallel. ``means``
    maps output names to columns that are averaged in the same aggregation. Keys and values must not
    be null or NaN.
    """
    means = means or {}
    partial_aggs = [
        F.expr(f"{agg}({col}) AS _{agg}_{col}")
        for col in means.values()
        for agg in ("sum", "count")
    ]
    counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"), *partial_aggs),
        "values",
    )
    counts = _compress_large_groups(
        counts, list(keys), value_col, quantiles, max_sorted_values
    )
    quantile_aggs = [
        F.min(F.when(_contains_quantile(q), F.col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    mean_aggs = [
        F.try_divide(F.sum(f"_sum_{col}"), F.sum(f"_count_{col}")).alias(name)
        for name, col in means.items()
    ]
    return (
        _with_positions(counts, keys, value_col)
        .groupBy(*keys, "row_count")
        .agg(*quantile_aggs, *mean_aggs)
    )


def _compress_large_groups(
    counts: DataFrame,
    keys: list[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    max_values: int,
) -> DataFrame:
    """Compress the value counts of oversized groups while preserving the requested quantiles."""
    # Each pass keeps one bucket's values per quantile and one row per other bucket, so this limit is reachable.
    num_buckets = BUCKETS_PER_QUANTILE * len(quantiles)
    limit = max(max_values, 2 * num_buckets)
    small_group_counts = []
    while True:
        large_groups = counts.groupBy(*keys).count().filter(F.col("count") > limit)
        if large_groups.isEmpty():
            return union_all([*small_group_counts, counts])
        large_groups = broadcast_if_small(materialize(large_groups, "crowded-groups"))
        small_group_counts.append(counts.join(large_groups, keys, "left_anti"))
        bucketed = _with_buckets(
            counts.join(large_groups, keys, "left_semi"), keys, value_col, num_buckets
        )
        counts = materialize(
            _collapse_non_quantile_buckets(bucketed, keys, value_col, quantiles),
            "values",
        )


def _with_buckets(
    counts: DataFrame, keys: list[str], value_col: str, num_buckets: int
) -> DataFrame:
    """Split each group into range buckets with roughly equal numbers of distinct values."""
    splits = F.percentile_approx(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 16 * num_buckets
    )
    group_splits = broadcast_if_small(
        materialize(counts.groupBy(*keys).agg(splits.alias("_cuts")), "cuts")
    )
    bucket = F.array_size(F.filter("_cuts", lambda split: split < F.col(value_col)))
    return counts.join(group_splits, keys).withColumn("_band", bucket).drop("_cuts")


def _collapse_non_quantile_buckets(
    bucketed: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Collapse each bucket that contains no quantile to one row, preserving ranks in the other buckets."""
    histogram = _with_positions(
        bucketed.groupBy(*keys, "_band").agg(*sum_columns("_rows")), keys, "_band"
    )
    has_quantile = any_of(_contains_quantile(q) for q in quantiles.values())
    buckets = materialize(
        histogram.select(*keys, "_band", has_quantile.alias("_wanted")), "bands"
    )
    additive_cols = [
        name for name in bucketed.columns if name not in (*keys, value_col, "_band")
    ]
    return (
        bucketed.join(broadcast_if_small(buckets), [*keys, "_band"])
        .groupBy(*keys, "_band", F.when(F.col("_wanted"), F.col(value_col)))
        .agg(F.min(value_col).alias(value_col), *sum_columns(*additive_cols))
        .select(*keys, value_col, *additive_cols)
    )


def _with_positions(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_last": F.sum("_rows").over(running_window),
            "row_count": F.sum("_rows").over(full_window),
        }
    )


def _contains_quantile(quantile: Fraction) -> Column:
    numerator, denominator = quantile.as_integer_ratio()
    return F.expr(
        f"(row_count * {numerator} + {denominator - 1}) div {denominator} BETWEEN _last - _rows + 1 AND _last"
    )
