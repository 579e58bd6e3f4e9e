"""Profile every raw column per landing month to detect drift in supplier data."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from tripstrata.functions.clock import month_label
from tripstrata.operators.joins import union_all
from tripstrata.sources.dataset import read_feeds_with_source_schema
from tripstrata.sources.feeds import Feed


def profile_columns(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute row, null, NaN and exact distinct counts, plus min and max, per table, landing month and column.

    Columns of the same type are unpivoted together, so each is read once and no value is cast to
    string. Rows are pre-aggregated by value, which reduces the shuffle size for most columns.
    """
    columns_by_type = defaultdict(list)
    for feed, df in feeds.items():
        for field in df.schema:
            columns_by_type[field.dataType].append((feed.table, field.name))
    return union_all(
        _aggregate_profiles(_unpivot_columns(feeds, columns), data_type, columns)
        for data_type, columns in columns_by_type.items()
    )


def _unpivot_columns(
    feeds: Mapping[Feed, DataFrame], columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot the (table, name) ``columns`` to one row per value, identifying each column by its index."""
    unpivoted_feeds = []
    for feed, df in feeds.items():
        stack_args = [
            f"{index}, `{name}`"
            for index, (table, name) in enumerate(columns)
            if table == feed.table
        ]
        if stack_args:
            stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
            with_month = df.withColumn(
                "_month", F.trunc(F.to_date("landed_at"), "month")
            )
            unpivoted_feeds.append(with_month.selectExpr("_month AS month", stack_expr))
    return union_all(unpivoted_feeds)


def _aggregate_profiles(
    unpivoted: DataFrame, data_type: DataType, columns: list[tuple[str, str]]
) -> DataFrame:
    is_nan = (
        F.isnan("value")
        if isinstance(data_type, DoubleType | FloatType)
        else F.lit(False)
    )
    has_value = F.isnotnull("value") & ~is_nan
    numeric_value = (
        F.when(has_value, F.col("value"))
        if isinstance(data_type, NumericType)
        else F.lit(None)
    )
    table_names, column_names = (
        F.lit(list(names)) for names in zip(*columns, strict=True)
    )
    return (
        unpivoted.groupBy("column_no", "month", "value")
        .count()
        .groupBy("column_no", "month")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.isnull("value").cast("int") * F.col("count")).alias("null_count"),
            F.sum(is_nan.cast("int") * F.col("count")).alias("nan_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.min(numeric_value.cast("double")).alias("min_value"),
            F.max(numeric_value.cast("double")).alias("max_value"),
        )
        .select(
            table_names[F.col("column_no")].alias("table_name"),
            month_label("month").alias("landing_month"),
            column_names[F.col("column_no")].alias("column_name"),
            F.expr("* EXCEPT (column_no, month)"),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw trip feeds per landing month."""
    return profile_columns(read_feeds_with_source_schema(spark, data_dir))
