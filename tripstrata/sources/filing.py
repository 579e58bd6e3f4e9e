"""Time-based partitioning and sorting, so reads and writes of a few days skip unrelated files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter

PARTITION_COLUMN = "partition"


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning and sort order, defined by column expressions that must never be null."""

    partition: Column
    """Integer partition key, such as pickup month. Each partition directory can be overwritten independently."""
    day: Column
    """Rebalance key. Each day's rows are written together, so file count does not grow with task count."""
    time: Column
    """Sort key within files, which lets time filters skip files and pages."""

    def by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance by day, so adaptive execution coalesces small days and splits skewed ones across tasks."""
        return df.withColumn("_day", self.day).hint("rebalance", "_day").drop("_day")

    def in_order(self, df: DataFrame) -> DataFrame:
        """Add ``PARTITION_COLUMN`` and sort each task's rows by that column, then by time."""
        return df.withColumn(PARTITION_COLUMN, self.partition).sortWithinPartitions(
            PARTITION_COLUMN, self.time
        )

    def writer(self, df: DataFrame, is_sorted: bool = False) -> DataFrameWriter:
        """Return a writer that produces one sorted file per task and partition."""
        sorted_df = (
            df.withColumn(PARTITION_COLUMN, self.partition)
            if is_sorted
            else self.in_order(df)
        )
        return sorted_df.write.partitionBy(PARTITION_COLUMN)
