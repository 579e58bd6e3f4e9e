"""Task sizing for sorts and aggregations, so that larger inputs use more tasks instead of larger ones."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tripstrata.session import default_settings

ROWS_PER_TASK = 1_000_000
ROWS_PER_TASK_SETTING = "spark.tripstrata.rowsPerTask"

_MIN_ROWS_PER_TASK = 20_000

# Spark sizes partitions by compressed bytes, but trip data expands 10x or more in a sort or hash table.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, None) or ROWS_PER_TASK)


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for sorting ``row_count`` rows, increased if cores would be idle."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / rows_per_task(spark)), usable_cores, 1)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small input and shuffle partitions within the context, unless the session configures their size."""
    return default_settings(spark, _SMALL_PARTITION_SETTINGS)
