"""Compaction of the small files that incremental runs accumulate in a table."""

import math
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import union_all
from tripstrata.operators.tasks import task_count
from tripstrata.sources.filing import PARTITION_COLUMN
from tripstrata.sources.scratch import materialize, scratch_scope
from tripstrata.sources.store import Store
from tripstrata.sources.tables import VersionedTable

TARGET_FILE_BYTES = 128 << 20
SMALL_FILE_BYTES = 32 << 20

# Chunks are never split across files, so each file needs several to keep file sizes balanced.
_CHUNKS_PER_FILE = 8


def get_partition_file_stats(table: VersionedTable) -> DataFrame:
    """Return the current number of ``files`` and their total ``bytes`` for each ``partition``."""
    return (
        table.files()
        .groupBy("partition")
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(
    store: Store,
    name: str,
    target_bytes: int = TARGET_FILE_BYTES,
    small_bytes: int = SMALL_FILE_BYTES,
) -> list[int]:
    """Compact month partitions with multiple files averaging under ``small_bytes``, and return those months.

    Output files are sorted by time and cover narrow time ranges, so date filters can skip most of them.
    Rows are unchanged, other partitions are untouched, and streaming readers see no new data.
    Rows are sorted in small chunks that are then concatenated, so task memory is independent of
    both the partition size and ``target_bytes``.
    """
    if target_bytes < 2 * small_bytes:
        raise ValueError("the target must be at least twice the size of a small file")
    table, compacted_months = store.table(name), set()
    # Rows compress better after compaction, so a partition may need a second pass.
    while (
        fragmented := get_partition_file_stats(table)
        .filter(f"files > 1 AND bytes < files * {small_bytes}")
        .collect()
    ):
        files_per_month = {
            month: math.ceil(size / target_bytes) for month, _, size in fragmented
        }
        min_chunks = (
            _CHUNKS_PER_FILE * sum(size for _, _, size in fragmented) // target_bytes
        )
        with scratch_scope():
            chunks = _write_sorted_chunks(table, list(files_per_month), min_chunks)
            table.replace_files(
                _group_chunks_into_files(chunks, files_per_month), files_per_month
            )
        compacted_months |= files_per_month.keys()
    return sorted(compacted_months)


def _write_sorted_chunks(
    table: VersionedTable, months: list[int], min_chunks: int
) -> DataFrame:
    """Materialise the given months as small sorted scratch files whose names sort in time order."""
    df = table.read(months)
    num_tasks = max(task_count(table.spark, df.count()), min_chunks)
    # Salt with the row index to spread a skewed day or timestamp across chunks, even for identical rows.
    salted = df.withColumn("_place", F.col("_metadata.row_index"))
    partitioned = salted.repartitionByRange(
        num_tasks, table.filing.time, "_place"
    ).drop("_place")
    return materialize(
        table.filing.in_order(partitioned),
        "sorted-pieces",
        partition_by=[PARTITION_COLUMN],
    )


def _group_chunks_into_files(
    chunks: DataFrame, files_per_month: dict[int, int]
) -> list[DataFrame]:
    """Group each month's consecutive chunks into one DataFrame per output file, balanced by row count."""
    file_name = F.col("_metadata.file_name")
    chunk_sizes = sorted(chunks.groupBy(PARTITION_COLUMN, file_name).count().collect())
    total_rows = Counter()
    assigned_rows = Counter()
    chunks_by_file = defaultdict(list)
    for month, _, row_count in chunk_sizes:
        total_rows[month] += row_count
    for month, name, row_count in chunk_sizes:
        file_index = (
            (assigned_rows[month] + row_count // 2)
            * files_per_month[month]
            // total_rows[month]
        )
        chunk = chunks.filter((F.col(PARTITION_COLUMN) == month) & (file_name == name))
        chunks_by_file[month, file_index].append(chunk.drop(PARTITION_COLUMN))
        assigned_rows[month] += row_count
    return [union_all(file_chunks) for file_chunks in chunks_by_file.values()]
