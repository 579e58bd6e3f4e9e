"""Run numpy kernels over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import tripstrata
from tripstrata.sources.files import Folder
from tripstrata.sources.scratch import scratch_folder

SLICE_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it isn't installed."""
    package_dir = Path(tripstrata.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    parent_dir, _, file_name = f"{scratch_folder(spark, 'library')}.zip".rpartition("/")
    Folder(spark, parent_dir).write_bytes(file_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(Folder(spark, f"{parent_dir}/{file_name}").uri())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to slices of whole rows with about ``slice_bytes`` of ``text`` to limit memory use."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), slice_bytes
            ):
                yield pa.record_batch(kernel(batch.slice(start, end - start)))

    return map_batches(df, process_batches, schema)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into ``(start, end)`` slices whose total size, excluding the last item, is below ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return zip(bounds, bounds[1:], strict=False)
