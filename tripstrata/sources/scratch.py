"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tripstrata.sources.files import COMPRESSION, Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_init_lock = threading.Lock()
_written_in_scope: ContextVar[list[Folder] | None] = ContextVar(
    "written_in_scope", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tripstrata-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts
    until the Python process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    with _init_lock:
        return _local_folder().name


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tripstrata-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``rows`` to scratch space, optionally partitioned by ``partition_by``, and read them back.

    This truncates the lineage, lets multiple consumers reuse the result even after executor loss,
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    rows.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _folder_by_df[materialized_df] = Folder(spark, path)
    if (scope_folders := _written_in_scope.get()) is not None:
        scope_folders.append(_folder_by_df[materialized_df])
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything :func:`materialize` wrote in this scope. Save or show results before then."""
    scope_folders: list[Folder] = []
    token = _written_in_scope.set(scope_folders)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        for folder in scope_folders:
            folder.remove()
