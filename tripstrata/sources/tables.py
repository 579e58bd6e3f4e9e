"""Parquet-backed tables with atomic commits, so readers never see partial writes.

A :class:`SinkTable` is append-only and written by Spark's file sink. A :class:`VersionedTable`
also supports full and partition overwrites, which plain Parquet cannot do atomically: each
commit is written to a staging folder and published by renaming it. Neither ever deletes a file.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from tripstrata.operators.joins import union_all
from tripstrata.session import default_settings
from tripstrata.sources.files import COMPRESSION, Folder
from tripstrata.sources.filing import PARTITION_COLUMN, PartitionSpec
from tripstrata.sources.scratch import scratch_scope
from tripstrata.sources.streams import batched_file_stream, run_available_now

CommitMetadata = dict[str, int | str]

_CHECKPOINT = "_checkpoint"
_MANIFEST = "_manifest.json"
_APPENDED, _REWRITTEN = "appended", "rewritten"
_LAST_BATCH = "last_batch"
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Without these, Spark re-sorts each task's rows by partition and runs a union of single-task inputs as one task.
_PRESERVE_LAYOUT_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.sql.unionOutputPartitioning": "false",
}


@dataclass(frozen=True)
class SinkTable:
    """An append-only table written by a single stream, with its checkpoint inside the table's folder."""

    spark: SparkSession
    path: str
    schema: StructType

    def append_stream(self, stream: DataFrame) -> list[StreamingQueryProgress]:
        """Append the unprocessed rows of ``stream`` with exactly-once semantics."""
        writer = stream.writeStream.format("parquet").options(
            path=self.path, compression=COMPRESSION
        )
        return run_available_now(writer, f"{self.path}/{_CHECKPOINT}")

    def read(self) -> DataFrame:
        """Read all rows using the table's declared schema."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_appends(self) -> DataFrame:
        """Read the table as a stream."""
        return batched_file_stream(self.spark, self.schema).parquet(self.path)


@dataclass(frozen=True)
class _Manifest:
    """The schema, data folders and commit metadata of one table version."""

    version: int
    schema: dict
    folders: dict[str, int | None]
    """Maps each data folder to its partition value."""
    marks: CommitMetadata
    """Each writer's progress, committed with the data so that replays can be detected."""


class VersionedTable:
    """A table whose commits are atomic, even when they span multiple partitions.

    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_spec: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.filing = partition_spec
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.exists("version=0")

    def is_empty(self) -> bool:
        """Return whether the manifest lists no data folders. Does not run a Spark job."""
        return not self._manifest().folders

    def marks(self) -> CommitMetadata:
        """Return the latest value of each commit metadata key."""
        return self._manifest().marks

    def schema(self) -> StructType:
        """Return the table's current schema."""
        return StructType.fromJson(self._manifest().schema)

    def partitions_of(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per table partition."""
        return dict(df.groupBy(self.filing.partition).count().collect())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits don't affect it."""
        manifest = self._manifest()
        schema = StructType.fromJson(manifest.schema)
        paths = [
            f"{self.path}/{folder}"
            for folder, partition in manifest.folders.items()
            if partitions is None or partition in partitions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def files(self) -> DataFrame:
        """Return the ``path``, ``partition`` and ``length`` in bytes of each active data file."""
        folders = [f"{self.path}/{folder}" for folder in self._manifest().folders]
        files_df = self.spark.read.load(
            folders, format="binaryFile", recursiveFileLookup=True
        )
        partition = F.regexp_extract(
            "path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
        ).try_cast("int")
        return files_df.select("path", partition.alias(PARTITION_COLUMN), "length")

    def read_appends(self) -> DataFrame:
        """Read appended rows as a stream. Overwrites neither interrupt the stream nor re-emit rows."""
        reader = batched_file_stream(self.spark, self.schema())
        return reader.parquet(
            f"{self.path}/version=*/{_APPENDED}", recursiveFileLookup=True
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_staging_name(), _Manifest(0, schema.jsonValue(), {}, {}))

    def append(
        self, df: DataFrame, marks: CommitMetadata | None = None, arranged: bool = False
    ) -> None:
        """Append ``df``. Set ``arranged`` to skip the shuffle if it is already partitioned by day."""
        writer = self.filing.writer(df) if arranged and self.filing else None
        self._commit(df, _APPENDED, replaced=(), marks=marks, writer=writer)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        self._commit(df, _REWRITTEN, replaced=partitions, marks=marks)

    def replace_files(
        self, file_dfs: Iterable[DataFrame], partitions: Collection[int]
    ) -> None:
        """Overwrite the given partitions, writing each pre-sorted DataFrame in ``file_dfs`` as one file.

        Rows are written straight to their file, so no task has to buffer them, regardless of file size.
        """
        with default_settings(self.spark, _PRESERVE_LAYOUT_SETTINGS):
            df = union_all(file_df.coalesce(1) for file_df in file_dfs)
            writer = self.filing.writer(df, is_sorted=True)
            self._commit(df, _REWRITTEN, replaced=partitions, marks=None, writer=writer)

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``source_df`` with ``merge_fn(existing_df, source_df)``."""
        affected_partitions = (
            None
            if self.filing is None or self.is_empty()
            else self.partitions_of(source_df)
        )
        self.replace(
            merge_fn(self.read(affected_partitions), source_df),
            affected_partitions,
            marks,
        )

    def apply_stream(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, CommitMetadata], None],
        output_mode: str = "append",
        after_batch: Callable[[], object] | None = None,
    ) -> list[StreamingQueryProgress]:
        """Call ``process_batch(batch, marks)`` for each new micro-batch of ``stream``.

        ``process_batch`` makes one commit to this table and stores ``marks`` with it. A batch replayed
        after a failure is detected by its committed batch ID, so each takes effect exactly once.
        ``after_batch`` is also called for replayed batches, so it must be idempotent.
        """

        def process_batch_once(batch: DataFrame, batch_id: int) -> None:
            if self.marks().get(_LAST_BATCH) == batch_id:
                # Stateful operators commit their state only when the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                with scratch_scope():
                    process_batch(batch, {_LAST_BATCH: batch_id})
            if after_batch:
                after_batch()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            process_batch_once
        )
        return run_available_now(writer, f"{self.path}/{_CHECKPOINT}")

    def superseded_folders(self, keep_appends: bool = False) -> list[str]:
        """List the data folders that the current version no longer references, for a retention job to expire.

        Set ``keep_appends`` if the table is a streaming source, or a stream started later would miss rows.
        """
        active_folders = self._manifest().folders
        commit_types = [_REWRITTEN] if keep_appends else [_APPENDED, _REWRITTEN]
        return [
            f"{self.path}/{folder}"
            for version in self._folder.numbers("version")
            for commit_type in commit_types
            for folder in self._data_folders(f"version={version}/{commit_type}")
            if folder not in active_folders
        ]

    def _manifest(self) -> _Manifest:
        version = self._folder.last_number("version")
        if version < 0:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return _Manifest(
            **json.loads(self._folder.read_text(f"version={version}/{_MANIFEST}"))
        )

    def _data_folders(self, parent: str) -> dict[str, int | None]:
        if self.filing is None:
            return {parent: None} if self._folder.exists(parent) else {}
        prefix = f"{PARTITION_COLUMN}="
        names = [name for name in self._folder.names(parent) if name.startswith(prefix)]
        return {f"{parent}/{name}": int(name.removeprefix(prefix)) for name in names}

    def _commit(
        self,
        df: DataFrame,
        commit_type: str,
        replaced: Collection[int] | None,
        marks: CommitMetadata | None,
        writer: DataFrameWriter | None = None,
    ) -> None:
        base_manifest = self._manifest() if self.exists() else _Manifest(-1, {}, {}, {})
        version = base_manifest.version + 1
        staging_dir = _staging_name()
        if writer is None:
            writer = (
                self.filing.writer(self.filing.by_day(df)) if self.filing else df.write
            )
        writer.options(**_NO_SUCCESS_FILE).parquet(
            f"{self.path}/{staging_dir}/{commit_type}", compression=COMPRESSION
        )

        folders = {
            folder: partition
            for folder, partition in base_manifest.folders.items()
            if replaced is not None and partition not in replaced
        }
        for folder, partition in self._data_folders(
            f"{staging_dir}/{commit_type}"
        ).items():
            folders[folder.replace(staging_dir, f"version={version}")] = partition
        merged_metadata = {**base_manifest.marks, **(marks or {})}
        self._publish(
            staging_dir,
            _Manifest(version, df.schema.jsonValue(), folders, merged_metadata),
        )

    def _publish(self, staging_dir: str, manifest: _Manifest) -> None:
        self._folder.write_text(
            f"{staging_dir}/{_MANIFEST}", json.dumps(vars(manifest))
        )
        self._folder.rename(staging_dir, f"version={manifest.version}")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it schedules no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def _staging_name() -> str:
    return f"_staging-{uuid.uuid4().hex}"
