"""Helpers for reading file streams and running queries with the ``availableNow`` trigger."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

# By default Spark skips files that are a week older than the newest one. A late-arriving file that was
# copied with its original modification time must still be loaded.
MAX_FILE_AGE = "36500d"

FILES_PER_BATCH = 20_000
FILES_PER_BATCH_SETTING = "spark.tripstrata.filesPerBatch"

LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def file_stream(spark: SparkSession, schema: StructType | str) -> DataStreamReader:
    """Return a stream reader that processes each file once, however late it arrives."""
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)


def batched_file_stream(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a file stream reader that limits the number of files per micro-batch.

    This lets a large backlog be checkpointed incrementally and avoids one huge shuffle. The session's
    ``FILES_PER_BATCH_SETTING`` sets the limit. It never affects which trips are stored, but when
    duplicates span batches, the row from the file with the older modification time is kept.
    """
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, None) or FILES_PER_BATCH
    return file_stream(spark, schema).option("maxFilesPerTrigger", max_files)


def as_glob_path(parent: str, name: str) -> str:
    """Return ``parent/name`` as a glob, so that a stream accepts a single file or a missing folder."""
    return f"{parent}/{{{name}}}"


def run_available_now(
    writer: DataStreamWriter, checkpoint_path: str
) -> list[StreamingQueryProgress]:
    """Resume from ``checkpoint_path``, process all available input, and return recent batch progress."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query.recentProgress
