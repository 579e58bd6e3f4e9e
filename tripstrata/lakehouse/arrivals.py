"""Trigger a pipeline run when new files arrive in the landing folder."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstrata.lakehouse.runs import DEFAULT_POLICY, RunPolicy, run_with_retry
from tripstrata.lakehouse.update import update_lakehouse
from tripstrata.sources.streams import LISTING_SCHEMA, file_stream

logger = logging.getLogger(__name__)


def watch_landing(
    spark: SparkSession,
    landing_path: str,
    storage_path: str,
    policy: RunPolicy = DEFAULT_POLICY,
    poll_seconds: float = 60,
    job: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start a stream that runs ``job``, by default an incremental update, when new files appear.

    The stream lists file paths without reading their content. Spark runs one micro-batch at a time,
    so files that arrive during a run are queued for the next one, even across a watcher restart. If a
    run exhausts its retries, the watcher keeps running and the next triggered run processes the backlog.
    """
    job = job or partial(update_lakehouse, spark, landing_path, storage_path)

    def trigger_run(new_files_df: DataFrame, _batch_id: int) -> None:
        cause = f"{new_files_df.count()} files arrived"
        try:
            run_with_retry(spark, storage_path, job, policy, cause)
        except Exception:
            logger.exception(
                "the run failed after all retries; waiting for the next arrival"
            )

    reader = file_stream(spark, LISTING_SCHEMA).format("binaryFile")
    return (
        reader.load(landing_path, recursiveFileLookup=True)
        .select("path")
        .writeStream.foreachBatch(trigger_run)
        .option("checkpointLocation", f"{storage_path}/_arrivals")
        .trigger(processingTime=f"{poll_seconds} seconds")
        .start()
    )
