"""Jobs return the same result when their tasks fail after emitting partial output and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import assert_same_rows, to_sorted_tuples
from tripstrata.llm.near_duplicates import near_duplicate_components
from tripstrata.llm.packing import packed_piece_report
from tripstrata.llm.warc import archive_round_trip
from tripstrata.session import build_session

# Jobs whose tasks write files or assign row numbers.
JOBS = (archive_round_trip, near_duplicate_components, packed_piece_report)


def run_with_dying_tasks(data_dir, shared_folder):
    """Return each job's rows and retry count under injected failures. Needs its own session, hence its own process."""
    spark = build_session(
        "local[4,2]",
        {"spark.checkpoint.dir": shared_folder, "spark.sql.shuffle.partitions": "3"},
    )
    spark.sparkContext.setLogLevel("OFF")
    original_map_in_arrow = DataFrame.mapInArrow
    retries = spark.sparkContext.accumulator(0)

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure made up for the test")
            retries.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    DataFrame.mapInArrow = flaky_map_in_arrow
    results = []
    for job in JOBS:
        retries.value = 0
        results.append((to_sorted_tuples(job(spark, data_dir)), retries.value))
    spark.stop()
    return results


def test_task_retries_do_not_drop_or_duplicate_rows(spark, corpus_dir, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        results = pool.submit(run_with_dying_tasks, corpus_dir, str(tmp_path)).result()
    for job, (rows, retries) in zip(JOBS, results, strict=True):
        assert retries > 0
        assert_same_rows(job(spark, corpus_dir), rows)
