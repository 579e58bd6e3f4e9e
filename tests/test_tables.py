"""Test atomic table writes and the location and cleanup of scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import make_df
from tripstrata.session import run_concurrently
from tripstrata.sources.files import Folder
from tripstrata.sources.filing import PartitionSpec
from tripstrata.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    shared_folder,
)
from tripstrata.sources.tables import SinkTable, VersionedTable

JAN, FEB, MAR = 1, 2, 3


@pytest.fixture
def table(spark, storage):
    return VersionedTable(
        spark, storage, PartitionSpec(F.col("month"), F.col("month"), F.col("amount"))
    )


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, list(records), "month int, amount int")


def test_read_raises_until_table_is_created(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_missing(rows().schema)
    assert table.read().dtypes == rows().dtypes
    assert table.is_empty() and table.read().count() == 0


def test_replace_overwrites_or_clears_only_target_partitions(table, rows):
    table.append(rows((JAN, 1), (FEB, 2), (MAR, 3)))
    january_files = table.read([JAN]).inputFiles()
    table.replace(rows((FEB, 20)), partitions=[FEB, MAR])
    assert_same_rows(table.read(), [(JAN, 1), (FEB, 20)])
    assert table.read([JAN]).inputFiles() == january_files
    assert [Path(path).name for path in table.superseded_folders()] == [
        "partition=2",
        "partition=3",
    ]


def test_reads_have_snapshot_isolation(table, rows):
    table.append(rows((JAN, 1)))
    snapshot_df = table.read()
    table.replace(rows((JAN, 2)))
    assert_same_rows(snapshot_df, [(JAN, 1)])


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows((JAN, 1)), {"run": 1})
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        f"{JAN} AS month", "if(id = 7, raise_error('lost'), int(id)) AS amount"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, marks={"run": 2})
    assert_same_rows(table.read(), [(JAN, 1)])
    assert table.marks() == {"run": 1}


def test_append_stream_skips_rewrites(spark, table, rows, tmp_path):
    sink = SinkTable(spark, str(tmp_path / "copy"), rows().schema)
    table.append(rows((JAN, 1)))
    sink.append_stream(table.read_appends())
    table.append(rows((JAN, 2)))
    table.replace(table.read().withColumn("amount", F.col("amount") * 10))
    table.append(rows((FEB, 3)))
    sink.append_stream(table.read_appends())
    assert_same_rows(sink.read(), [(JAN, 1), (JAN, 2), (FEB, 3)])


def test_finds_latest_version_for_any_version_count(spark, tmp_path):
    for version in range(20):
        assert Folder(spark, str(tmp_path)).last_number("version") == version - 1
        (tmp_path / f"version={version}").mkdir()


def test_rename_fails_if_destination_exists(spark, storage):
    folder = Folder(spark, storage)
    folder.write_text("mine/note", "a")
    folder.write_text("theirs/note", "b")
    with pytest.raises(FileExistsError):
        folder.rename("mine", "theirs")
    assert folder.read_text("theirs/note") == "b"


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows((JAN, 1)), "example").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_files_written_in_scope(spark, rows):
    def write_scratch_file():
        return materialize(rows((JAN, 1)), "example").inputFiles()[0]

    unscoped_path = write_scratch_file()
    with scratch_scope():
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
    assert [
        Folder(spark, path).exists() for path in (unscoped_path, *scoped_paths)
    ] == [True, False, False]


def test_release_deletes_scratch_files_but_not_table_files(spark, table, rows):
    table.append(rows((JAN, 1)))
    scratch_df = materialize(table.read(), "example")
    paths = [scratch_df.inputFiles()[0], table.read().inputFiles()[0]]
    release(scratch_df, table.read())
    assert [Folder(spark, path).exists() for path in paths] == [False, True]


def test_temp_dir_fallback_requires_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert shared_folder(make_fake_session("local[2]"))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_folder(make_fake_session(master))
