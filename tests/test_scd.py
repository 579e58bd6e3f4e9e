"""Test SCD Type 1 and Type 2 tables against a row-by-row replay of the change log."""

import random
from dataclasses import replace
from datetime import timedelta
from itertools import groupby

import pytest

from tests.compare import assert_same_rows
from tests.rows import day, make_df
from tripstrata.operators import scd
from tripstrata.sources.scratch import materialize

COLUMNS = "id int, colour string, size int, seen timestamp_ntz"
CHANGE_LOG = scd.ChangeLog(
    ("id",), "seen", ("colour", "size"), greatest_wins=True, slice_seconds=3600
)


def make_random_changes(count=4000):
    choice = random.Random(11).choice
    timestamps = [day(1) + timedelta(minutes=13 * step) for step in range(20)]
    return [
        (
            choice([None, *range(300)]),
            choice(["red", "red", "blue", None]),
            choice([1, 1, 1, 2, None]),
            choice(timestamps),
        )
        for _ in range(count)
    ]


def replay_changes(changes, greatest_wins=True):
    def nulls_first_key(row):
        return [(value is not None, value) for value in row]

    versions = []
    for key in {row[0] for row in changes}:
        previous_values, key_versions = (None, None), []
        rows = sorted((row for row in changes if row[0] == key), key=lambda row: row[3])
        for timestamp, tied_rows in groupby(rows, key=lambda row: row[3]):
            selected_row = (max if greatest_wins else min)(
                tied_rows, key=nulls_first_key
            )
            values = tuple(
                old if new is None else new
                for old, new in zip(previous_values, selected_row[1:3], strict=True)
            )
            if key_versions and values == previous_values:
                key_versions[-1][3] = timestamp
                continue
            if key_versions:
                key_versions[-1][5] = timestamp
            key_versions.append([key, *values, timestamp, timestamp, None])
            previous_values = values
        versions += key_versions
    return versions


def get_current_values(versions):
    return [version[:4] for version in versions if version[5] is None]


@pytest.mark.parametrize(
    "log", [CHANGE_LOG, replace(CHANGE_LOG, slice_seconds=None, greatest_wins=False)]
)
def test_full_rebuild_matches_replay(spark, log):
    changes = make_random_changes()
    expected = replay_changes(changes, log.greatest_wins)
    assert_same_rows(scd.history(make_df(spark, changes, COLUMNS), log), expected)
    assert_same_rows(
        scd.current_values(make_df(spark, changes, COLUMNS), log),
        get_current_values(expected),
    )


@pytest.mark.parametrize("in_time_order", [False, True])
def test_incremental_merge_matches_replay_after_each_batch(spark, in_time_order):
    changes = make_random_changes()
    if in_time_order:
        changes.sort(key=lambda row: row[3])
    empty_df = make_df(spark, [], COLUMNS)
    history_df = scd.history(empty_df, CHANGE_LOG)
    current_df = scd.current_values(empty_df, CHANGE_LOG)
    for start, end in [(0, 2500), (2500, 2900), (2500, 2900), (2900, 4000)]:
        batch_df = make_df(spark, changes[start:end], COLUMNS)
        archive_df = make_df(spark, changes[:end], COLUMNS)
        history_df = materialize(
            scd.merge_history(history_df, batch_df, archive_df, CHANGE_LOG), "history"
        )
        current_df = materialize(
            scd.merge_current_values(current_df, batch_df, archive_df, CHANGE_LOG),
            "current",
        )
        expected = replay_changes(changes[:end])
        assert_same_rows(history_df, expected)
        assert_same_rows(current_df, get_current_values(expected))


def test_in_order_changes_do_not_read_archive(spark):
    initial_df = make_df(spark, [(1, "red", 1, day(1))], COLUMNS)
    updates_df = make_df(spark, [(1, "blue", None, day(2))], COLUMNS)
    failing_archive_df = spark.range(1).selectExpr(
        "int(raise_error('read')) AS id",
        "'' AS colour",
        "1 AS size",
        "localtimestamp() AS seen",
    )
    assert_same_rows(
        scd.merge_history(
            scd.history(initial_df, CHANGE_LOG),
            updates_df,
            failing_archive_df,
            CHANGE_LOG,
        ),
        [(1, "red", 1, day(1), day(1), day(2)), (1, "blue", 1, day(2), day(2), None)],
    )
    assert_same_rows(
        scd.merge_current_values(
            initial_df, updates_df, failing_archive_df, CHANGE_LOG
        ),
        [(1, "blue", 1, day(2))],
    )


def test_late_arriving_change_splits_existing_version(spark):
    initial_changes = [(1, "red", 1, day(day_number)) for day_number in (1, 2, 4, 5)]
    late_changes = [(1, "blue", None, day(3))]
    history_df = scd.history(make_df(spark, initial_changes, COLUMNS), CHANGE_LOG)
    assert_same_rows(
        scd.merge_history(
            history_df,
            make_df(spark, late_changes, COLUMNS),
            make_df(spark, initial_changes + late_changes, COLUMNS),
            CHANGE_LOG,
        ),
        [
            (1, "red", 1, day(2), day(1), day(3)),
            (1, "blue", 1, day(3), day(3), day(4)),
            (1, "red", 1, day(5), day(4), None),
        ],
    )
