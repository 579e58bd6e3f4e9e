"""Slowly changing dimensions from a change log: current values (type 1) and history (type 2).

In both types, null means "not provided" and never overwrites a value, and keys are never deleted.
Each type supports a full rebuild from the log and an incremental merge of one batch into stored
rows. Merges produce the same result as a rebuild, however the log is ordered, batched or replayed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripstrata.functions.clock import epoch_micros, window_start_micros
from tripstrata.functions.predicates import any_of
from tripstrata.operators.dedup import deduplicate_by_key
from tripstrata.operators.joins import broadcast_if_small, join_null_safe, union_all
from tripstrata.sources.scratch import materialize

START_AT = "__start_at"
END_AT = "__end_at"


@dataclass(frozen=True)
class ChangeLog:
    """Column roles and processing options for a change log.

    Attributes:
        keys: the columns that identify an entity; nulls compare as equal.
        sequence: the wall-clock timestamp column that orders an entity's changes; never null.
        values: all other columns, in tie-breaking order.
        greatest_wins: whether to keep the maximum or minimum row among those with the same key and time.
        slice_seconds: time slice length, for logs with a few frequently repeated keys. Each key's log
            is split into slices, and no-op updates are removed from all slices in parallel before
            any task processes an entire key.
    """

    keys: tuple[str, ...]
    sequence: str
    values: tuple[str, ...]
    greatest_wins: bool
    slice_seconds: int | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of the log."""
        return (*self.keys, *self.values, self.sequence)


def current_values(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Build SCD type 1: one row per key, with each column's latest non-null value and the latest timestamp."""
    latest_values = [
        F.expr(
            f"max_by({name}, {log.sequence}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in log.values
    ]
    latest_ts = F.max(log.sequence).alias(log.sequence)
    return _break_ties(changes, log).groupBy(*log.keys).agg(*latest_values, latest_ts)


def history(
    changes: DataFrame, log: ChangeLog, tracked: tuple[str, ...] | None = None
) -> DataFrame:
    """Build SCD type 2: one row per interval in which a key's ``tracked`` values were unchanged.

    A version is valid from ``__start_at`` until ``__end_at``, which is null for the current version.
    The sequence column is updated in place and records when the version was last seen.
    """
    tracked = tracked or log.values
    window = Window.partitionBy(*log.keys).orderBy(log.sequence)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_ts = F.lag(log.sequence).over(window)
    version_starts = (
        _compact_change_log(changes, log, tracked)
        .select(
            *log.keys,
            *[
                F.last(name, ignorenulls=True).over(running_window).alias(name)
                for name in tracked
            ],
            log.sequence,
            previous_ts.alias("_report_before"),
            F.max(log.sequence).over(full_window).alias("_last_report"),
            (previous_ts.isNull() | _has_value_change(tracked, window)).alias(
                "_starts"
            ),
        )
        .filter("_starts")
    )
    return version_starts.select(
        *log.keys,
        *tracked,
        F.coalesce(F.lead("_report_before").over(window), "_last_report").alias(
            log.sequence
        ),
        F.col(log.sequence).alias(START_AT),
        F.lead(log.sequence).over(window).alias(END_AT),
    )


def merge_current_values(
    stored: DataFrame, batch: DataFrame, archive: DataFrame, log: ChangeLog
) -> DataFrame:
    """Return the SCD type 1 rows after upserting ``batch`` into ``stored``.

    A stored row summarizes all earlier changes to its key. Only keys with out-of-order changes are
    recomputed from ``archive``, which must contain at least all changes applied so far.
    """
    changed_keys = _changed_keys(batch, log)
    unaffected = join_null_safe(stored, changed_keys, log.keys, "left_anti")
    affected = materialize(
        join_null_safe(stored, changed_keys, log.keys, "inner"), "touched-rows"
    )
    in_order = F.col(log.sequence) < F.col("_earliest")
    changes = [batch, affected.filter(in_order)]

    out_of_order = affected.filter(~in_order).select(*log.keys)
    if not out_of_order.isEmpty():
        changes.append(
            join_null_safe(
                archive, broadcast_if_small(out_of_order), log.keys, "left_semi"
            )
        )

    updated = current_values(union_all(df.select(*log.columns) for df in changes), log)
    return unaffected.unionByName(updated)


def merge_history(
    stored: DataFrame, batch: DataFrame, archive: DataFrame, log: ChangeLog
) -> DataFrame:
    """Return the SCD type 2 rows after merging ``batch`` into ``stored``.

    Versions that ended before a key's earliest new change are unaffected. The version in effect at that
    change is reopened from its stored values. ``archive`` must contain at least all changes applied so
    far; it is replayed only for keys with out-of-order changes, starting from that version.
    """
    change_ts = F.col(log.sequence)
    start_ts = F.col(START_AT)
    earliest_ts = F.col("_earliest")
    versions = join_null_safe(stored, _changed_keys(batch, log), log.keys, "left")
    is_unaffected = F.coalesce(F.col(END_AT) < earliest_ts, earliest_ts.isNull())
    affected = materialize(versions.filter(~is_unaffected), "touched-versions")
    reopened = affected.filter(start_ts < earliest_ts)
    changes = [
        batch,
        reopened.withColumn(log.sequence, start_ts),
        reopened.filter(change_ts < earliest_ts),
    ]

    out_of_order = affected.filter(change_ts >= earliest_ts)
    if not out_of_order.isEmpty():
        bounds = out_of_order.groupBy(*log.keys, "_earliest").agg(
            F.min(START_AT).alias(START_AT)
        )
        replayed = join_null_safe(
            archive, broadcast_if_small(bounds), log.keys, "inner"
        )
        changes.append(
            replayed.filter((change_ts > start_ts) | (change_ts >= earliest_ts))
        )

    rebuilt = history(union_all(df.select(*log.columns) for df in changes), log)
    return versions.filter(is_unaffected).drop("_earliest").unionByName(rebuilt)


def _break_ties(changes: DataFrame, log: ChangeLog) -> DataFrame:
    # Spark sorts fastest when the highest-cardinality column comes first.
    keys = (log.sequence, *log.keys) if log.slice_seconds else (*log.keys, log.sequence)
    return deduplicate_by_key(
        changes.select(*log.columns), keys, log.values, log.greatest_wins
    )


def _changed_keys(batch: DataFrame, log: ChangeLog) -> DataFrame:
    """Return each key's earliest change time in the batch, broadcast if small to avoid shuffling stored rows."""
    keys = batch.groupBy(*log.keys).agg(F.min(log.sequence).alias("_earliest"))
    return broadcast_if_small(materialize(keys, "changed-keys"))


def _has_value_change(columns: tuple[str, ...], window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return any_of(
        F.isnotnull(name)
        & ~F.equal_null(name, F.last(name, ignorenulls=True).over(preceding_window))
        for name in columns
    )


def _compact_change_log(
    changes: DataFrame, log: ChangeLog, tracked: tuple[str, ...]
) -> DataFrame:
    """Compact the log, preserving history: keep each slice's first and last rows and those around a change."""
    deduplicated = _break_ties(changes, log)
    if log.slice_seconds is None:
        return deduplicated
    sliced = deduplicated.withColumn(
        "_slice", window_start_micros(epoch_micros(log.sequence), log.slice_seconds)
    )
    window = Window.partitionBy("_slice", *log.keys).orderBy(log.sequence)
    may_start_version = F.lag(log.sequence).over(window).isNull() | _has_value_change(
        tracked, window
    )
    return (
        sliced.withColumn("_may_start", may_start_version)
        .withColumn("_may_end", F.lead("_may_start", default=True).over(window))
        .filter("_may_start OR _may_end")
        .select(*log.columns)
    )
