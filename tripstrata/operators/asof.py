"""As-of join: match each event to the version that was valid at its event time."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import epoch_micros
from tripstrata.operators.joins import MAX_BROADCAST_BYTES, row_bytes, union_all
from tripstrata.operators.scd import END_AT, START_AT
from tripstrata.sources.scratch import materialize

VERSIONS_PER_SLICE = 16
MAX_SLICES = 1024

# In a broadcast join, each event is compared with every version of its key and slice.
MAX_PROBED_VERSIONS = 256

NUM_SALTS = 64


class History:
    """SCD Type 2 history for repeated as-of joins. A key's versions must be contiguous, the last one open.

    If any key has many versions, time is split into equal slices and each version is replicated to
    every slice it overlaps, so an event is compared only with versions of the same key and slice. If
    the result is small, with few versions per key and slice, it is broadcast and events are not
    shuffled. Otherwise it is merged with the events in time order, salted to spread hot keys over tasks.
    """

    def __init__(
        self, versions: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.versions = materialize(versions.filter(F.isnotnull(key)), "history")
        self._key = key
        self._slices = 1
        self._listed = self.versions.withColumn("_slice", F.lit(0))
        max_versions, size_bytes, self._first_start, self._last_start = self._measure()
        if max_versions > VERSIONS_PER_SLICE:
            self._slices = min(math.ceil(max_versions / VERSIONS_PER_SLICE), MAX_SLICES)
            overlapping_slices = F.sequence(
                self._slice_of(START_AT), self._slice_of(END_AT)
            )
            self._listed = self.versions.withColumn(
                "_slice", F.explode(overlapping_slices)
            )
            max_versions, size_bytes, *_ = self._measure()
        self._fits_broadcast = (
            size_bytes <= max_bytes and max_versions <= MAX_PROBED_VERSIONS
        )

    def attach(
        self, events: DataFrame, key: str, time: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """As-of join ``columns`` (output name to history column) to events; null if no version is valid."""
        versions = self._listed.select(
            F.col(self._key).alias("_key"),
            "_slice",
            F.col(START_AT).alias("_time"),
            F.col(END_AT).alias("_end"),
            F.struct(
                *[F.col(source).alias(name) for name, source in columns.items()]
            ).alias("_held"),
        )
        join_strategy = (
            self._probe if self._fits_broadcast else self._merge_in_time_order
        )
        return join_strategy(events, versions, key, time).select(
            *events.columns, "_held.*"
        )

    def _measure(self) -> tuple[int, int, int, int]:
        """Return the max versions per key and slice, total bytes, and earliest and latest start times."""
        start = epoch_micros(START_AT)
        slice_stats = self._listed.groupBy(self._key, "_slice").agg(
            F.count("*").alias("depth"),
            F.sum(row_bytes(self._listed)).alias("size"),
            F.min(start).alias("earliest"),
            F.max(start).alias("latest"),
        )
        return slice_stats.selectExpr(
            "nvl(max(depth), 0)", "nvl(sum(size), 0)", "min(earliest)", "max(latest)"
        ).first()

    def _slice_of(self, time: str) -> Column:
        """Return the slice index of ``time``, clamped to the valid range. Null maps to the last slice."""
        if self._slices == 1:
            return F.lit(0)
        width = (self._last_start - self._first_start) / self._slices
        slice_index = F.floor((epoch_micros(time) - self._first_start) / width)
        return F.greatest(F.least(slice_index, F.lit(self._slices)), F.lit(0))

    def _probe(
        self, events: DataFrame, versions: DataFrame, key: str, time: str
    ) -> DataFrame:
        condition = F.expr(
            f"{key} = _key AND {time} >= _time AND (_end IS NULL OR {time} < _end)"
        )
        return events.join(
            F.broadcast(versions),
            condition & (self._slice_of(time) == F.col("_slice")),
            "left",
        )

    def _merge_in_time_order(
        self, events: DataFrame, versions: DataFrame, key: str, time: str
    ) -> DataFrame:
        window_columns = {
            "_key": F.col(key),
            "_slice": self._slice_of(time),
            "_salt": F.pmod(F.hash(*events.columns), F.lit(NUM_SALTS)),
            "_time": F.col(time),
            "_is_event": F.lit(True),
        }
        salted_versions = versions.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        running_window = (
            Window.partitionBy("_key", "_slice", "_salt")
            .orderBy("_time", "_is_event")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        can_match = F.isnotnull(key) & F.isnotnull(time)
        merged = (
            union_all(
                [events.filter(can_match).withColumns(window_columns), salted_versions],
                pad=True,
            )
            .withColumn("_held", F.last("_held", ignorenulls=True).over(running_window))
            .filter("_is_event")
        )
        # Events with a null join key may be the majority. They never match, so they skip the shuffle.
        return union_all([merged, events.filter(~can_match)], pad=True)
