"""Incrementally maintained aggregate tables over the merged trips."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.sources.scratch import materialize
from tripstrata.sources.store import RETRACTED_FILES, TRIPS, Store
from tripstrata.sources.tables import CommitMetadata, VersionedTable
from tripstrata.streaming.trips import new_trips


@dataclass(frozen=True)
class RunningTotals:
    """An incremental aggregation whose only state is its target table, so it accepts arbitrarily late trips."""

    name: str
    contributions: Callable[[DataFrame], DataFrame]
    """Projects each trip to the metric columns in ``figures``; all other output columns are grouping keys."""
    figures: Mapping[str, str]
    """Maps each metric column to its aggregate function: "sum", "min" or "max"."""

    def update(
        self,
        store: Store,
        source: str = TRIPS,
        after_batch: Callable[[], object] | None = None,
    ) -> None:
        """Aggregate each new trip in ``source`` exactly once, rewriting only the affected partitions.

        The append-only stream does not include retractions. If the totals don't yet reflect all retracted
        files, the pending batches are skipped and the totals are fully recomputed from the stored trips.
        """
        target_table = store.table(self.name)
        source_table = store.table(source)
        stream = self.contributions(new_trips(store, source))
        target_table.create_if_missing(stream.schema)
        retracted_files = source_table.marks().get(RETRACTED_FILES)
        if target_table.marks().get(RETRACTED_FILES) == retracted_files:
            target_table.apply_stream(
                stream, partial(self._add, target_table), after_batch=after_batch
            )
        else:
            commit_metadata = {RETRACTED_FILES: retracted_files}
            target_table.apply_stream(
                stream, lambda batch_df, metadata: commit_metadata.update(metadata)
            )
            target_table.replace(
                self._totals(self.contributions(source_table.read())),
                marks=commit_metadata,
            )

    def _add(
        self, table: VersionedTable, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        if table.is_empty():
            table.replace(self._totals(batch_df), marks=metadata)
        else:
            batch_totals = materialize(self._totals(batch_df), "touched-cells")
            table.merge(
                batch_totals,
                lambda existing, updates: self._totals(existing.unionByName(updates)),
                metadata,
            )

    def _totals(self, df: DataFrame) -> DataFrame:
        group_keys = [name for name in df.columns if name not in self.figures]
        agg_exprs = [
            F.expr(f"{self.figures[name]}({name}) AS {name}")
            for name in df.columns
            if name not in group_keys
        ]
        return df.groupBy(*group_keys).agg(*agg_exprs).select(*df.columns)
