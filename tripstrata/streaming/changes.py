"""Incremental maintenance of SCD type 1 and type 2 tables from a change stream."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tripstrata.operators import scd
from tripstrata.operators.scd import ChangeLog
from tripstrata.sources.tables import CommitMetadata, VersionedTable


@dataclass(frozen=True)
class ChangeFeed:
    """A change stream, with an archive of earlier changes for handling out-of-order records.

    ``read_archive`` takes a batch and returns at least the full change history of that batch's keys.
    """

    log: ChangeLog
    stream: DataFrame
    read_archive: Callable[[DataFrame], DataFrame]

    def keep_current_values(
        self, table: VersionedTable, after_batch: Callable[[], object] | None = None
    ) -> None:
        """Upsert new changes into an SCD type 1 table (one row per key)."""
        table.create_if_missing(self.stream.select(*self.log.columns).schema)
        upsert_batch = partial(
            self._apply, table, scd.current_values, scd.merge_current_values
        )
        table.apply_stream(self.stream, upsert_batch, after_batch=after_batch)

    def keep_history(self, table: VersionedTable) -> None:
        """Merge new changes into an SCD type 2 table (one row per version)."""
        validity_exprs = [
            f"{self.log.sequence} AS {name}" for name in (scd.START_AT, scd.END_AT)
        ]
        table.create_if_missing(
            self.stream.selectExpr(*self.log.columns, *validity_exprs).schema
        )
        table.apply_stream(
            self.stream, partial(self._apply, table, scd.history, scd.merge_history)
        )

    def _apply(
        self,
        table: VersionedTable,
        build_fn: Callable[..., DataFrame],
        merge_fn: Callable[..., DataFrame],
        batch: DataFrame,
        marks: CommitMetadata,
    ) -> None:
        if table.is_empty():
            table.replace(build_fn(batch, self.log), marks=marks)
        else:
            table.merge(
                batch,
                partial(merge_fn, archive=self.read_archive(batch), log=self.log),
                marks,
            )
