"""Raw feed tables with schema evolution."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripstrata.operators.joins import union_all
from tripstrata.sources.feeds import LOAD_TIME, Feed
from tripstrata.sources.tables import CommitMetadata, VersionedTable


@dataclass(frozen=True)
class RawTable:
    """A table that stores a feed's rows as delivered."""

    feed: Feed
    stored: VersionedTable

    def column_types(self) -> dict[str, DataType]:
        """Return the type of every declared or stored column. Declared types take precedence."""
        return {
            field.name: field.dataType
            for field in (*self.stored.schema(), *self.feed.raw_schema)
        }

    def append(self, dfs: list[DataFrame], metadata: CommitMetadata) -> None:
        """Append DataFrames in a single commit, adding new columns and filling missing ones with nulls."""
        self.stored.append(
            union_all([self.stored.read(partitions=()), *dfs], pad=True), metadata
        )

    def read(self) -> DataFrame:
        """Read all rows, selecting the feed's declared columns."""
        return self._declared(self.stored.read())

    def read_appends(self) -> DataFrame:
        """Read appended rows as a stream, selecting the feed's declared columns."""
        return self._declared(self.stored.read_appends())

    def read_evolved(self) -> DataFrame:
        """Read all rows with the evolved schema. Columns missing from a row's source file are null."""
        df = self.stored.read()
        declared_columns = [name for name in self.feed.columns if name in df.columns]
        added_columns = [
            f"`{name}`"
            for name in df.columns
            if name not in (*declared_columns, LOAD_TIME)
        ]
        return df.select(*declared_columns, *added_columns, LOAD_TIME)

    def _declared(self, df: DataFrame) -> DataFrame:
        schema = self.feed.raw_schema
        present = set(df.columns)
        missing = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in present
        }
        return df.withColumns(missing).select(*schema.names)
