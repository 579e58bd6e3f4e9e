"""Bronze layer ingestion: load landed files into raw tables, adding a load timestamp to each row."""

import hashlib
import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from tripstrata.functions.clock import to_utc_timestamp_ntz
from tripstrata.sources.dataset import stream_feed
from tripstrata.sources.feeds import (
    FHV,
    GREEN,
    LOAD_TIME,
    LOOKUP_CSV_SCHEMA,
    LOOKUP_LOAD_SCHEMA,
    YELLOW,
    Feed,
    struct_of,
)
from tripstrata.sources.files import Folder
from tripstrata.sources.landed import READ_ERRORS, LandedFiles, cast_columns, widen_type
from tripstrata.sources.raw import RawTable
from tripstrata.sources.store import LOOKUP, LOOKUP_LOADS, Store, unreadable_table_name
from tripstrata.sources.streams import LISTING_SCHEMA, batched_file_stream
from tripstrata.sources.tables import CommitMetadata, VersionedTable, empty_dataframe
from tripstrata.sources.zone_csv import read_zone_csv

logger = logging.getLogger(__name__)

_UNREADABLE_SCHEMA = struct_of(
    {"path": StringType(), "reason": StringType(), LOAD_TIME: TimestampType()}
)
_CSV_LISTING = "csv_listing"


def ingest_trips(store: Store, feed: Feed, landing_dir: str) -> None:
    """Append each new file in ``landing_dir`` to the feed's raw table exactly once.

    The stream contains only the paths of new files, so loaded files are never reopened. Files may add
    columns and vary in column name case and data types; each column is cast to a single stored type.
    Unreadable files are recorded with the error in ``bronze.<feed>_unreadable_files`` and must be
    redelivered under a new name. Missing ``source_file`` and ``landed_at`` values default to the file's
    name and modification time.
    """
    raw = store.raw(feed)
    unreadable = store.table(unreadable_table_name(feed))
    raw.stored.create_if_missing(struct_of({LOAD_TIME: TimestampType()}))
    unreadable.create_if_missing(_UNREADABLE_SCHEMA)
    reader = batched_file_stream(store.spark, LISTING_SCHEMA).format("binaryFile")
    paths_df = reader.load(landing_dir, recursiveFileLookup=True).select("path")
    raw.stored.apply_stream(paths_df, partial(_load_files, raw, unreadable))


def _load_files(
    raw: RawTable, unreadable: VersionedTable, names: DataFrame, marks: CommitMetadata
) -> None:
    files = LandedFiles(names.sparkSession, sorted(path for (path,) in names.collect()))
    while True:
        dfs, column_types = files.read(), raw.column_types()
        for field in (field for df in dfs for field in df.schema):
            column_types.setdefault(field.name, widen_type(field.dataType))
        _record_unreadable(unreadable, files.unreadable)
        try:
            return raw.append(
                [
                    _with_ingestion_metadata(cast_columns(df, column_types))
                    for df in dfs
                ],
                marks,
            )
        except READ_ERRORS as error:
            if not files.set_aside_damaged(error):
                raise


def _with_ingestion_metadata(df: DataFrame) -> DataFrame:
    defaults = {
        "source_file": F.col("_metadata.file_name"),
        "landed_at": to_utc_timestamp_ntz(F.col("_metadata.file_modification_time")),
    }
    metadata = {
        name: F.coalesce(name, value) if name in df.columns else value
        for name, value in defaults.items()
    }
    return df.withColumns({**metadata, LOAD_TIME: F.current_timestamp()})


def _record_unreadable(table: VersionedTable, errors_by_path: dict[str, str]) -> None:
    if errors_by_path:
        logger.warning(
            "setting aside %d unreadable files; %s lists them",
            len(errors_by_path),
            table.path,
        )
        errors_df = table.spark.createDataFrame(
            list(errors_by_path.items()), _UNREADABLE_SCHEMA[:2]
        )
        table.append(
            errors_df.join(table.read(), "path", "anti").withColumn(
                LOAD_TIME, F.current_timestamp()
            )
        )


def ingest_lookup_csv(
    store: Store, folder: str, load_time: datetime | None = None
) -> DataFrame:
    """Overwrite ``bronze.lookup`` with the CSV files in ``folder``, using one load timestamp for all rows.

    ``load_time`` must be timezone-aware and defaults to the current time.
    """
    if load_time and load_time.tzinfo is None:
        raise ValueError("the load time must state its time zone")
    spark = store.spark
    folder_exists = Folder(spark, folder).exists()
    zones = (
        read_zone_csv(spark, folder)
        if folder_exists
        else empty_dataframe(spark, LOOKUP_CSV_SCHEMA)
    )
    load_time_col = F.lit(load_time) if load_time else F.current_timestamp()
    return store.publish(LOOKUP, zones.withColumn(LOAD_TIME, load_time_col))


def log_lookup_csv(
    store: Store, folder: str, load_time: datetime | None = None
) -> None:
    """Overwrite ``bronze.lookup`` and append it to the load log if its files or ``load_time`` changed.

    An overwrite alone would not propagate to the location dimensions, whose change feed skips rewrites.
    The log stores load times in UTC, so load order is independent of the session time zone.
    """
    source = Folder(store.spark, folder)
    files = source.files() if source.exists() else []
    listing_hash = hashlib.sha256(
        repr((files, load_time and load_time.timestamp())).encode()
    ).hexdigest()
    snapshot = ingest_lookup_csv(store, folder, load_time)
    load_log = store.table(LOOKUP_LOADS)
    load_log.create_if_missing(LOOKUP_LOAD_SCHEMA)
    if files and load_log.marks().get(_CSV_LISTING) != listing_hash:
        load_log.append(
            snapshot.withColumn(LOAD_TIME, to_utc_timestamp_ntz(F.col(LOAD_TIME))),
            {_CSV_LISTING: listing_hash},
        )


def log_lookup_loads(store: Store, stream: DataFrame) -> None:
    """Append a stream of lookup rows that already have a load time to the load log."""
    load_log = store.table(LOOKUP_LOADS)
    load_log.create_if_missing(LOOKUP_LOAD_SCHEMA)
    load_log.apply_stream(stream, load_log.append)


def _ingest_table(
    spark: SparkSession, data_dir: str, feed: Feed, storage: str | None
) -> DataFrame:
    raw = Store(spark, storage).raw(feed)
    raw.stored.create_if_missing(feed.raw_schema)
    stream = stream_feed(spark, data_dir, feed).withColumn(
        LOAD_TIME, F.current_timestamp()
    )
    raw.stored.apply_stream(stream, raw.stored.append)
    return raw.read()


def ingest_yellow_files(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Load new yellow taxi files into ``bronze.yellow_trips`` and return that table."""
    return _ingest_table(spark, data_dir, YELLOW, storage)


def ingest_green_files(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Load new green taxi files into ``bronze.green_trips`` and return that table."""
    return _ingest_table(spark, data_dir, GREEN, storage)


def ingest_fhv_files(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Load new for-hire files into ``bronze.fhv_trips`` and return that table."""
    return _ingest_table(spark, data_dir, FHV, storage)
