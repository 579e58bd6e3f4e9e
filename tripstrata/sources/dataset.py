"""Readers for a data directory with one Parquet table per feed and one for all zone lookup loads.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.sources.feeds import FEEDS, LOOKUP_LOAD_SCHEMA, Feed
from tripstrata.sources.streams import batched_file_stream, as_glob_path

LOOKUP_TABLE = "zone_lookup"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def stream_path(data_dir: str, table: str) -> str:
    """Return the glob path for streaming a table from a data directory."""
    return as_glob_path(data_dir, f"{table}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all raw rows of a feed."""
    return spark.read.schema(feed.schema).parquet(table_path(data_dir, feed.table))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read all raw rows of every feed."""
    return {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}


def read_feeds_with_source_schema(
    spark: SparkSession, data_dir: str
) -> dict[Feed, DataFrame]:
    """Read every feed with the schema inferred from its files, so audits can see undeclared columns."""
    return {
        feed: spark.read.parquet(table_path(data_dir, feed.table)) for feed in FEEDS
    }


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw rows of a feed as a stream."""
    return batched_file_stream(spark, feed.schema).parquet(
        stream_path(data_dir, feed.table)
    )


def read_lookup_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all zone lookup loads, with one row per listed zone and load."""
    return spark.read.schema(LOOKUP_LOAD_SCHEMA).parquet(
        table_path(data_dir, LOOKUP_TABLE)
    )


def stream_lookup_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup loads as a stream."""
    return batched_file_stream(spark, LOOKUP_LOAD_SCHEMA).parquet(
        stream_path(data_dir, LOOKUP_TABLE)
    )
