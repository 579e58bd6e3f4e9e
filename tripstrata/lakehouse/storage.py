"""Resolve, publish and read the live generation of lakehouse tables.

All tables and streaming checkpoints of a build are stored in ``<storage>/generation=N``. A full refresh
stages the next generation alongside the live one, so readers see a complete star schema throughout.
"""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.joins import union_all
from tripstrata.sources.feeds import FEEDS
from tripstrata.sources.files import Folder
from tripstrata.sources.store import (
    DATES,
    FACT,
    LOOKUP,
    RATE_CODES,
    TRIPS,
    VENDORS,
    ZONE_HISTORY,
    ZONES,
    Store,
    clean_table_name,
    raw_table_name,
)

_GENERATION = "generation"
_COMPLETE_MARKER = "_COMPLETE"


def get_live_store(spark: SparkSession, storage_path: str) -> Store:
    """Return the store for the live generation, used by readers and incremental runs."""
    folder = Folder(spark, storage_path)
    return Store(spark, f"{folder.path}/{_GENERATION}={_get_live_generation(folder)}")


def create_staging_store(spark: SparkSession, storage_path: str) -> Store:
    """Return a store for a new, empty generation, hidden until passed to :func:`publish_store`."""
    folder = Folder(spark, storage_path)
    return Store(
        spark,
        f"{folder.path}/{_GENERATION}={max(folder.numbers(_GENERATION), default=0) + 1}",
    )


def publish_store(store: Store) -> None:
    """Atomically switch readers and subsequent runs to this store's generation."""
    Folder(store.spark, store.root).write_text(_COMPLETE_MARKER, "")


def read_core_tables(store: Store) -> dict[str, DataFrame]:
    """Return the raw, cleaned and star schema tables that every run writes, keyed by name."""
    return {
        **{raw_table_name(feed): store.raw(feed).read() for feed in FEEDS},
        LOOKUP: store.read(LOOKUP),
        **{clean_table_name(feed): store.clean(feed).read() for feed in FEEDS},
        **{
            name: store.read(name)
            for name in (TRIPS, FACT, VENDORS, DATES, RATE_CODES, ZONES, ZONE_HISTORY)
        },
    }


def count_table_rows(store: Store) -> DataFrame:
    """Return the row count of each core table."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in read_core_tables(store).items()
    )


def register_views(store: Store) -> None:
    """Register the tables as temp views named without the layer prefix, e.g. ``fact_trips``."""
    tables = read_core_tables(store)
    tables |= {
        name: store.read(name) for name in store.versioned_names() if name not in tables
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name.partition(".")[2])


def superseded_folders(spark: SparkSession, storage_path: str) -> list[str]:
    """List the paths of old generations and replaced data. Expire them only after all readers finish."""
    folder = Folder(spark, storage_path)
    store = get_live_store(spark, storage_path)
    live_generation = _get_live_generation(folder)
    old_generation_paths = [
        f"{folder.path}/{_GENERATION}={n}"
        for n in folder.numbers(_GENERATION)
        if n < live_generation
    ]
    return old_generation_paths + store.superseded_folders()


def _get_live_generation(folder: Folder) -> int:
    generations = folder.numbers(_GENERATION)
    return max(
        (
            n
            for n in generations
            if folder.exists(f"{_GENERATION}={n}/{_COMPLETE_MARKER}")
        ),
        default=0,
    )
