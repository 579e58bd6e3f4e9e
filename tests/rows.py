"""Builders for raw rows and the files that hold them. All values are made up for the tests."""

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.sources.feeds import FEEDS, LOOKUP_LOAD_SCHEMA, Feed

NAN, INFINITY = float("nan"), float("inf")
NOON = datetime(2025, 1, 15, 12)
INGESTION_TIME = datetime(2025, 2, 5)


def day(day_of_year: float) -> datetime:
    """Return the start of the given day of 2025 (1-based)."""
    return datetime(2025, 1, 1) + timedelta(days=day_of_year - 1)


def make_trip(pickup: datetime | None = NOON, minutes: float = 10, **overrides) -> dict:
    """Build a raw trip row for any feed, applying ``overrides`` to valid defaults."""
    return {
        "pickup": pickup,
        "dropoff": pickup and pickup + timedelta(minutes=minutes),
        "vendorid": 1,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": 10.0,
        "total_amount": 12.0,
        "source_file": "2025-01.parquet",
        "landed_at": INGESTION_TIME,
        **overrides,
    }


def load(
    zone_id: str | None,
    loaded_at: datetime,
    borough="North",
    zone="Quay",
    service="Core",
) -> dict:
    """Build one row of a zone lookup load."""
    return dict(
        zip(
            LOOKUP_LOAD_SCHEMA.names,
            (zone_id, borough, zone, service, loaded_at),
            strict=True,
        )
    )


def make_feed_table(feed: Feed, rows: list[dict]) -> pa.Table:
    """Convert :func:`make_trip` rows to an Arrow table with the feed's schema."""
    records = [
        row | {feed.pickup_column: row["pickup"], feed.dropoff_column: row["dropoff"]}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(feed.schema))


def make_lookup_table(rows: list[dict]) -> pa.Table:
    """Convert :func:`load` rows to an Arrow table with the lookup schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(LOOKUP_LOAD_SCHEMA))


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class DataFolder:
    """A test data directory where each batch adds one file per table."""

    feed_folder = "{}_trips.parquet"
    loads_folder = "zone_lookup.parquet"

    def __init__(self, path: Path):
        self.path = path
        self._serial = itertools.count()

    def deliver(self, loads: list[dict] = (), **rows_by_feed: list[dict]) -> str:
        """Write each feed's rows and the lookup rows in ``loads``, and return the directory path."""
        for feed in FEEDS:
            self.write(
                self.feed_folder.format(feed.name),
                make_feed_table(feed, rows_by_feed.get(feed.name, [])),
            )
        self.write(self.loads_folder, make_lookup_table(loads))
        return str(self.path)

    def write(self, subdir: str, table: pa.Table) -> Path:
        """Write a new Parquet file atomically and return its path."""
        target_path = self.path / subdir / f"file-{next(self._serial)}.parquet"
        target_path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = target_path.with_name(f".{target_path.name}")
        pq.write_table(table, temp_path)
        return temp_path.rename(target_path)


class LandingFolder(DataFolder):
    """A :class:`DataFolder` with the layout of a lakehouse landing directory."""

    feed_folder = "{}"
    loads_folder = "lookup_loads"

    def write_csv(self, name: str, text: str) -> None:
        """Create or overwrite a zone lookup CSV file."""
        (self.path / "lookup").mkdir(parents=True, exist_ok=True)
        (self.path / "lookup" / name).write_bytes(text.encode())


def make_edge_case_rows(seed: int = 7, num_trips: int = 700) -> dict[str, list[dict]]:
    """Generate rows for all tables from small pools of edge-case values to force duplicate keys and ties."""
    choice = random.Random(seed).choice
    base_times = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 12, 31, 23, 59, 58),
        datetime(2025, 1, 15, 12),
        datetime(2025, 1, 15, 12, 30),
        datetime(2025, 3, 9, 1, 59, 59),
        datetime(2025, 3, 9, 2, 30),
        datetime(2099, 6, 1),
    ]
    ingestion_times = [
        datetime(2024, 12, 5),
        day(20),
        day(36),
        day(36),
        day(70),
        day(150),
    ]
    zone_ids = [1, 1, 1, 2, 2, 3, 58, -4, 0, 2**40, None]

    def make_random_trip() -> dict:
        pickup = choice(base_times) + timedelta(
            seconds=choice([0, 0, 0, 0, 1.5, 2, 4.000001])
        )
        file_index = choice(range(len(ingestion_times)))
        row = make_trip(
            pickup,
            minutes=choice([10, 10, 10, 10, 10.02, 37.25, 1, 180, 0, -1, 60 * 24 * 70]),
            vendorid=choice([1, 1, 2, 7, 3, 2**35, None]),
            passenger_count=choice([1.0, 1.9, -0.5, 6.0, NAN, 1e12, None]),
            trip_distance=choice(
                [2.0, 2.0, 5.5, 0.7, 100.0, 0.0, -0.0, -1.0, NAN, None]
            ),
            ratecodeid=choice([1.0, 1.0, 1.7, 2.0, 3.0, 99.0, NAN, 4294967295.0, None]),
            pulocationid=choice(zone_ids),
            dolocationid=choice(zone_ids),
            fare_amount=choice(
                [10.0, 10.0, 12.5, 7.3, 8.0, 9.0] * 5
                + [400.0, 0.0, -3.0, NAN, INFINITY, None]
            ),
            total_amount=choice([12.0, 15.0, -1.0, NAN, None]),
            store_and_fwd_flag=choice(["N", "n", "", None]),
            trip_type=choice([1, None]),
            dispatching_base_num=choice(
                ["B1", " b1 ", "b2", "é", "É", "\tB1", "  ", "", None]
            ),
            source_file=f"2025-0{file_index % 3 + 1}_{file_index}.parquet",
            landed_at=ingestion_times[file_index],
        )
        return row | choice([{}] * 30 + [{"pickup": None}, {"dropoff": None}])

    def make_random_lookup_row() -> dict:
        return load(
            choice(
                [
                    "1",
                    "1",
                    "2",
                    "2",
                    "3",
                    "-4",
                    "058",
                    " 58",
                    "2.0",
                    "+1",
                    "N/A",
                    "",
                    "99999999999",
                    None,
                ]
            ),
            choice(base_times[1:]) + timedelta(minutes=choice([0, 0, 5, 10, 20, 61])),
            borough=choice(["North", "North", "north", "South", "", None, None]),
            zone=choice(["Quay", "Quay", "Quay ", "ｚ", "\U0001f695", None, None]),
            service=choice(["Airports", "Airports", "Core", None, None]),
        )

    rows_by_feed = {
        feed.name: [make_random_trip() for _ in range(num_trips)] for feed in FEEDS
    }
    for feed_rows in rows_by_feed.values():
        original_rows = [row for row in feed_rows if row["landed_at"] == day(20)]
        for file_name, redelivered_rows in {
            "whole": original_rows,
            "one-more": original_rows + original_rows[:1],
        }.items():
            feed_rows += [
                row | {"source_file": file_name, "landed_at": day(160)}
                for row in redelivered_rows
            ]
    return rows_by_feed | {"loads": [make_random_lookup_row() for _ in range(400)]}


def split_randomly(
    rows_by_table: dict[str, list[dict]], parts: int, seed: int = 3
) -> list[dict[str, list[dict]]]:
    """Split each table's rows randomly into ``parts`` batches."""
    shuffled = {
        name: random.Random(seed).sample(rows, len(rows))
        for name, rows in rows_by_table.items()
    }
    return [
        {name: rows[part::parts] for name, rows in shuffled.items()}
        for part in range(parts)
    ]


def split_by_ingestion_time(
    rows_by_table: dict[str, list[dict]], *cutoffs: datetime
) -> list[dict[str, list[dict]]]:
    """Split each table's rows into chronological batches at the given ingestion time cutoffs."""

    def get_ingestion_time(row: dict) -> datetime:
        return row.get("landed_at") or row["ingestion_timestamp"]

    return [
        {
            name: [row for row in rows if start <= get_ingestion_time(row) < end]
            for name, rows in rows_by_table.items()
        }
        for start, end in itertools.pairwise([datetime.min, *cutoffs, datetime.max])
    ]


def delete_last_commits(storage_dir: str) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(storage_dir).rglob("_checkpoint/commits"):
        batch_ids = [
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        ]
        if batch_ids:
            (commits_dir / str(max(batch_ids))).unlink()
            (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)
