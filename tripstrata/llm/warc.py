"""Reading and writing indexed web archives (WARC).

Writes produce ``.warc.gz`` files and a Parquet index with each record's file, offset, length, URL and
digest. Reads take any subset of index rows and fetch only those byte ranges, coalescing nearby ranges
into one request. The index is the source of truth for an archive's contents, so orphaned files from
failed tasks are never read. Archives written by other tools can be indexed in a single pass.
"""

import gzip
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.batches import Batches, map_batches
from tripstrata.llm.corpus import count_copies, read_table, stored, text_or_empty
from tripstrata.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    format_record,
    parse_record,
    split_members,
)
from tripstrata.operators.joins import join_salted
from tripstrata.sources.files import COMPRESSION, Folder
from tripstrata.sources.scratch import release, scratch_folder

MAX_FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 1 << 16
MAX_READ_BYTES = 1 << 21
BYTES_PER_TASK = 1 << 27

_INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, digest string, "
    "file string, offset long, length long"
)
_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, digest string, payload binary"
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_ROWS_PER_BATCH = 500


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored
    as a response and the others as revisits of it. Rows tied for the largest id, such as duplicate
    rows, are all responses; null ids sort lowest. Null html becomes an empty payload, a null URL is
    written as ``about:blank``, and pages are never truncated.
    """
    spark = pages.sparkSession
    target = Folder(pages.sparkSession, folder)
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    response_id = F.max(
        F.when(F.length("payload") >= min_revisit_bytes, F.col("page_id"))
    )
    digest_groups = payloads.groupBy("digest").agg(
        response_id.alias("response_id"), count_copies()
    )
    duplicates = stored(digest_groups.filter("copies > 1"), "repeated-payloads")

    is_revisit = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("response_id")
    )
    records = join_salted(
        payloads, duplicates, "digest", duplicates, "page_id", "left"
    ).select(
        "page_id",
        "url",
        F.when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        F.when(is_revisit, F.col("response_id")).alias("refers_to"),
        "digest",
        F.when(is_revisit, b"").otherwise(F.col("payload")).alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files, folder=target.uri(), date=date, max_file_bytes=max_file_bytes
    )
    map_batches(records, write, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index", compression=COMPRESSION
    )
    release(duplicates)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index: one row per record, located by ``file``, ``offset`` and ``length``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def index_archive(spark: SparkSession, folder: str, index_folder: str) -> DataFrame:
    """Index the responses and revisits in a folder's ``.warc.gz`` files, writing to the new ``index_folder``.

    Each file is streamed by one task. Records must be compressed individually, as is standard for
    crawlers; a corrupt file fails the job with an error naming it. Missing response digests are computed
    with SHA-1, pages from other tools have a null ``page_id``, and the index is empty if no files match.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
    file_names = files.select(F.substring_index("path", "/", -1))
    entries = map_batches(
        file_names,
        partial(_index_files, folder=Folder(spark, folder).uri()),
        _INDEX_SCHEMA,
    )
    entries.write.parquet(index_folder, compression=COMPRESSION)
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_folder)


def read_records(selection: DataFrame, folder: str) -> DataFrame:
    """Read the record for each selected index row, without resolving revisits."""
    spark = selection.sparkSession
    byte_ranges = selection.select("file", "offset", "length")
    # Size tasks by the bytes they will fetch, which the size of the index itself doesn't reflect.
    num_tasks = math.ceil(
        (byte_ranges.agg(F.sum("length")).first()[0] or 1) / BYTES_PER_TASK
    )
    clustered = byte_ranges.repartitionByRange(
        max(num_tasks, spark.sparkContext.defaultParallelism), "file", "offset"
    )
    read = partial(_read_ranges, folder=Folder(spark, folder).uri())
    return map_batches(
        clustered.sortWithinPartitions("file", "offset"), read, _RECORD_SCHEMA
    )


def read_pages(
    selection: DataFrame, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read the selected records, restoring each revisit's payload from its response (null if there is none).

    Responses need not be in ``selection``. They are looked up in ``index``, which defaults to the index
    that :func:`write_archive` wrote to the folder.
    """
    index = read_index(selection.sparkSession, folder) if index is None else index
    revisits = selection.filter(F.col("record_type") == REVISIT)
    digest_counts = revisits.groupBy("digest").agg(count_copies())
    responses = index.filter(F.col("record_type") == RESPONSE)
    originals = read_records(
        responses.join(digest_counts, "digest", "semi").dropDuplicates(["digest"]),
        folder,
    )
    stubs = read_records(revisits, folder).drop("payload")
    restored = join_salted(
        stubs,
        originals.select("digest", "payload"),
        "digest",
        digest_counts,
        "page_id",
        "left",
    )
    return read_records(
        selection.filter(F.col("record_type") == RESPONSE), folder
    ).unionByName(restored)


def coalesce_ranges(
    byte_ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` pairs so that each group can be fetched in one request."""
    group: list[tuple[int, int]] = []
    for offset, length in byte_ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a URI, mapping Hadoop's ``s3a`` scheme to PyArrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _write_files(
    batches: Batches, folder: str, date: str, max_file_bytes: int
) -> Batches:
    """Write records to files unique to this task attempt and yield their index entries."""
    fs, root = _resolve_file_system(folder)
    records = map(Record._make, _iter_rows(batches))
    for first_record in records:
        fs.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        entries = []
        with fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first_record], records):
                length = stream.write(format_record(record, date))
                entries.append((*record[:-1], name, offset, length))
                offset += length
                if offset >= max_file_bytes:
                    break
                if len(entries) == _ROWS_PER_BATCH:
                    yield _to_record_batch(entries, _INDEX_SCHEMA)
                    entries = []
        yield _to_record_batch(entries, _INDEX_SCHEMA)


def _index_files(batches: Batches, folder: str) -> Batches:
    fs, root = _resolve_file_system(folder)
    entries = (
        entry
        for (name,) in _iter_rows(batches)
        for entry in _iter_index_entries(fs, root, name)
    )
    while chunk := list(islice(entries, _ROWS_PER_BATCH)):
        yield _to_record_batch(chunk, _INDEX_SCHEMA)


def _iter_index_entries(fs: FileSystem, root: str, name: str) -> Iterator[tuple]:
    with fs.open_input_stream(
        f"{root}/{name}", compression=None, buffer_size=MAX_READ_BYTES
    ) as stream:
        try:
            for offset, length, content in split_members(stream):
                if (record := parse_record(content)).record_type in (RESPONSE, REVISIT):
                    yield *record[:-1], name, offset, length
        except (KeyError, ValueError, zlib.error) as error:
            raise ValueError(f"{name} is damaged: {error}") from error


def _read_ranges(batches: Batches, folder: str) -> Batches:
    fs, root = _resolve_file_system(folder)
    for name, locations in groupby(_iter_rows(batches), key=itemgetter(0)):
        with fs.open_input_file(f"{root}/{name}") as file:
            for group in coalesce_ranges(location[1:] for location in locations):
                start = group[0][0]
                content = file.read_at(sum(group[-1]) - start, start)
                members = (
                    content[offset - start : offset - start + length]
                    for offset, length in group
                )
                yield _to_record_batch(
                    [parse_record(gzip.decompress(member)) for member in members],
                    _RECORD_SCHEMA,
                )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(start, _ROWS_PER_BATCH).columns
            yield from zip(*[column.to_pylist() for column in columns], strict=True)


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a scratch folder, read them back, and report each full payload's size and digest."""
    folder = scratch_folder(spark, "archive")
    index = write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_pages(index, folder).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )
