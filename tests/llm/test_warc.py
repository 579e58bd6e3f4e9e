"""Tests for lossless WARC round trips and selective byte-range reads."""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.texts import make_edge_case_texts, make_prose
from tests.rows import make_df
from tripstrata.llm.warc import (
    archive_round_trip,
    coalesce_ranges,
    index_archive,
    read_pages,
    read_records,
    write_archive,
)

URL = "https://example.com/page"


def make_pages_df(spark, rows):
    df = make_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit(0) for name in ("digest", "payload", "offset", "record_type")}
    )


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    # The last page and the URLs deliberately mimic WARC record headers.
    texts = [*make_edge_case_texts(), "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    rows = [
        (i, [None, "", f"{URL}\r\nWARC-Type: é"][i % 3], text)
        for i, text in enumerate(texts)
    ]
    archive_dir = str(tmp_path / "my archive")
    index_df = write_archive(
        make_pages_df(spark, rows), archive_dir, max_file_bytes=600
    )
    assert_same_rows(index_df.select("page_id", "url"), [row[:2] for row in rows])
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert_same_rows(
        read_pages(index_df, archive_dir).select("page_id", "payload"), payloads
    )
    files = list(Path(archive_dir).glob("*.warc.gz"))
    assert len(files) > 2 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(make_pages_df(spark, rows), archive_dir)


def test_large_duplicates_become_revisit_records_that_resolve_to_max_id(spark, storage):
    large_html, small_html = "é" * 500, "a" * 999
    revisit_ids = [None, *range(400)]
    rows = [(page_id, URL, large_html) for page_id in (*revisit_ids, 900, 900)] + [
        (901, URL, small_html),
        (902, URL, small_html),
    ]
    index_df = write_archive(make_pages_df(spark, rows), storage)
    expected = [
        (page_id, "revisit", 900, large_html.encode()) for page_id in revisit_ids
    ]
    expected += [
        (page_id, "response", None, html.encode()) for page_id, _, html in rows[-4:]
    ]
    assert_same_rows(read_pages(index_df, storage).drop("url", "digest"), expected)
    assert_same_rows(
        read_pages(index_df.filter("page_id = 7"), storage).select("payload"),
        [(large_html.encode(),)],
    )
    assert_same_rows(
        read_records(index_df.filter("page_id = 7"), storage).select("url", "payload"),
        [(URL, b"")],
    )


def test_unselected_records_and_orphan_files_are_not_parsed(spark, storage):
    index_df = write_archive(
        make_pages_df(spark, [(i, URL, make_prose(50, i)) for i in range(40)]), storage
    )
    for entry in index_df.filter("page_id % 4 > 0").collect():
        with Path(storage, entry.file).open("r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    Path(storage, "lost.warc.gz").write_bytes(b"cut off")
    selected_df = read_pages(index_df.filter("page_id % 4 = 0"), storage).select(
        "page_id", "payload"
    )
    assert_same_rows(
        selected_df, [(i, make_prose(50, i).encode()) for i in range(0, 40, 4)]
    )


def make_warc_record(record_type, block, *header_fields):
    """Build a synthetic gzipped WARC record in the style of an external crawler."""
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *header_fields,
            f"Content-Length: {len(block)}",
        ]
    )
    return gzip.compress(b"\r\n\r\n".join([header.encode(), block, b""]))


def test_reindexing_reproduces_original_index(spark, storage, tmp_path):
    rows = [(i, URL, text) for i, text in enumerate(make_edge_case_texts() * 2)]
    original_index_df = write_archive(
        make_pages_df(spark, rows), storage, max_file_bytes=2000
    )
    assert_same_rows(
        index_archive(spark, storage, str(tmp_path / "index")), original_index_df
    )


def test_indexes_and_reads_external_crawler_archive(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    html = make_prose(20_000, "page").encode()
    digest = hashlib.sha1(html)
    digest_header = (
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}"
    )
    crawl_dir = tmp_path / "a crawl"
    crawl_dir.mkdir()
    response = make_warc_record(
        "response", http_header + html, f"WARC-Target-URI: <{URL}/1>"
    )
    (crawl_dir / "part 1+.warc.gz").write_bytes(
        make_warc_record("warcinfo", b"")
        + make_warc_record("request", b"GET /")
        + response
    )
    revisit = make_warc_record(
        "revisit", http_header, f"WARC-Target-URI:\r\n {URL}/2", digest_header
    )
    (crawl_dir / "part 2.warc.gz").write_bytes(
        revisit + make_warc_record("revisit", http_header, f"WARC-Target-URI: {URL}/3")
    )

    index_df = index_archive(spark, str(crawl_dir), str(tmp_path / "index"))
    expected = [(f"{URL}/{i}", digest.hexdigest(), html) for i in (1, 2)] + [
        (f"{URL}/3", None, None)
    ]
    assert_same_rows(
        read_pages(index_df, str(crawl_dir), index_df).select(
            "url", "digest", "payload"
        ),
        expected,
    )


def test_indexing_handles_empty_directory_and_reports_corrupt_file_name(
    spark, tmp_path
):
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    assert index_archive(spark, str(crawl_dir), str(tmp_path / "empty")).isEmpty()
    # Deliberately truncated.
    (crawl_dir / "short.warc.gz").write_bytes(make_warc_record("warcinfo", b"")[:-3])
    with pytest.raises(PythonException, match="short.warc.gz is damaged"):
        index_archive(spark, str(crawl_dir), str(tmp_path / "index"))


def test_coalesces_adjacent_ranges_within_gap_and_size_limits():
    ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 100), (151, 10), (151, 10)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=50)) == [
        ranges[:3],
        ranges[3:4],
        ranges[4:5],
        ranges[5:],
    ]


def test_sample_pages_round_trip(spark, corpus_dir):
    expected = [
        (
            page["page_id"],
            len(html := page["html"].encode()),
            hashlib.sha1(html).hexdigest(),
        )
        for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    ]
    assert_same_rows(
        archive_round_trip(spark, corpus_dir).drop("record_type", "refers_to"), expected
    )


def test_handles_empty_input(spark, storage):
    assert read_pages(
        write_archive(make_pages_df(spark, []), storage), storage
    ).isEmpty()
