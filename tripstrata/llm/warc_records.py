"""Serialisation and parsing of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "Page-Id"
_REFERRED_PAGE = "Refers-To-Page-Id"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_COMPRESSION_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DECOMPRESS_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A single page capture. Revisit records store the payload digest but not the payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    digest: str | None
    payload: bytes


def format_record(record: Record, date: str) -> bytes:
    """Serialise a record as a gzip member, percent-encoding invalid characters in its target URI."""
    http_headers = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{record.digest}",
        _PAGE: record.page_id,
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.digest)
        fields[_REFERRED_PAGE] = record.refers_to
    else:
        http_headers.append(f"Content-Length: {len(record.payload)}")
    block = "\r\n".join(http_headers).encode() + _BLANK_LINE + record.payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def parse_record(content: bytes) -> Record:
    """Parse a record from the decompressed content of one gzip member."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("these bytes are not exactly one WARC record")
    page_id, refers_to = (
        value and int(value)
        for value in map(fields.get, (_PAGE.lower(), _REFERRED_PAGE.lower()))
    )
    url = fields.get("warc-target-uri")
    record_type = fields["warc-type"]
    if url and url.startswith("<") and url.endswith(">"):
        url = url[1:-1]
    payload = body[:length].partition(_BLANK_LINE)[2]
    digest = _normalize_digest(fields.get("warc-payload-digest"))
    if digest is None and record_type == RESPONSE:
        digest = hashlib.sha1(payload).hexdigest()
    return Record(page_id, url, record_type, refers_to, digest, payload)


def _normalize_digest(raw_digest: str | None) -> str | None:
    """Convert a hex or Base32 SHA-1 digest to unprefixed hex. Other digests are returned unchanged."""
    algorithm, _, value = (raw_digest or "").lower().partition(":")
    if algorithm != "sha1":
        return raw_digest
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def split_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a stream."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_DECOMPRESS_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_DECOMPRESS_CHUNK_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"
