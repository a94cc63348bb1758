"""Serialise and parse WARC 1.1 records (ISO 28500) as a stream of chunk rows."""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

# Maps chunk table columns to WARC header fields. WARC-Page-ID is a custom extension.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEADER_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HEX_SHA256 = re.compile(r"sha256:([0-9a-f]{64})")


class CorruptArchiveError(ValueError):
    """An archive is cut short, is out of order, or does not match its digests."""


def write_records(
    chunks: Iterable[dict], output: BinaryIO, compression_level: int
) -> None:
    """Write one gzip member per record. Chunks must be grouped by record and in order."""
    expected_chunk_no = 0
    for chunk in chunks:
        if chunk["chunk_no"] != expected_chunk_no:
            raise CorruptArchiveError(
                f"a chunk is missing at or before {chunk['record_id']}"
            )
        if expected_chunk_no == 0:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            output.write(compressor.compress(_serialise_headers(chunk)))
        output.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            output.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        expected_chunk_no = 0 if chunk["is_last"] else expected_chunk_no + 1
    if expected_chunk_no:
        raise CorruptArchiveError("the last record lacks its end")


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from an uncompressed stream, holding at most one chunk in memory."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:40]!r}")
        header = _read_header(stream)
        record = {column: header.get(field.lower()) for column, field in FIELDS.items()}
        record["page_id"] = int(record["page_id"]) if record["page_id"] else None
        content_length = int(header["content-length"])
        is_http = header.get("content-type", "").startswith("application/http")
        record["http_head"] = (
            _read_http_head(stream, content_length) if is_http else b""
        )
        record["stored_bytes"] = content_length - len(record["http_head"])
        yield from _read_payload(stream, record, chunk_bytes)


def _serialise_headers(record: dict) -> bytes:
    fields = {
        field: record[name]
        for name, field in FIELDS.items()
        if record[name] is not None
    }
    fields["Content-Length"] = len(record["http_head"]) + record["stored_bytes"]
    lines = "".join(
        f"{field}: {_escape_control_chars(str(value))}\r\n"
        for field, value in fields.items()
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + record["http_head"]


def _escape_control_chars(value: str) -> str:
    return _CONTROL_CHARS.sub(lambda match: quote(match.group()), value)


def _read_header(stream: BinaryIO) -> dict[str, str]:
    header = {}
    while line := stream.readline(_MAX_HEADER_BYTES).strip():
        field, _, value = line.partition(b":")
        header[field.decode(errors="replace").lower()] = value.strip().decode(
            errors="replace"
        )
    if not header.get("content-length", "").isdigit():
        raise CorruptArchiveError("a record has no length")
    return header


def _read_http_head(stream: BinaryIO, content_length: int) -> bytes:
    head = bytearray()
    while line := stream.readline(min(content_length, _MAX_HEADER_BYTES) - len(head)):
        head += line
        if not line.strip():
            break
    return bytes(head)


def _read_payload(stream: BinaryIO, record: dict, chunk_bytes: int) -> Iterator[dict]:
    hasher = hashlib.sha256()
    size = record["stored_bytes"]
    declared_digest = _HEX_SHA256.fullmatch(record["declared_digest"] or "")
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise CorruptArchiveError(f"{record['record_id']} is cut short")
        hasher.update(data)
        running_digest = hasher.hexdigest()
        if end == size and declared_digest and record["record_type"] != "revisit":
            if running_digest != declared_digest.group(1):
                raise CorruptArchiveError(
                    f"{record['record_id']} does not match its digest"
                )
        yield record | {
            "chunk_no": chunk_no,
            "is_last": end == size,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": running_digest,
        }
