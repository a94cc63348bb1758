"""Tests for lossless WARC writes and chunked reads."""

import gzip
import hashlib
import io
import tracemalloc

import duckdb
import pytest
from pyspark.errors import PythonException

from tallyhouse.llm import queries, queries_sql, warc, warc_format
from tests.llm.support import create_df, sort_nulls_first, listed, generate_text

SCHEMA = "page_id long, url string, html string"
LONG_TEXT = generate_text(1, 30_000)
PAGES = [
    *((n, f"https://copy{n}.example/", "é" * 50) for n in range(40, 3, -1)),
    (1, "https://short.example/", "x" * 99),
    (2, "https://short.example/", "x" * 99),
    (3, None, None),
    (
        50,
        "http://a.example/b c\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n",
    ),
    (51, "https://long.example/", LONG_TEXT),
    (52, "https://long.example/again", LONG_TEXT),
    (52, "https://long.example/again", LONG_TEXT),
    (None, "https://unnamed.example/", LONG_TEXT),
    (53, "", ""),
]


def expected_records() -> list[tuple]:
    records = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if other_html == html and other_id is not None
        )
        refers_to = (
            canonical_id
            if len(payload) >= 100 and page_id not in (None, canonical_id)
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        records.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    return sort_nulls_first(records)


def summary(spark, path) -> list[tuple]:
    records = warc.summarize(warc.read_chunks(spark, str(path)))
    return listed(records, *records.columns[:5])


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "the archives"
    warc.write_pages(create_df(spark, PAGES, SCHEMA), str(path), chunk_bytes=1000)
    return path


def test_pages_round_trip_as_response_or_revisit_records(spark, archives):
    assert summary(spark, archives) == expected_records()


def test_skewed_payloads_produce_same_records(spark, tmp_path, crowded):
    warc.write_pages(create_df(spark, PAGES, SCHEMA), str(tmp_path))
    assert summary(spark, tmp_path) == expected_records()


def test_chunks_respect_size_limit_and_include_running_digest(spark, archives):
    chunks = warc.read_chunks(spark, str(archives), chunk_bytes=4096).filter(
        "page_id = 51"
    )
    rows = chunks.orderBy("chunk_no").collect()
    assert b"".join(row.data for row in rows) == LONG_TEXT.encode()
    assert [row.is_last for row in rows] == [False] * (len(rows) - 1) + [True]
    for row in rows:
        assert len(row.data) <= 4096
        assert (
            row.digest_so_far
            == hashlib.sha256(LONG_TEXT.encode()[: row.bytes_so_far]).hexdigest()
        )


def test_files_contain_gzipped_records_with_correct_content_length(archives):
    remaining = b"".join(gzip.decompress(f.read_bytes()) for f in archives.glob("*.gz"))
    num_records = 0
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, remaining[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        assert ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")
        remaining = remaining[length + 4 :]
        num_records = num_records + 1
    assert num_records == len(PAGES)


def test_shuffled_chunks_round_trip(spark, archives, tmp_path):
    warc.write_chunks(
        warc.read_chunks(spark, str(archives), 777).repartition(5), str(tmp_path)
    )
    assert summary(spark, tmp_path) == sort_nulls_first(set(expected_records()))


def test_preserves_http_headers_from_third_party_archives(spark, tmp_path):
    # Synthetic archive with no page IDs and a SHA-1 digest, which the reader does not verify.
    http_headers = b"HTTP/1.1 404 Not Found\r\nServer: example\r\n\r\n"
    blocks = {
        "application/warc-fields": b"software: x",
        "application/http; a=b": http_headers + b"gone",
    }
    records = (
        f"WARC/1.0\r\nwarc-record-id: <urn:{n}>\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
        f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n{block.decode()}\r\n\r\n"
        for n, (content_type, block) in enumerate(blocks.items())
    )
    (tmp_path / "theirs.warc").write_bytes("".join(records).encode())
    warc.write_chunks(
        warc.read_chunks(spark, str(tmp_path), 3), str(tmp_path / "again")
    )
    chunks = warc.read_chunks(spark, str(tmp_path / "again"))
    assert listed(chunks, "record_id", "content_type", "http_head", "data") == [
        ("<urn:0>", "application/warc-fields", b"", b"software: x"),
        ("<urn:1>", "application/http; a=b", http_headers, b"gone"),
    ]


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk, num_chunks = bytes(1 << 16), 1024
    record = dict.fromkeys(warc_format.FIELDS) | {
        "record_type": "resource",
        "http_head": b"",
        "stored_bytes": len(chunk) * num_chunks,
        "data": chunk,
    }
    rows = (
        record | {"chunk_no": n, "is_last": n == num_chunks - 1}
        for n in range(num_chunks)
    )
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "wb") as output:
        warc_format.write_records(rows, output, 1)
    with gzip.open(tmp_path / "large.warc.gz") as stream:
        bytes_read = sum(
            len(row["data"]) for row in warc_format.read_records(stream, len(chunk))
        )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == len(chunk) * num_chunks
    assert peak_memory < bytes_read / 20


def test_detects_corrupted_and_truncated_archives(spark, archives, tmp_path):
    # The archive is deliberately corrupted.
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archives.glob("*.gz")
    )
    (tmp_path / "altered.warc").write_bytes(decompressed.replace(b"x" * 99, b"y" * 99))
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_chunks(spark, str(tmp_path)).count()
    with pytest.raises(warc_format.CorruptArchiveError, match="cut short"):
        list(
            warc_format.read_records(
                io.BytesIO(decompressed[: decompressed.index(b"x" * 99) + 5]), 1000
            )
        )


def test_write_handles_empty_input_and_refuses_to_overwrite(spark, archives, tmp_path):
    warc.write_pages(create_df(spark, [], SCHEMA), str(tmp_path))
    assert summary(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        warc.write_pages(create_df(spark, [], SCHEMA), str(archives))


def test_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    expected = sort_nulls_first(conn.sql(queries_sql.ARCHIVE_ROUND_TRIP).fetchall())
    assert listed(queries.archive_round_trip(spark, sample_dir)) == expected
