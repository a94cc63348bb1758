"""Read and write WARC files as a chunk table, with one row per record ID and chunk number.

Payloads are streamed between Spark and the archives one chunk at a time, so neither the writer nor
the reader buffers a whole record. Each chunk read includes the running SHA-256 of the payload, so a
record's last chunk holds the digest of its full payload.
"""

import io
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import integer_divide
from tallyhouse.llm import warc_format
from tallyhouse.llm.batches import PIECE_BYTES, map_batches, null_to_empty, pieces
from tallyhouse.llm.files import list_files, open_file, write_partitions
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.workspace import materialize, release, replace_materialized

CHUNK_BYTES = 1 << 16
CHUNK_SCHEMA = (
    "record_id string, chunk_no bigint, is_last boolean, data binary, bytes_so_far bigint, "
    "digest_so_far string, record_type string, page_id bigint, url string, date string, "
    "stored_bytes bigint, declared_digest string, refers_to_record string, refers_to_url string, "
    "profile string, content_type string, http_head binary"
)

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_WRITE_COLUMNS = [
    *warc_format.FIELDS,
    "http_head",
    "stored_bytes",
    "chunk_no",
    "is_last",
    "data",
]
_HEADER_BYTES = 512


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    fetched_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files in the new directory ``path``.

    Each row becomes one record with the UTF-8 encoded ``html`` as its payload (empty if null).
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    stored as a response record and the rest as revisit records that refer to it. Pages without an
    ID are excluded from deduplication and always stored as responses.

    Duplicate rows produce duplicate records with the same record ID. A null URL is written as
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns
    are ignored. Empty input produces a directory with no archives.
    """
    payload = null_to_empty("html").cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        coalesce(regexp_replace("url", " ", "%20"), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", _record_id())
    revisits = _find_revisits(records.where(F.length("payload") >= min_revisit_bytes))
    is_revisit = col("refers_to_record").isNotNull()
    warc_date = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    records = records.join(revisits, "record_id", "left").withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "date": lit(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}"),
            "profile": when(is_revisit, warc_format.REVISIT_PROFILE),
            "content_type": lit("application/http;msgtype=response"),
            "http_head": lit(_HTTP_HEAD),
            "declared_digest": concat(lit("sha256:"), "digest"),
            "stored_bytes": when(is_revisit, 0).otherwise(F.length("payload")),
        }
    )
    _write_in_order(_split_into_chunks(records, chunk_bytes), path, compression_level)
    release(revisits)


def write_chunks(chunks: DataFrame, path: str, compression_level: int = 1) -> None:
    """Write complete records from :func:`read_chunks` to new WARC files.

    Chunks may be in any order. Each record ID is written once, with the header fields available in
    the chunk table.
    """
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    _write_in_order(
        deduplicated.sortWithinPartitions("record_id", "chunk_no"),
        path,
        compression_level,
    )


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``path`` as chunks (:data:`CHUNK_SCHEMA`).

    The payload excludes ``http_head``. A record with no stored payload produces one empty chunk.
    The job fails if a record is truncated or does not match its declared hex-encoded SHA-256
    digest.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            with open_file(uri) as source:
                stream = (
                    pa.CompressedInputStream(source, "gzip")
                    if uri.endswith(".gz")
                    else source
                )
                for row in warc_format.read_records(
                    io.BufferedReader(stream, 1 << 18), chunk_bytes
                ):
                    rows.append(row)
                    buffered_bytes += len(row["data"]) + _HEADER_BYTES
                    if buffered_bytes >= PIECE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        list_files(spark, path, "*.{warc,warc.gz}"), read_partition, CHUNK_SCHEMA
    )


def summarize(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with ``payload_bytes`` and ``payload_digest`` computed on read.

    Revisit records inherit both values from the referenced record, and ``refers_to`` holds its page
    ID. All three columns are null if the referenced record is missing from ``chunks``.
    """
    records = materialize(
        chunks.where("is_last").select(
            "page_id",
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
            "record_type",
            lit(None).cast("long").alias("refers_to"),
            "record_id",
            "url",
            (col("chunk_no") + 1).alias("n_chunks"),
            "refers_to_record",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    inherited_columns = ["payload_bytes", "payload_digest", "refers_to"]
    targets = originals.withColumns(
        {"refers_to_record": col("record_id"), "refers_to": col("page_id")}
    ).select("refers_to_record", *inherited_columns)
    revisits = records.where(is_revisit).drop(*inherited_columns)
    resolved = skew_join(revisits, targets.distinct(), "refers_to_record", "left")
    return originals.unionByName(resolved).drop("refers_to_record")


def _record_id() -> Column:
    """Build a deterministic UUID from the row, so record IDs are stable across task retries."""
    row_hash = sha2(to_json(struct("page_id", "url", "digest")), 256)
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*$"
    return regexp_replace(row_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _find_revisits(records: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to its original, comparing only digests."""
    metadata = records.where(col("page_id").isNotNull()).drop("payload")
    metadata = materialize(metadata)
    first_record = F.min(struct("page_id", "record_id", "url")).alias("first")
    duplicates = (
        metadata.groupBy("digest")
        .agg(first_record, count("*").alias("pages"))
        .where("pages > 1")
    )
    revisits = (
        skew_join(metadata.drop("url"), duplicates, "digest")
        .where(col("page_id") > col("first.page_id"))
        .select(
            "record_id",
            col("first.record_id").alias("refers_to_record"),
            col("first.url").alias("refers_to_url"),
        )
    )
    return replace_materialized(metadata, revisits.distinct())


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_no = integer_divide(
        greatest(col("stored_bytes") - 1, lit(0)), chunk_bytes
    ).cast("int")
    start = col("chunk_no") * chunk_bytes
    length = least(col("stored_bytes") - start, lit(chunk_bytes))
    return records.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).withColumns(
        {
            "is_last": col("chunk_no") == last_chunk_no,
            "data": substring("payload", start + 1, length),
        }
    )


def _write_in_order(chunks: DataFrame, path: str, compression_level: int) -> None:
    def write_batches(batches, output):
        sub_batches = (
            batch[row_slice] for batch in batches for row_slice in pieces(batch["data"])
        )
        rows = (row for sub_batch in sub_batches for row in sub_batch.to_pylist())
        warc_format.write_records(rows, output, compression_level)

    write_partitions(chunks.select(*_WRITE_COLUMNS), path, ".warc.gz", write_batches)
