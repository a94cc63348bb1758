"""Read and write a tokenized corpus as entropy-coded files that support parallel block decoding."""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tallyhouse.llm import token_format, tokens
from tallyhouse.llm.batches import map_batches, null_to_empty, pack, pieces, unpack
from tallyhouse.llm.files import SUCCESS_MARKER, list_files, open_file, write_partitions
from tallyhouse.llm.rans import FrequencyTable
from tallyhouse.llm.vectors import sum_vectors
from tallyhouse.sources.folders import HadoopPath
from tallyhouse.sources.workspace import materialize, release

DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 24,
    tokens_per_block: int = 1 << 20,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to the new directory ``path``.

    Texts are tokenized once. Corpus-wide token counts form one static frequency table shared by all
    blocks in all files. Documents are written in ascending ``doc_id`` order. ``tokens_per_file`` and
    ``tokens_per_block`` are approximate, and a document is never split across blocks.

    An empty or null text is stored as just ``end_id``. Rows with a null ``doc_id`` come first. Rows
    with the same ``doc_id`` are all written, ordered by their token id bytes. Other columns are
    ignored, and empty input produces a directory with no token files.
    """
    definition = tokens.read_tokenizer_definition(tokenizer_path)
    vocab_size = max(tokens.id_count(definition), end_id + 1)
    compact_dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize(batches):
        for batch in batches:
            for chunk in pieces(batch["text"], tokens.PIECE_BYTES):
                uint32_ids = tokens.get_encoder(definition).encode(
                    batch["text"][chunk], end_id
                )
                data, offsets = unpack(uint32_ids)
                ids = pack(
                    data.view(tokens.ID).astype(compact_dtype),
                    offsets // tokens.ID.itemsize,
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "ids": ids})

    def iter_blocks(batches):
        for batch in batches:
            for chunk in pieces(
                batch["ids"], tokens_per_block * compact_dtype.itemsize
            ):
                data, offsets = unpack(batch["ids"][chunk])
                yield batch["doc_id"][chunk], np.diff(
                    offsets
                ) // compact_dtype.itemsize, data.view(compact_dtype)

    def count_tokens(batches):
        return (
            np.bincount(ids, minlength=vocab_size) for _, _, ids in iter_blocks(batches)
        )

    texts_df = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    tokenized_df = materialize(
        map_batches(texts_df, tokenize, "doc_id bigint, ids binary"), "zstd"
    )
    token_counts = sum_vectors(tokenized_df, count_tokens, vocab_size)
    token_counts[end_id] = max(token_counts[end_id], 1)
    frequency_table = FrequencyTable.from_counts(token_counts)
    partitioned_df = tokenized_df.repartitionByRange(
        int(-(-token_counts.sum() // tokens_per_file)), "doc_id"
    )
    write_partitions(
        partitioned_df.sortWithinPartitions("doc_id", "ids"),
        path,
        token_format.SUFFIX,
        lambda batches, output: token_format.write_file(
            iter_blocks(batches), frequency_table, output
        ),
    )
    release(tokenized_df)


def read_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per block, with its file ``path`` and global ``first_token`` offset."""
    if not (HadoopPath(spark, path) / SUCCESS_MARKER).exists():
        raise FileNotFoundError(f"{path} holds no finished set of token files")
    field_names = token_format.CHECKPOINT_DTYPE.names

    def read_partition(batches):
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            with open_file(uri) as file:
                checkpoints = token_format.read_checkpoints(file)
            columns = {name: checkpoints[name].copy() for name in field_names}
            yield pa.record_batch({"path": pa.repeat(uri, len(checkpoints))} | columns)

    schema = ", ".join(["path string", *(f"{name} bigint" for name in field_names)])
    files_df = list_files(spark, path, f"*{token_format.SUFFIX}")
    blocks_df = materialize(map_batches(files_df, read_partition, schema))
    file_sizes_df = blocks_df.groupBy("path").agg(F.sum("n_tokens").alias("size"))
    file_token_offset = F.sum("size").over(Window.orderBy("path")) - col("size")
    return (
        blocks_df.join(
            file_sizes_df.select("path", file_token_offset.alias("before")), "path"
        )
        .withColumn("first_token", col("first_token") + col("before"))
        .drop("before")
    )


def read_token_files(
    spark: SparkSession, path: str, tokens_per_task: int = 1 << 23
) -> DataFrame:
    """Read documents as :data:`DOCUMENT_SCHEMA`, decoding about ``tokens_per_task`` in each task.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit
    integers. A checksum mismatch in any block fails the job.
    """

    def decode_partition(batches):
        blocks = (block for batch in batches for block in batch.to_pylist())
        for uri, file_blocks in groupby(blocks, itemgetter("path")):
            with open_file(uri) as file:
                frequency_table = token_format.read_frequency_table(file)
                yield from (
                    token_format.read_block(file, frequency_table, block)
                    for block in file_blocks
                )

    partition_id = floor(col("first_token") / tokens_per_task).cast("int")
    blocks_df = materialize(
        read_checkpoints(spark, path).withColumn("task", partition_id)
    )
    num_partitions = (blocks_df.agg(F.max("task")).first()[0] or 0) + 1
    partitioned_df = blocks_df.repartitionById(
        num_partitions, "task"
    ).sortWithinPartitions("first_token")
    return map_batches(partitioned_df, decode_partition, DOCUMENT_SCHEMA)
