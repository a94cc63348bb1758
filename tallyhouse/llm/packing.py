"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Follows Csirik and Johnson (Algorithmica 31, 2001): each piece goes into the open bin with the
tightest fit. When a new bin is needed and the open-bin limit is reached, the fullest bin is closed.
"""

from collections import defaultdict, deque
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm import tokens
from tallyhouse.llm.batches import (
    map_batches,
    lengths_to_offsets,
    null_to_empty,
    pack,
    pieces,
    unpack,
)

PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, "
    "offset bigint"
)


class OpenBins:
    """Tracks up to ``limit`` partially filled bins, indexed by a bitset of their free space."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._with_free = defaultdict(deque)
        self._bitset = 0
        self._open = 0
        self._numbers = count()

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        if fitting_bits := self._bitset >> length:
            free_space = length + _lowest_set_bit_index(fitting_bits)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit_index(self._bitset))
            free_space = self._capacity
            bin_id = next(self._numbers)
        if free_space > length:
            self._with_free[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._with_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.popleft()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    max_open_bins: int = 512,
    lane_documents: int = 4096,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece (:data:`PIECE_SCHEMA`); ``ids`` are little-endian 32-bit integers.
    Only documents longer than ``capacity`` are split, and only their first piece may be partial.
    Documents are hash-partitioned into lanes of about ``lane_documents`` rows. Each lane is packed
    independently in id order with up to ``max_open_bins`` open bins, so the result does not depend
    on the input partitioning.

    An empty or null text produces a piece containing only ``end_id``. Duplicate rows and rows with
    a null id are packed normally. Ties between equally full bins are broken in FIFO order. Other
    columns are ignored, and an empty input produces no pieces.
    """
    if min(capacity, max_open_bins, lane_documents) < 1:
        raise ValueError("capacity, open_bins and lane_documents must be positive")
    definition = tokens.read_tokenizer_definition(tokenizer_path)
    num_lanes = max(1, -(-docs.count() // lane_documents))

    def pack_partition(batches):
        bins = OpenBins(capacity, max_open_bins)
        for batch in batches:
            for row_slice in pieces(batch["text"], tokens.PIECE_BYTES):
                token_ids = tokens.get_encoder(definition).encode(
                    batch["text"][row_slice], end_id
                )
                piece_columns = _split_into_pieces(
                    batch["doc_id"][row_slice], token_ids, capacity
                )
                bin_ids, offsets = np.array(
                    list(map(bins.place, piece_columns["length"].tolist()))
                ).T.copy()
                sequence_ids = bin_ids * num_lanes + batch["lane"][0].as_py()
                yield pa.record_batch(
                    piece_columns | {"sequence_id": sequence_ids, "offset": offsets}
                )

    partitioned = (
        docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
        .withColumn(
            "lane", pmod(xxhash64("doc_id", "text"), lit(num_lanes)).cast("int")
        )
        .repartitionById(num_lanes, "lane")
        .sortWithinPartitions("doc_id", "text")
    )
    return map_batches(partitioned, pack_partition, PIECE_SCHEMA)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _split_into_pieces(doc_ids: pa.Array, token_ids: pa.Array, capacity: int) -> dict:
    data, byte_offsets = unpack(token_ids)
    doc_lengths = np.diff(byte_offsets) // tokens.ID.itemsize
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": pack(data.view(tokens.ID), lengths_to_offsets(lengths)),
    }


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
