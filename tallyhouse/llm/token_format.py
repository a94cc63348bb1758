"""Binary format of a compressed token file. All numbers are little-endian.

    file        = MAGIC, frequency table, blocks, checkpoints, trailer
    block       = one DOCUMENT_ENTRY_DTYPE record per document, then the entropy-coded token ids
    checkpoints = one CHECKPOINT_DTYPE record per block
    trailer     = frequency table size in bytes, number of blocks, CRC-32 of the checkpoints, MAGIC

Each block can be decoded and verified using only its checkpoint and the frequency table.
"""

import struct
import zlib
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths_to_offsets, pack
from tallyhouse.llm.rans import CorruptBlockError, FrequencyTable
from tallyhouse.llm.tokens import ID

MAGIC = b"RANSTOK1"
SUFFIX = ".rans"
DOCUMENT_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4")]
)
CHECKPOINT_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in "position n_bytes n_docs first_token n_tokens bytes_crc32 ids_crc32".split()
    ]
)

_TRAILER = struct.Struct("<III8s")

Block = tuple[pa.Array, np.ndarray, np.ndarray]


def write_file(
    blocks: Iterable[Block], frequency_table: FrequencyTable, output: pa.NativeFile
) -> None:
    """Write a token file from blocks of (document ids, token counts, concatenated token ids)."""
    table_bytes = frequency_table.to_bytes()
    position = output.write(MAGIC + table_bytes)
    first_token = 0
    checkpoints = []
    for doc_ids, lengths, token_ids in blocks:
        entries = np.empty(len(doc_ids), DOCUMENT_ENTRY_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
        entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        entries["n_tokens"] = lengths
        block_bytes = entries.tobytes() + frequency_table.encode(token_ids)
        checksums = zlib.crc32(block_bytes), zlib.crc32(token_ids.astype(ID))
        checkpoints.append(
            (
                position,
                len(block_bytes),
                len(entries),
                first_token,
                len(token_ids),
                *checksums,
            )
        )
        position += output.write(block_bytes)
        first_token += len(token_ids)
    index_bytes = np.array(checkpoints, CHECKPOINT_DTYPE).tobytes()
    output.write(index_bytes)
    output.write(
        _TRAILER.pack(
            len(table_bytes), len(checkpoints), zlib.crc32(index_bytes), MAGIC
        )
    )


def read_checkpoints(file: pa.NativeFile) -> np.ndarray:
    """Read and verify the file's checkpoints, in block order."""
    _, num_blocks, checksum = _read_trailer(file)
    index_size = num_blocks * CHECKPOINT_DTYPE.itemsize
    index_bytes = file.read_at(
        index_size, max(0, file.size() - _TRAILER.size - index_size)
    )
    if zlib.crc32(index_bytes) != checksum:
        raise CorruptBlockError("the checkpoints do not match their checksum")
    return np.frombuffer(index_bytes, CHECKPOINT_DTYPE)


def read_frequency_table(file: pa.NativeFile) -> FrequencyTable:
    """Read the frequency table shared by all blocks in the file."""
    return FrequencyTable.from_bytes(file.read_at(_read_trailer(file)[0], len(MAGIC)))


def read_block(
    file: pa.NativeFile, frequency_table: FrequencyTable, checkpoint: Mapping[str, int]
) -> pa.RecordBatch:
    """Verify and decode a block into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document."""
    block_bytes = file.read_at(checkpoint["n_bytes"], checkpoint["position"])
    if zlib.crc32(block_bytes) != checkpoint["bytes_crc32"]:
        raise CorruptBlockError("a block does not match its checksum")
    entries = np.frombuffer(block_bytes, DOCUMENT_ENTRY_DTYPE, checkpoint["n_docs"])
    token_ids = frequency_table.decode(
        block_bytes[entries.nbytes :], checkpoint["n_tokens"]
    )
    if zlib.crc32(token_ids) != checkpoint["ids_crc32"]:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    offsets = lengths_to_offsets(entries["n_tokens"].astype(np.int64))
    return pa.record_batch(
        {
            "doc_id": pa.array(entries["doc_id"].copy(), mask=entries["has_id"] == 0),
            "start": checkpoint["first_token"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pack(token_ids, offsets),
        }
    )


def _read_trailer(file: pa.NativeFile) -> tuple[int, int, int]:
    trailer = file.read_at(_TRAILER.size, max(0, file.size() - _TRAILER.size))
    if len(trailer) < _TRAILER.size or not trailer.endswith(MAGIC):
        raise CorruptBlockError("the file is cut short, or is no token file")
    return _TRAILER.unpack(trailer)[:3]
