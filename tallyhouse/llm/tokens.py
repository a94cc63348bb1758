"""Tokenization from a ``tokenizers`` file, with a cache to avoid re-encoding repeated words."""

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import pack, pieces, unpack

ID = np.dtype("<u4")
REMEMBERED_WORDS = 900_000
PIECE_BYTES = 6 << 20

_WORDS_PER_CALL = 256
_LETTER = 1
_DIGIT = 2
_PUNCTUATION = 4
_BLANK = 8
_NON_ASCII = 16
_CLASSES = {
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(string.digits.encode(), _DIGIT),
    **dict.fromkeys(string.punctuation.encode(), _PUNCTUATION),
    **dict.fromkeys(b" \n", _BLANK),
    **dict.fromkeys(range(128, 256), _NON_ASCII),
}
_CLASS_OF_BYTE = bytes(_CLASSES.get(byte, 0) for byte in range(256))
# Detects tokenizers whose tokens cross split points: they encode this differently word by word.
_PROBE = "It's one of the 1,024 cafés; we'll see.\n\nfor i in f(x):\n    a.b = c_d  # and so on!\n"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. Its contents are shipped with tasks, so executors need no local copy."""
    return Path(path).read_text(encoding="utf-8")


def id_count(definition: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    Texts are split at boundaries that common pre-tokenizers also use: before a space or newline
    that follows a visible character, and between a letter and punctuation. Falls back to encoding
    full texts if tokens can cross these boundaries. Special token strings are treated as plain text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = self._encode_each(self._words)
        probe = pa.array([_PROBE])
        self._by_word = self._encode_by_word(probe).equals(self._encode_each(probe))

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each non-null text as little-endian 32-bit token ids followed by ``end_id``."""
        encode_fn = self._encode_by_word if self._by_word else self._encode_each
        encoded = []
        for chunk in pieces(texts, PIECE_BYTES):
            ids = encode_fn(texts[chunk])
            offsets = ids.offsets.to_numpy()
            terminated_ids = np.insert(
                ids.values.to_numpy(), offsets[1:], end_id
            ).astype(ID, copy=False)
            encoded.append(pack(terminated_ids, offsets + np.arange(len(offsets))))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(encoded)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = unpack(texts)
        split_offsets = _find_split_offsets(data, offsets)
        ids = self._look_up(pack(data, split_offsets))
        first_word_indices = np.searchsorted(split_offsets, offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        # Probe the batch's small dictionary with the cached words, so the cache needs no hash table.
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_hits = np.flatnonzero(
            dict_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices.drop_null().to_numpy()] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = dict_encoded.dictionary.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        words = pa.concat_arrays([self._words, new_words])
        # Frequent words tend to appear early, so keep the older half when the cache overflows.
        cache_size = (
            len(words) if len(words) <= REMEMBERED_WORDS else REMEMBERED_WORDS // 2
        )
        self._words, self._ids = words[:cache_size], ids[:cache_size]
        return ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], encoded[0].type)
            )
        return pa.concat_arrays(encoded)


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> CachingEncoder:
    """Return this worker process's encoder, whose cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    is_visible = (byte_classes & (_LETTER | _DIGIT | _PUNCTUATION | _NON_ASCII)) != 0
    # Non-ASCII whitespace in UTF-8 is 2 bytes starting with C2, or 3 starting with E1, E2 or E3.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (byte_classes[1:] == _BLANK)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
