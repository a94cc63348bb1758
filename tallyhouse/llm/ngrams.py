"""Hashed word n-gram and word-shape n-gram features.

A word's shape encodes its character classes and whether it repeats the previous word. Shape
features generalise to vocabulary that does not appear in the labelled data.
"""

import string
from dataclasses import replace

import numpy as np
import pyarrow as pa

from tallyhouse.llm.words import PRESERVE_CASE_TABLE, LOWER_CASE_TABLE, Words, mix64

WORD_ORDERS, SHAPE_ORDERS = 2, 3
WORD_BITS, SHAPE_BITS = 20, 16
NUM_FEATURES = (1 << WORD_BITS) + (1 << SHAPE_BITS)

_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
]
_CHAR_CLASSES.append(
    "".join(sorted(set(string.punctuation) - set("".join(_CHAR_CLASSES))))
)
_CHAR_CLASS_BITS = bytes(
    sum(1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars)
    for byte in range(256)
)


def extract_ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct n-gram feature indices of each non-null text."""
    words = Words.of(texts, PRESERVE_CASE_TABLE)
    lowercased, char_classes = (
        np.frombuffer(words.data.tobytes().translate(table), np.uint8)
        for table in (LOWER_CASE_TABLE, _CHAR_CLASS_BITS)
    )
    hashes = replace(words, data=lowercased).hashes()
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    shapes = np.bitwise_or.reduceat(
        char_classes, words.starts
    ) | is_repeat << np.uint64(len(_CHAR_CLASSES))

    row_offsets = words.owners * NUM_FEATURES
    keys = np.concatenate(
        [
            *_hash_ngrams(hashes, row_offsets, WORD_ORDERS, WORD_BITS),
            *_hash_ngrams(
                mix64(~shapes), row_offsets + (1 << WORD_BITS), SHAPE_ORDERS, SHAPE_BITS
            ),
        ]
    )
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * NUM_FEATURES)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (keys % NUM_FEATURES).astype(np.int32)
    )


def get_feature_family(features: np.ndarray) -> np.ndarray:
    """Return 0 for each word n-gram feature and 1 for each shape n-gram feature."""
    return features >> WORD_BITS


def _hash_ngrams(
    hashes: np.ndarray, row_offsets: np.ndarray, max_order: int, num_bits: int
):
    ngram_hashes = hashes
    for shift in range(max_order):
        if shift:
            ngram_hashes = mix64(ngram_hashes[:-1] * np.uint64(3) + hashes[shift:])
        keys = row_offsets[shift:] + (ngram_hashes >> np.uint64(64 - num_bits)).view(
            np.int64
        )
        yield keys[row_offsets[shift:] == row_offsets[: len(ngram_hashes)]]
