"""Vectorised tokenisation of text batches, with words stored as offsets into one byte array."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_offsets, pack, unpack

SPACE = ord(" ")
WHITESPACE = " \t\n\v\f\r"

# The odd number nearest to 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def make_translation_table(separators: str = WHITESPACE, lower: bool = False) -> bytes:
    """Build a byte translation table mapping ``separators`` to spaces and optionally A-Z to a-z."""
    old, new = (string.ascii_uppercase, string.ascii_lowercase) if lower else ("", "")
    return bytes.maketrans(
        (old + separators).encode(), (new + " " * len(separators)).encode()
    )


PRESERVE_CASE_TABLE = make_translation_table()
LOWER_CASE_TABLE = make_translation_table(lower=True)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = LOWER_CASE_TABLE
    ) -> "Words":
        """Apply ``translation_table`` and split on spaces. ``texts`` must not contain nulls."""
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        data, offsets = unpack(pc.binary_join_element_wise(texts, empty, space))
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def binaries(self) -> pa.Array:
        """Return all words, in order, as an Arrow binary array."""
        return pack(
            self.data[self.data != SPACE], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word's bytes using prefix sums."""
        powers, inverse_powers = (
            np.cumprod(np.broadcast_to(np.uint64(base), len(self.data)))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        prefix_sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(np.multiply(powers, self.data, out=powers), out=prefix_sums[1:])
        return mix64(
            (prefix_sums[self.ends] - prefix_sums[self.starts])
            * inverse_powers[self.starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to distribute unsigned 64-bit values uniformly."""
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * np.uint64(_HASH_BASE)
    return values ^ values >> np.uint64(32)
