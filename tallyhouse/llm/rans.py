"""Static range asymmetric numeral systems (rANS; Duda 2013) with interleaving (Giesen 2014).

Symbol ``i`` of a block is assigned to lane ``i mod num_lanes``. All lanes share one stream of
32-bit words and advance in lockstep, so each step takes only a few vectorized operations.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets

_STATE, _WORD = np.dtype("<i8"), np.dtype("<u4")
_WORD_BITS = 32
_MIN_STATE_BITS = 30
_MIN_STATE = 1 << _MIN_STATE_BITS
_SYMBOLS_PER_LANE = 512
_MAX_LANES = 4096


class CorruptBlockError(ValueError):
    """Raised when stored data fails an integrity check."""


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies, normalized to sum to a power of two."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize ``counts``, keeping nonzero counts nonzero. At least one must be positive."""
        observed = counts > 0
        total = 1 << max(16, int(observed.sum()).bit_length() + 4)
        frequencies = (counts * ((total - observed.sum()) / counts.sum())).astype(
            np.int64
        ) + observed
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table written by :meth:`to_bytes`."""
        try:
            return cls(np.frombuffer(zlib.decompress(data), _WORD).astype(np.int64))
        except zlib.error as error:
            raise CorruptBlockError(
                "the frequency table does not match its checksum"
            ) from error

    def to_bytes(self) -> bytes:
        """Serialize the frequencies as a zlib stream, which includes its own checksum."""
        return zlib.compress(self.frequencies.astype(_WORD).tobytes())

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode ``symbols`` as an independent block: final lane states, then the word stream."""
        num_lanes = _num_lanes(len(symbols))
        states = np.full(num_lanes, _MIN_STATE, _STATE)
        words = []
        for start in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self.frequencies[lane_symbols]
            if not frequency.all():
                raise ValueError("a symbol has no frequency in the table")
            renorm_lanes = np.flatnonzero(
                state >= frequency << (_MIN_STATE_BITS + _WORD_BITS - self._bits)
            )
            words.append(state[renorm_lanes].astype(_WORD))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._bits) + remainder + self._first_slots[lane_symbols]
            )
        return b"".join(part.tobytes() for part in [states, *reversed(words)])

    def decode(self, block: bytes, length: int) -> np.ndarray:
        """Decode a block containing ``length`` symbols."""
        num_lanes = _num_lanes(length)
        states = np.frombuffer(block, _STATE, num_lanes).copy()
        words = np.frombuffer(block, _WORD, offset=states.nbytes)
        symbols, words_read = np.empty(length, _WORD), 0
        for start in range(0, length, num_lanes):
            state = states[: length - start]
            slot = state & ((1 << self._bits) - 1)
            symbols[start : start + num_lanes] = lane_symbols = self._slot_symbols[
                slot
            ].astype(np.intp)
            state[:] = self.frequencies[lane_symbols] * (state >> self._bits) + slot
            state -= self._first_slots[lane_symbols]
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            if words_read + len(renorm_lanes) > len(words):
                raise CorruptBlockError("a block ends early")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read < len(words) or (states != _MIN_STATE).any():
            raise CorruptBlockError("the coders do not return to their first states")
        return symbols

    @cached_property
    def _bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return lengths_to_offsets(self.frequencies)

    @cached_property
    def _slot_symbols(self) -> np.ndarray:
        num_symbols = len(self.frequencies)
        return np.repeat(
            np.arange(num_symbols, dtype=np.min_scalar_type(num_symbols)),
            self.frequencies,
        )


def _num_lanes(length: int) -> int:
    return min(max(length // _SYMBOLS_PER_LANE, 1), _MAX_LANES)
