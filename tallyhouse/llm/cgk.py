"""Approximate substring search under edit distance, using the CGK embedding.

At each step, the random walk of Chakraborty, Goldenberg and Koucky (STOC 2016) emits the current
symbol and advances if a random bit for that symbol and step is set. Two walks misaligned by an
edit drift until they realign and then stay aligned, so a small edit distance gives a small Hamming
distance. Sampling positions of the embedding is therefore a locality-sensitive hash (LSH) for edit
distance.

Symbols are positive integers; 0 represents any symbol that does not occur in an item.
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, slice_by_weight
from tallyhouse.llm.words import mix64

_TABLES_PER_WALK = 8
_PLACES_PER_TABLE = 4
# A walk advances half a symbol per step on average; stop slightly early to avoid sampling padding.
_STEPS_PER_SYMBOL = 1.8
_PROBES = 500
_MOST_WALKS = 1024
# (symbols removed, symbols added) for a substitution, a deletion and an insertion.
_EDITS = ((1, 1), (1, 0), (0, 1))
_CELLS_AT_ONCE = 1 << 20


def embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Embed each row of ``windows``, with one walk per row of odd 64-bit hash ``multipliers``.

    Returns the hashes of the emitted symbols, indexed by walk, step and window.
    """
    (num_windows, size), (num_walks, num_steps) = windows.shape, multipliers.shape
    padded = np.zeros((num_windows, max(size, num_steps)), np.uint64)
    padded[:, :size] = windows
    symbols = mix64(~padded).ravel()
    positions = np.tile(np.arange(num_windows) * padded.shape[1], (num_walks, 1))
    embeddings = np.empty((num_walks, num_steps, num_windows), np.uint64)
    for step in range(num_steps):
        embeddings[:, step] = current = symbols[positions]
        positions += (current * multipliers[:, step, None]).view(np.int64) < 0
    return embeddings


def substring_edit_distances(
    items: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return each item's minimum edit distance to a substring of its row's text (Sellers 1980)."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(columns)), np.int32)
    distances = np.zeros(len(texts), np.int32)
    for row in range(items.shape[1]):
        substitution_costs = costs[:, :-1] + (texts != items[:, row, None])
        costs += 1
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        done = lengths == row + 1
        distances[done] = costs[done].min(axis=1)
    return distances


class WindowIndex:
    """An LSH index over items of similar length, queried with windows of that length.

    The number of walks is doubled until copies of the items with the maximum allowed edits are
    found at the target ``recall``. The estimate is conservative, because a search also queries the
    windows adjacent to the aligned one. Exact matches are always found.
    """

    def __init__(
        self, items: list[np.ndarray], edit_share: float, recall: float, seed: int
    ):
        self.lengths = np.array([len(item) for item in items])
        self.budgets = np.floor(self.lengths * edit_share + 1e-9).astype(int)
        self.size = int(self.lengths.min())
        self._items = np.zeros((len(items), self.lengths.max()), np.int32)
        self._items[np.arange(self._items.shape[1]) < self.lengths[:, None]] = (
            np.concatenate(items)
        )

        rng = np.random.default_rng([seed, self.size])
        sample_ids = rng.integers(len(items), size=_PROBES)
        probes = np.stack([self._edited(item_id, rng) for item_id in sample_ids])
        num_walks, self.measured_recall = 1, -1.0
        while self.measured_recall < recall:
            if (num_walks := 2 * num_walks) > _MOST_WALKS:
                raise ValueError(
                    f"a recall of {recall} is out of reach at {edit_share} edits"
                )
            self._draw(num_walks, rng)
            collided = self._keys(probes) == self._keys(
                self._items[sample_ids, : self.size]
            )
            self.measured_recall = collided.any(axis=1).mean()

        keys = self._keys(self._items[:, : self.size])
        order = np.argsort(keys, axis=None)
        self._sorted_keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype("i4")

    def search(
        self, symbols: np.ndarray, bounds: np.ndarray, starts: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return verified ``(text, item, edits)`` matches for the windows at the sorted ``starts``.

        Text ``t`` is ``symbols[bounds[t]:bounds[t + 1]]``. A pair may appear more than once.
        """
        matches = []
        margin = 2 * int(self.budgets.max())
        span_size = self.size + self._items.shape[1] + 2 * margin
        for batch_starts in _iter_row_batches(starts, self._weights.size):
            text_ids = np.searchsorted(bounds, batch_starts, side="right") - 1
            windows = _extract_padded_windows(
                symbols, batch_starts, bounds[text_ids + 1], self.size
            )
            # Neighbouring windows with the same candidate item are verified as a single span.
            span_starts = np.maximum(
                batch_starts // self.size * self.size - margin, bounds[text_ids]
            )
            for candidates in self._collisions(windows, span_starts):
                for pairs in _iter_row_batches(candidates, span_size):
                    matches += self._verified(pairs, symbols, bounds, span_size)
        return matches

    def _collisions(
        self, windows: np.ndarray, span_starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (span start, item) pairs whose window and item share a key, packed as integers.

        Items with a common prompt skew the bucket sizes, so each bucket is read only once per span
        and entries are expanded in batches of bounded size.
        """
        keys = self._keys(windows)
        num_entries = len(self._sorted_keys)
        low = np.searchsorted(self._sorted_keys, keys)
        hits = self._sorted_keys.take(low, mode="clip") == keys
        span_starts, low = np.divmod(
            np.unique((span_starts[:, None] * num_entries + low)[hits]), num_entries
        )
        bucket_sizes = (
            np.searchsorted(self._sorted_keys, self._sorted_keys[low], side="right")
            - low
        )
        for chunk_slice in slice_by_weight(bucket_sizes, _CELLS_AT_ONCE):
            sizes = bucket_sizes[chunk_slice]
            entry_indices = np.arange(sizes.sum()) + np.repeat(
                low[chunk_slice] - lengths_to_offsets(sizes)[:-1], sizes
            )
            yield np.unique(
                np.repeat(span_starts[chunk_slice], sizes) * len(self._items)
                + self._owners[entry_indices]
            )

    def _verified(
        self, pairs: np.ndarray, symbols: np.ndarray, bounds: np.ndarray, span_size: int
    ) -> Iterator[tuple[int, int, int]]:
        span_starts, item_ids = np.divmod(pairs, len(self._items))
        span_starts, rows = np.unique(span_starts, return_inverse=True)
        text_ids = np.searchsorted(bounds, span_starts, side="right") - 1
        spans = _extract_padded_windows(
            symbols, span_starts, bounds[text_ids + 1], span_size
        )
        may_match = (
            _count_missing_symbols(self._items[item_ids], spans, rows)
            <= self.budgets[item_ids]
        )
        item_ids, rows = item_ids[may_match], rows[may_match]
        edits = substring_edit_distances(
            self._items[item_ids], self.lengths[item_ids], spans[rows]
        )
        is_match = edits <= self.budgets[item_ids]
        return zip(
            *(column[is_match].tolist() for column in (text_ids[rows], item_ids, edits))
        )

    def _draw(self, num_walks: int, rng: np.random.Generator) -> None:
        num_steps = round(self.size * _STEPS_PER_SYMBOL)
        shape = (num_walks, _TABLES_PER_WALK, _PLACES_PER_TABLE)
        self._coins = rng.integers(
            1 << 64, size=(num_walks, num_steps), dtype=np.uint64
        ) | np.uint64(1)
        self._places = rng.integers(num_steps, size=shape)
        self._weights = rng.integers(
            1 << 64, size=(*shape, 1), dtype=np.uint64
        ) | np.uint64(1)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute each window's key in every hash table."""
        walk_indices = np.arange(len(self._coins))[:, None, None]
        keys = [
            (embed(batch, self._coins)[walk_indices, self._places] * self._weights).sum(
                axis=2
            )
            for batch in _iter_row_batches(windows, self._coins.size)
        ]
        return np.concatenate(keys, axis=2).reshape(-1, len(windows)).T.copy()

    def _edited(self, item_id: int, rng: np.random.Generator) -> np.ndarray:
        symbols = self._items[item_id, : self.lengths[item_id]].tolist()
        for position_draw, edit_draw in rng.random((self.budgets[item_id], 2)).tolist():
            position, (removed, added) = (
                int(position_draw * len(symbols)),
                _EDITS[int(edit_draw * len(_EDITS))],
            )
            symbols[position : position + removed] = [0] * added
        return np.array((symbols + [0] * self.size)[: self.size])


def _count_missing_symbols(
    items: np.ndarray, spans: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Count each item's symbols definitely absent from its span, a lower bound on edit distance."""
    width = 8 * spans.shape[1]
    is_missing = np.ones((len(spans), width), bool)
    np.put_along_axis(is_missing, spans % width, False, axis=1)
    # Ignore the zero padding of shorter items.
    is_missing[:, 0] = False
    return is_missing[rows[:, None], items % width].sum(axis=1)


def _extract_padded_windows(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange(size)
    return np.where(positions < ends[:, None], symbols.take(positions, mode="clip"), 0)


def _iter_row_batches(rows: np.ndarray, cells_per_row: int):
    batch_size = max(1, _CELLS_AT_ONCE // cells_per_row)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )
