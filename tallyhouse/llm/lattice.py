"""Sum over all subword segmentations of words in log space, using lattices (Kudo, ACL 2018)."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import unpack

_WORD_START = "▁"
# Terminates each word in a lattice. No word or piece may contain it, so edges never cross words.
_STOP = b"\n"


class Vocabulary:
    """UTF-8 subword pieces and their ``prior`` probabilities. A leading space marks a word start.

    Missing single bytes are added with the lowest weight (byte fallback), so every word can be
    segmented. The last probability belongs to the end-of-document token.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        self.pieces = [piece for piece in weights if _STOP not in piece]
        prior = np.array([*(weights[piece] for piece in self.pieces), min_weight])
        self.prior = prior / prior.sum()
        self._build_trie()

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load the pieces and scores from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so the ranks are converted to unigram weights using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
        pieces = (
            piece.replace(_WORD_START, " ").encode() for piece in model.id_to_piece(ids)
        )
        return cls(dict(zip(pieces, weights)))

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece in ``data``, which must end in ``_STOP``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = [(starts[:0],) * 3]
        while len(starts):
            length = len(matches)
            slots = self._base[nodes] + data[starts + length - 1]
            active = np.flatnonzero(self._parent[slots] == nodes)
            starts = starts[active]
            nodes = self._child[slots[active]]
            terminal = np.flatnonzero(self._piece[nodes] >= 0)
            matches.append(
                (
                    starts[terminal],
                    starts[terminal] + length,
                    self._piece[nodes[terminal]],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def _build_trie(self) -> None:
        """Build a double-array trie: slot ``base + byte`` holds a child if its parent matches."""
        children, terminal_nodes = [{}], []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.append(node)
        self._piece = np.full(len(children), -1, np.int32)
        self._piece[terminal_nodes] = np.arange(len(terminal_nodes))
        self._base = np.zeros(len(children), np.int32)
        transitions, next_free_slot = [], 256
        for node, child_by_byte in enumerate(children):
            if child_by_byte:
                self._base[node] = base = next_free_slot - min(child_by_byte)
                transitions += [
                    (base + byte, node, child) for byte, child in child_by_byte.items()
                ]
                next_free_slot = base + max(child_by_byte) + 1
        slots, parents, nodes = np.array(transitions).T
        self._parent, self._child = np.full((2, next_free_slot + 256), -1, np.int32)
        self._parent[slots], self._child[slots] = parents, nodes


class Lattice:
    """A segmentation lattice for a batch of words: a node per byte position and an edge per piece.

    Edges are grouped by their end offset in the word, so one vectorised step advances all words.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        prefix, terminator, separator = (
            pa.scalar(value, words.type) for value in (b" ", _STOP, b"")
        )
        data, offsets = unpack(
            pc.binary_join_element_wise(prefix, words, terminator, separator)
        )
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._word_of = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts, ends, piece_ids = vocabulary.occurrences(data)
        depths = ends - self._firsts[self._word_of[ends]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        self._steps = np.cumsum(np.bincount(depths)).tolist()

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        return self._forward(log_probs[self._pieces])[self._lasts]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
        weights = log_probs[self._pieces]
        forward = self._forward(weights)
        backward = self._backward(weights)
        log_scale = (np.log(word_counts) - forward[self._lasts])[self._word_of]
        edge_counts = np.exp(
            (forward + log_scale)[self._starts] + weights + backward[self._ends]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        steps = (slice(low, high) for low, high in pairwise(self._steps))
        return self._sweep(self._firsts, self._starts, self._ends, weights, steps)

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        steps = (slice(low, high) for high, low in pairwise(reversed(self._steps)))
        return self._sweep(self._lasts, self._ends, self._starts, weights, steps)

    def _sweep(self, initial_nodes, sources, targets, weights, steps) -> np.ndarray:
        log_sums = np.full(len(self._word_of), -np.inf)
        log_sums[initial_nodes] = 0
        for edges in steps:
            np.logaddexp.at(
                log_sums, targets[edges], log_sums[sources[edges]] + weights[edges]
            )
        return log_sums
