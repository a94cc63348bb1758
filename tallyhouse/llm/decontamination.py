"""Detect benchmark contamination in a corpus, including copies with word-level edits.

The benchmark is indexed in blocks of bounded size, and the corpus is scanned once per block
without a shuffle. Item-sized windows are embedded and hashed (see :mod:`tallyhouse.llm.cgk`), and
every collision is verified by exact edit distance. A window is skipped only when the q-gram lemma
rules out a match: each edit destroys at most two of an item's bigrams.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from tallyhouse.llm.batches import map_batches, null_to_empty, pieces
from tallyhouse.llm.cgk import WindowIndex
from tallyhouse.llm.rows import unwrap_rows, wrap_rows
from tallyhouse.llm.words import WHITESPACE, Words, make_translation_table
from tallyhouse.operators.skew import union_by_name
from tallyhouse.sources.workspace import materialize, release

LEAK_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, edits bigint"

_PUNCTUATION_TO_SPACE_TABLE = make_translation_table(WHITESPACE + string.punctuation)
# Drops non-ASCII characters other than letters, digits and marks; each ideograph becomes a word.
_NON_ASCII_BOUNDARY_PATTERN = r"(\p{Han})|[^\x00-\x7f\pL\pN\pM]"
# Items whose lengths differ by less than this factor share a window size.
_LENGTH_BUCKET_RATIO = 1.125


class BenchmarkIndex:
    """An index of one benchmark block's passages, bucketed by length. Short items are not split."""

    def __init__(
        self,
        texts: pa.Array,
        edit_share: float,
        recall: float,
        min_words: int,
        max_words: int,
        seed: int,
    ):
        words = _split_normalised_words(texts)
        self._vocabulary = words.binaries().unique()
        length_buckets = defaultdict(list)
        for item_index, item in enumerate(
            np.split(self._symbols(words), words.bounds[1:])[:-1]
        ):
            if len(item) >= min_words:
                for passage in np.array_split(item, math.ceil(len(item) / max_words)):
                    length_buckets[
                        int(math.log(len(passage), _LENGTH_BUCKET_RATIO))
                    ].append((item_index, passage))

        self._groups = []
        group_mask_by_bigram = defaultdict(int)
        for bucket in length_buckets.values():
            item_indices, passages = map(list, zip(*bucket))
            group_bit = 1 << len(self._groups) % 63
            self._groups.append(
                (
                    group_bit,
                    item_indices,
                    WindowIndex(passages, edit_share, recall, seed),
                )
            )
            for bigram in np.concatenate(
                [_pairs(passage) for passage in passages]
            ).tolist():
                group_mask_by_bigram[bigram] |= group_bit
        self._pairs = pa.array(group_mask_by_bigram, pa.int64())
        self._pair_groups = np.array([*group_mask_by_bigram.values(), 0])

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance found for each matching (text index, item index)."""
        words = _split_normalised_words(texts)
        symbols = self._symbols(words)
        bigram_indices = (
            pc.index_in(_pairs(symbols), self._pairs).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(bigram_indices >= 0)
        group_masks = self._pair_groups[bigram_indices[positions]]
        min_edits = {}
        for group_bit, item_indices, index in self._groups:
            starts = _find_candidate_starts(
                positions[group_masks & group_bit != 0], index
            )
            for text, passage, edits in index.search(symbols, words.bounds, starts):
                min_edits[text, item_indices[passage]] = min(
                    edits, min_edits.get((text, item_indices[passage]), edits)
                )
        return min_edits

    def _symbols(self, words: Words) -> np.ndarray:
        return (
            pc.index_in(words.binaries(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.99,
    min_words: int = 5,
    max_words: int = 100,
    block_bytes: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return one :data:`LEAK_SCHEMA` row per document and ``benchmark`` item found in it.

    An item matches if its word-level edit distance (insertions, deletions and substitutions) to
    some span of the text is at most ``edit_share`` times its length. Case and punctuation are
    ignored. There are no false positives. Exact matches are always found, and matches with the
    maximum allowed edits are found at roughly the target ``recall`` or better.

    The number of walks required grows steeply with the edit budget, so items over ``max_words``
    words are split evenly into passages within that limit, and ``edits`` is reported for the best
    match. Splitting loses no matches: if an item is within ``edit_share``, so is one of its
    passages.

    Items under ``min_words`` words, including null and empty ones, are too short to indicate
    contamination and never match. Duplicate items are reported under their smallest ``item_id``.
    Empty and null texts have no matches. Duplicate rows and rows with a null id are each searched,
    and other columns are ignored.
    """
    if not 0 <= edit_share <= 1 / 3 or not 0 < recall <= 1 or min_words < 4:
        raise ValueError(
            "edit_share must be up to a third, recall up to 1, and min_words over 3"
        )
    if max_words < 2 * min_words:
        raise ValueError("max_words must be at least twice min_words")
    texts = docs.select(
        _document_key().alias("key"), null_to_empty("text").alias("text")
    )
    texts = texts.select("key.*", "text")

    def scan_corpus(item_ids, index):
        def search_batches(batches):
            for chunk in (
                batch[chunk_slice]
                for batch in batches
                for chunk_slice in pieces(batch["text"])
            ):
                if matches := index.search(chunk["text"]):
                    row_indices, item_indices = np.array(list(matches)).T
                    leaks = chunk.drop_columns("text").take(row_indices)
                    leaks = leaks.append_column("item_id", item_ids.take(item_indices))
                    yield leaks.append_column(
                        "edits", pa.array(matches.values(), pa.int64())
                    )

        return materialize(map_batches(texts, search_batches, LEAK_SCHEMA))

    return union_by_name(
        scan_corpus(
            item_ids,
            BenchmarkIndex(items, edit_share, recall, min_words, max_words, seed),
        )
        for item_ids, items in _iter_benchmark_blocks(benchmark, block_bytes)
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`find_leaks`, keeping all columns."""
    leaked_keys = leaks.select(struct("doc_id", "text_hash").alias("key"))
    return unwrap_rows(
        wrap_rows(docs, key=_document_key()).join(leaked_keys, "key", "left_anti")
    )


def _document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    text_hash = xxhash64(null_to_empty("text")).alias("text_hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield deduplicated item ids and texts in blocks of at most ``block_bytes`` plus one item."""
    text = null_to_empty("text").alias("text")
    text_bytes = octet_length("text")
    items = materialize(
        benchmark.groupBy(text).agg(F.min("item_id").cast("long").alias("item_id"))
    )
    for num_blocks in (2**exponent for exponent in count()):
        block_id_col = pmod(xxhash64("text"), lit(num_blocks))
        block_sizes = items.groupBy(block_id_col).agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("bytes")
        )
        if not block_sizes.filter(col("bytes") > block_bytes).count():
            break
    for block_id in range(num_blocks):
        block = items.filter(block_id_col == block_id).toArrow().sort_by("text")
        yield block["item_id"].combine_chunks(), block["text"].combine_chunks()
    release(items)


def _split_normalised_words(texts: pa.Array) -> Words:
    spaced = pc.replace_substring_regex(texts, _NON_ASCII_BOUNDARY_PATTERN, r" \1 ")
    return Words.of(pc.utf8_lower(spaced), _PUNCTUATION_TO_SPACE_TABLE)


def _pairs(symbols: np.ndarray) -> np.ndarray:
    return symbols[:-1].astype(np.int64) << 32 | symbols[1:]


def _find_candidate_starts(
    bigram_positions: np.ndarray, index: WindowIndex
) -> np.ndarray:
    """Return possible match starts, given the sorted positions of bigrams shared with the items."""
    min_shared_bigrams = int((index.lengths - 1 - 2 * index.budgets).min())
    last_positions = bigram_positions[min_shared_bigrams - 1 :]
    first_positions = bigram_positions[: len(last_positions)]
    first_positions = first_positions[
        last_positions - first_positions < (index.lengths + index.budgets).max()
    ]
    starts = first_positions[:, None] - np.arange(2 * index.budgets.max() + 1)
    return np.unique(starts[starts >= 0])
