"""Near-duplicate document detection using SimHash (Charikar, STOC 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from tallyhouse.llm.batches import map_texts, lengths_to_offsets, null_to_empty
from tallyhouse.llm.hamming_join import find_pairs_within_distance
from tallyhouse.llm.rows import unwrap_rows, wrap_rows
from tallyhouse.llm.words import SPACE, Words
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.workspace import materialize, release

SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    A-Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, duplicates included. A text shorter
    than ``shingle_words`` forms a single shingle. Null texts and texts with no words hash to zero.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Identical fingerprints, such as those of empty texts, are
    deduplicated before the search, but duplicate rows each get a result. Rows with a null id still
    connect other rows, and ``component_id`` is null only if every id in the component is null.
    Other columns are ignored.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    members_df = _with_component_representative(
        docs.select(col("doc_id").alias("member"), fingerprint_col), max_distance
    )
    return members_df.select(
        col("member").alias("doc_id"), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one full row per :func:`find_near_duplicates` component.

    Keeps the row with the smallest id, ordering nulls last and breaking ties by text hash.
    """
    member_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    members_df = _with_component_representative(
        docs.select(member_key.alias("member"), fingerprint_col), max_distance
    )
    is_representative = (col("member") == col("first")).alias("is_first")
    member_counts_df = members_df.groupBy("member", is_representative).count()
    duplicates_df = materialize(
        member_counts_df.filter("NOT is_first OR count > 1").hint("rebalance")
    )
    wrapped_df = wrap_rows(docs, member=member_key)
    deduplicated_df = wrapped_df.join(duplicates_df, "member", "left_anti")
    duplicate_representatives_df = duplicates_df.filter("is_first")
    if not duplicate_representatives_df.isEmpty():
        representatives_df = wrapped_df.join(
            duplicate_representatives_df, "member", "left_semi"
        ).dropDuplicates(["member"])
        deduplicated_df = deduplicated_df.unionByName(representatives_df)
    return unwrap_rows(deduplicated_df)


def _with_component_representative(
    members_df: DataFrame, max_distance: int
) -> DataFrame:
    """Add ``first``, the component's minimum member, to each ``(member, fingerprint)`` row.

    Skewed fingerprints and components are only aggregated, or joined without shuffling their rows.
    The fingerprint tables grow with the corpus, so they use sort-merge joins and are never broadcast.
    """
    members_df = materialize(members_df)
    fingerprints_df = materialize(
        members_df.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    components_df = connected_components(
        find_pairs_within_distance(fingerprints_df.select("fingerprint"), max_distance)
    )
    nodes_df = components_df.withColumnRenamed("node", "fingerprint").hint("merge")
    connected_df = fingerprints_df.join(nodes_df, "fingerprint")
    representatives_df = connected_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    node_representatives_df = skew_join(nodes_df, representatives_df, "component").hint(
        "merge"
    )
    lookup_df = materialize(
        fingerprints_df.join(node_representatives_df, "fingerprint", "left").select(
            "fingerprint", coalesce("leader", "first").alias("first")
        )
    )
    release(fingerprints_df, components_df)
    return skew_join(members_df, lookup_df.hint("merge"), "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts)
    keep_mask = words.data != SPACE
    keep_mask[words.ends] = True
    normalized_bytes = words.data[keep_mask].tobytes()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word_indices = (
        np.arange(len(doc_indices))
        + (words.bounds - lengths_to_offsets(shingle_counts))[doc_indices]
    )
    starts = word_starts[first_word_indices]
    ends = (
        word_starts[
            np.minimum(
                first_word_indices + shingle_words, words.bounds[1:][doc_indices]
            )
        ]
        - 1
    )
    hashes = np.empty(len(doc_indices), "<u8")
    for offset in range(0, len(doc_indices), _SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        shingles = [
            normalized_bytes[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes[chunk] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8"
        )

    # Build a histogram per hash byte and derive bit counts from it: 8 passes instead of 64.
    bin_offsets = doc_indices << 8
    num_bins = len(texts) << 8
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=num_bins).reshape(-1, 256)
        @ _BYTE_TO_BITS.astype(float)
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
