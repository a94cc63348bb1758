"""Byte-balanced sharding using histogram sort (Kale and Krishnan, ICPP 1993).

Rows are sorted by text hash and then by id, which randomizes the corpus order and keeps identical
texts adjacent. Each pass computes exact byte totals between candidate boundaries from a table of
keys and sizes, then adds finer probes wherever a splitter is outside the tolerance. The full rows
are shuffled only once, after the splitters have converged.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from tallyhouse.llm.batches import map_columns, null_to_empty
from tallyhouse.llm.rows import unwrap_rows, wrap_rows
from tallyhouse.sources.workspace import materialize, release

_MIN_INT64 = -(1 << 63)

Key = tuple[int, int]


@dataclass(frozen=True)
class HistogramBucket:
    """Statistics for the rows between two adjacent probes, with exact totals of preceding rows."""

    start: Key
    hashes: tuple[int, int]
    ids: tuple[int, int]
    size: int
    largest_row: int
    bytes_below: int
    rows_below: int

    def miss(self, target: float) -> float:
        """Return the distance from byte offset ``target`` to the nearest bucket boundary."""
        return min(target - self.bytes_below, self.bytes_below + self.size - target)

    def probes(self, num_parts: int) -> list[Key]:
        """Return keys that split the bucket by text hash, or by id if it has only one hash."""
        if self.hashes[0] < self.hashes[1]:
            return [
                (value, _MIN_INT64)
                for value in _interpolate_split_points(*self.hashes, num_parts)
            ]
        return [
            (self.hashes[0], value)
            for value in _interpolate_split_points(*self.ids, num_parts)
        ]


def shard_by_bytes(
    docs: DataFrame, shards: int, tolerance: float = 0.001, num_probes: int = 64
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (its consecutive index within the shard).

    The size is the text's UTF-8 byte length (0 if null) plus 1. Each splitter deviates from its
    ideal offset by at most ``tolerance`` times the target shard size, or half the largest row if
    that is greater. Identical texts go to the same shard unless that would violate this bound.
    Slots are assigned per key range, using starting offsets from the histogram, so no task has to
    hold an entire shard.

    Null ids sort first among identical texts, and rows with the same text and id stay together.
    Input columns are preserved unless one of the three output columns replaces them. Empty input
    produces empty output.
    """
    if shards < 1 or num_probes < 2:
        raise ValueError("there must be at least one shard and two probes")
    wrapped_df = wrap_rows(
        docs,
        hash=xxhash64(null_to_empty("text")),
        id=coalesce(col("doc_id").cast("long"), lit(_MIN_INT64)),
        size=octet_length(null_to_empty("text")).cast("long") + 1,
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = materialize(wrapped_df.select("hash", "id", "size"))
    buckets = _build_histogram(keys_df, [(_MIN_INT64, _MIN_INT64)])
    while new_probes := set(
        _refine_probes(buckets, shards, num_partitions, tolerance, num_probes)
    ):
        buckets = _build_histogram(
            keys_df, sorted(new_probes.union(bucket.start for bucket in buckets))
        )
    release(keys_df)

    start_keys, assignments = _merge_into_ranges(buckets, shards, num_partitions)
    assignment = map_columns(
        lambda hashes, ids: assignments.take(
            _find_range_indices(start_keys, hashes, ids)
        ),
        "struct<range: int, shard: int, first_slot: bigint>",
        col("hash"),
        col("id"),
    )
    assigned_df = (
        wrapped_df.withColumn("place", assignment).select("*", "place.*").drop("place")
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("hash", "id"))
    return unwrap_rows(
        assigned_df.repartitionById(max(len(assignments), 1), "range"),
        size=col("size"),
        shard=col("shard"),
        slot=col("first_slot") + row_number - 1,
    )


def _build_histogram(
    keys_df: DataFrame, boundaries: list[Key]
) -> list[HistogramBucket]:
    start_keys = _encode_sort_keys(*zip(*boundaries))
    bucket_index = map_columns(
        lambda hashes, ids: pa.array(_find_range_indices(start_keys, hashes, ids)),
        "long",
        keys_df.hash,
        keys_df.id,
    )
    min_max_aggs = [
        agg_fn(name) for name in ("hash", "id") for agg_fn in (F.min, F.max)
    ]
    size_aggs = [F.sum("size"), F.max("size"), F.count("*")]
    buckets, bytes_below, rows_below = [], 0, 0
    for row in sorted(
        keys_df.groupBy(bucket_index).agg(*min_max_aggs, *size_aggs).collect()
    ):
        size, max_row_size, count = row[5:]
        buckets.append(
            HistogramBucket(
                boundaries[row[0]],
                row[1:3],
                row[3:5],
                size,
                max_row_size,
                bytes_below,
                rows_below,
            )
        )
        bytes_below = bytes_below + size
        rows_below = rows_below + count
    return buckets


def _refine_probes(
    buckets: list[HistogramBucket],
    shards: int,
    num_partitions: int,
    tolerance: float,
    num_probes: int,
) -> Iterator[Key]:
    """Yield probes for buckets that are too large for one task or leave a splitter out of tolerance."""
    if not buckets:
        return
    total_bytes = sum(bucket.size for bucket in buckets)
    for bucket in buckets:
        if bucket.size > total_bytes / num_partitions:
            yield from bucket.probes(
                ceil(2 * max(num_partitions, shards) * bucket.size / total_bytes)
            )
    max_error = tolerance * total_bytes / shards
    single_hash_max_error = max(
        max_error, max(bucket.largest_row for bucket in buckets) / 2
    )
    byte_offsets = [bucket.bytes_below for bucket in buckets]
    for target in (total_bytes * shard / shards for shard in range(1, shards)):
        bucket = buckets[bisect_right(byte_offsets, target) - 1]
        if bucket.miss(target) > (
            single_hash_max_error if bucket.hashes[0] == bucket.hashes[1] else max_error
        ):
            yield from bucket.probes(num_probes)


def _merge_into_ranges(
    buckets: list[HistogramBucket], shards: int, num_partitions: int
) -> tuple[np.ndarray, pa.StructArray]:
    """Merge buckets into task-sized ranges, assigning each bucket to a shard by its midpoint."""
    total_bytes = sum(bucket.size for bucket in buckets)
    ranges_per_shard = ceil(num_partitions / shards)

    def get_range_index(bucket):
        return (
            (2 * bucket.bytes_below + bucket.size)
            * shards
            * ranges_per_shard
            // (2 * total_bytes)
        )

    start_keys = []
    assignments = []
    shard_row_offsets = {}
    for range_index, range_buckets in groupby(buckets, get_range_index):
        first_bucket = next(range_buckets)
        shard = range_index // ranges_per_shard
        first_slot = first_bucket.rows_below - shard_row_offsets.setdefault(
            shard, first_bucket.rows_below
        )
        assignments.append((len(start_keys), shard, first_slot))
        start_keys.append(first_bucket.start)
    assignment_type = pa.struct(
        {"range": pa.int32(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    return _encode_sort_keys(
        *np.array(start_keys, np.int64).reshape(-1, 2).T
    ), pa.array(assignments, assignment_type)


def _interpolate_split_points(low: int, high: int, num_parts: int) -> set[int]:
    steps = range(1, num_parts) if low < high else ()
    return {low + 1 + (high - low) * step // num_parts for step in steps}


def _find_range_indices(
    start_keys: np.ndarray, hashes: pa.Array, ids: pa.Array
) -> np.ndarray:
    return np.searchsorted(start_keys, _encode_sort_keys(hashes, ids), side="right") - 1


def _encode_sort_keys(hashes, ids) -> np.ndarray:
    """Encode pairs of signed longs as order-preserving 16-byte keys."""
    pairs = np.stack([np.asarray(hashes, np.int64), np.asarray(ids, np.int64)], axis=1)
    return (pairs ^ _MIN_INT64).astype(">i8").view("S16").ravel()
