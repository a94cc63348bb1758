"""Self-join 64-bit fingerprints by Hamming distance, using a segment-popcount embedding.

Each fingerprint is split into segments and mapped to a point whose coordinates are their popcounts.
Flipping a bit moves that point one step along one axis, so the Manhattan distance between points is
a lower bound on the Hamming distance, and a range join on the points has no false negatives.

The range join uses a grid of unit cells. Any two points within a radius have a cell halfway between
them, so each point is replicated to the cells within half the radius, followed by an equi-join on
the cell. A cell therefore holds only nearby points, regardless of how large a cluster of
near-duplicates is.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    explode,
    greatest,
    lit,
    sequence,
    shiftleft,
    signum,
)

FINGERPRINT_BITS = 64


def find_pairs_within_distance(
    fingerprints: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Return all pairs ``a < b`` of the distinct longs in ``fingerprint`` within ``max_distance``.

    ``segment_bits`` does not affect the result. At distance 2, two-bit segments replicate a point
    to 49 cells on average, and two unrelated points collide with probability below one in ten
    billion. Wider segments mean fewer cells but more random collisions. The number of cells grows
    quickly beyond distance 2.
    """
    if max_distance < 0 or segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError(
            "the distance must not be negative, and the segments must divide 64 bits"
        )
    grid = _Grid(segment_bits)
    left = grid.cells_around(fingerprints, (max_distance + 1) // 2).toDF("a", "cell")
    right = grid.cells_around(fingerprints, max_distance // 2).toDF("b", "cell")
    a, b = col("a"), col("b")
    l1_distance = grid.manhattan(a, b)
    # Identical points match in every surrounding cell; keep only the match in their own cell.
    in_range = (l1_distance <= max_distance) & (
        (l1_distance > 0) | (col("cell") == grid.point(a))
    )
    is_match = bit_count(a.bitwiseXOR(b)) <= max_distance
    # Force a sort-merge join: Spark estimates one cell per fingerprint and would broadcast them.
    candidates = left.join(right.hint("merge"), "cell")
    return candidates.filter((a < b) & in_range & is_match).select(a, b).distinct()


class _Grid:
    """A grid of points packed into longs, with each popcount stored at its segment's bit offset."""

    def __init__(self, segment_bits: int):
        self._width = segment_bits
        self._shifts = range(0, FINGERPRINT_BITS, segment_bits)

    def point(self, fingerprint: Column) -> Column:
        counts = (
            shiftleft(self._count(fingerprint, shift), shift) for shift in self._shifts
        )
        return reduce(lambda packed, count: packed.bitwiseOR(count), counts)

    def manhattan(self, a: Column, b: Column) -> Column:
        diffs = (
            F.abs(self._count(a, shift) - self._count(b, shift))
            for shift in self._shifts
        )
        return reduce(operator.add, diffs)

    def cells_around(self, fingerprints: DataFrame, radius: int) -> DataFrame:
        """Pair each fingerprint with every ``cell`` within ``radius`` steps of its point."""
        cells = fingerprints.select(
            "fingerprint", self.point(col("fingerprint")).alias("cell")
        )
        # Move 0 is a no-op; move +n or -n increments or decrements the n-th coordinate.
        num_axes, move = len(self._shifts), col("move")
        shift = greatest(F.abs(move) - 1, lit(0)) * self._width
        old_coord = self._segment(col("cell"), shift)
        new_coord = old_coord + signum(move).cast("long")
        next_cell = col("cell").bitwiseXOR(
            call_function("shiftleft", old_coord.bitwiseXOR(new_coord), shift)
        )
        for _ in range(radius):
            cells = (
                cells.withColumn(
                    "move", explode(sequence(lit(-num_axes), lit(num_axes)))
                )
                .filter(new_coord.between(0, self._width))
                .select("fingerprint", next_cell.alias("cell"))
            )
        return cells.distinct() if radius > 1 else cells

    def _count(self, fingerprint: Column, shift: int) -> Column:
        return bit_count(self._segment(fingerprint, lit(shift))).cast("long")

    def _segment(self, bits: Column, shift: Column) -> Column:
        return call_function("shiftrightunsigned", bits, shift).bitwiseAND(
            (1 << self._width) - 1
        )
