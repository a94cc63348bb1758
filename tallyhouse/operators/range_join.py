"""Range joins, implemented as equi-joins on binned values."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    ln,
    sequence,
    signum,
    when,
    zeroifnull,
)

from tallyhouse.functions.amounts import Number
from tallyhouse.functions.dates import epoch_seconds

# Bin width as a multiple of ``reach``. At 8, one row in four is replicated to an adjacent bin.
_BIN_WIDTH_FACTOR = 8
# Added to every ``reach`` so that floating-point error cannot drop a pair on the boundary.
_EPSILON = 1e-6
# Keeps the logarithm of the smallest stored amount above zero.
_LOG_OFFSET = 20.0


@dataclass(frozen=True)
class RangeBound:
    """A join constraint: two columns must differ by at most ``reach`` after applying ``scale``."""

    left: str
    right: str
    scale: Callable[[Column], Column]
    reach: float

    def left_cell(self) -> Column:
        """Return the bin of a left row."""
        return self._cell(self.scale(col(self.left)))

    def right_cells(self) -> Column:
        """Return the one or two bins that can contain matches for a right row."""
        scaled_value = self.scale(col(self.right))
        max_distance = self.reach + _EPSILON
        return sequence(
            self._cell(scaled_value - max_distance),
            self._cell(scaled_value + max_distance),
        )

    def right_band(self) -> Column:
        """Assign each right value to a band that is narrower than ``reach``."""
        scaled_value = self.scale(col(self.right))
        return (
            floor(scaled_value / (0.9 * self.reach))
            if self.reach > _EPSILON
            else scaled_value
        )

    def _cell(self, scaled_value: Column) -> Column:
        return floor(scaled_value / (_BIN_WIDTH_FACTOR * (self.reach + _EPSILON)))


def time_range_bound(left_col: str, right_col: str, max_seconds: int) -> RangeBound:
    """Build a bound for timestamps at most ``max_seconds`` whole seconds apart."""
    return RangeBound(left_col, right_col, epoch_seconds, max_seconds + 1)


def value_range_bound(
    left_col: str, right_col: str, max_difference: Number
) -> RangeBound:
    """Build a bound for amounts at most ``max_difference`` apart."""
    return RangeBound(
        left_col, right_col, lambda amount: amount.cast("double"), float(max_difference)
    )


def ratio_range_bound(
    left_col: str, right_col: str, max_percent: Number, negatives_pass: bool = False
) -> RangeBound:
    """Build a bound for amounts that differ by at most ``max_percent`` of the larger magnitude.

    If ``negatives_pass`` is set, any two negative amounts also satisfy the bound.
    """
    if max_percent >= 100:
        return RangeBound(left_col, right_col, lambda amount: lit(1.0), 0.5)

    def to_log_scale(amount: Column) -> Column:
        value = amount.cast("double")
        signed_log = zeroifnull(signum(value) * (ln(F.abs(value)) + _LOG_OFFSET))
        if negatives_pass:
            return when(value < 0, -_LOG_OFFSET).otherwise(signed_log)
        return signed_log

    return RangeBound(
        left_col, right_col, to_log_scale, -math.log1p(-float(max_percent) / 100)
    )


def assign_range_bins(
    left: DataFrame, right: DataFrame, bounds: Sequence[RangeBound]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both DataFrames with one bin column added per bound, and the names of those columns.

    Two rows that satisfy every bound share exactly one combination of bins.
    """
    bin_columns = [f"_cell_{index}" for index in range(len(bounds))]
    for bin_col, bound in zip(bin_columns, bounds):
        left = left.withColumn(bin_col, bound.left_cell())
        right = right.withColumn(bin_col, explode(bound.right_cells()))
    return left, right, bin_columns


def range_join(
    left: DataFrame, right: DataFrame, condition: Column, *bounds: RangeBound
) -> DataFrame:
    """Inner join on ``condition``, comparing only rows in the same bins.

    ``condition`` must imply all ``bounds``. The two sides must not share column names.
    """
    left, right, bin_columns = assign_range_bins(left, right, bounds)
    right_bin_names = {bin_col: f"_right{bin_col}" for bin_col in bin_columns}
    bin_conditions = [
        col(bin_col) == col(right_bin_col)
        for bin_col, right_bin_col in right_bin_names.items()
    ]
    # Put the low-cardinality bin keys last: sorting is fast only with a high-cardinality first key.
    joined = left.join(
        right.withColumnsRenamed(right_bin_names), [condition, *bin_conditions]
    )
    return joined.drop(*bin_columns, *right_bin_names.values())
