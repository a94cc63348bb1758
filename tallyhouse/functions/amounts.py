"""Expressions for monetary amounts. Comparisons use decimals so that boundary cases are exact."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, try_divide, when, zeroifnull

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.schemas import AMOUNT, TOTAL

Number = Decimal | int | float


def exact(number: Number) -> Column:
    """Return a decimal literal built from the string form of ``number`` to avoid float error."""
    return lit(Decimal(str(number)))


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts in a group, or null if there are none."""
    return F.sum(amount).cast(TOTAL)


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's amounts that match ``condition``, or zero if none do."""
    return zeroifnull(F.sum(when(condition, as_column(amount)))).cast(TOTAL)


def round_to_storage_scale(amount: ColumnOrName) -> Column:
    """Round an amount, half away from zero, to the decimal scale used in stored tables."""
    return F.round(amount, AMOUNT.scale)


def is_mean_at_least(
    amount: ColumnOrName, count: ColumnOrName, threshold: Number
) -> Column:
    """Check whether ``amount / count`` is at least ``threshold``, without dividing."""
    return as_column(amount) >= exact(threshold) * as_column(count)


def percent_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference as a percentage of the larger amount; null if that is zero."""
    left, right = as_column(left), as_column(right)
    scaled_diff = (F.abs(left - right) * 100).cast("double")
    return try_divide(scaled_diff, greatest(left, right).cast("double"))


def within_tolerance(
    left: ColumnOrName, right: ColumnOrName, percent: Number
) -> Column:
    """Check whether :func:`percent_difference` is at most ``percent``.

    The divisor is the larger signed amount, so **any two negative amounts pass** and the check
    always fails when the larger amount is zero. Use :func:`within_magnitude_tolerance` to treat
    positive and negative amounts symmetrically.
    """
    left, right = as_column(left), as_column(right)
    max_amount = greatest(left, right)
    is_close = F.abs(left - right) * 100 <= _tolerance_literal(percent) * max_amount
    return ((left < 0) & (right < 0)) | ((max_amount > 0) & is_close)


def within_magnitude_tolerance(
    left: ColumnOrName, right: ColumnOrName, percent: Number
) -> Column:
    """Check whether two amounts differ by at most ``percent`` of the larger absolute value."""
    left, right = as_column(left), as_column(right)
    max_magnitude = greatest(F.abs(left), F.abs(right))
    return F.abs(left - right) * 100 <= _tolerance_literal(percent) * max_magnitude


def classify_amount_match(
    left: ColumnOrName, right: ColumnOrName, percent: Number
) -> Column:
    """Classify a pair of amounts as ``exact``, ``tolerant`` or ``open``.

    Equal amounts are ``exact``. Unequal amounts are ``tolerant`` if they pass
    :func:`within_magnitude_tolerance` and ``open`` otherwise.
    """
    return (
        when(as_column(left) == as_column(right), "exact")
        .when(within_magnitude_tolerance(left, right, percent), "tolerant")
        .otherwise("open")
    )


def _tolerance_literal(percent: Number) -> Column:
    if percent < 0:
        raise ValueError(f"a tolerance cannot be negative, got {percent}")
    return exact(percent)
