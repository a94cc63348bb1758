"""General helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, nullifzero

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def truncated_mean(value: ColumnOrName) -> Column:
    """Return the exact mean of a group's non-null integers, truncated toward zero; null if none."""
    return integer_divide(F.sum(value), nullifzero(count(value)))
