"""Reproducible random values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.functions.columns import ColumnOrName


def uniform_integer(
    row_id: ColumnOrName, low: int, high: int, seed: int, name: str
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive.

    The value is derived from a hash of ``seed``, ``name`` and ``row_id``, so it is deterministic
    regardless of partitioning or task retries. Different names produce independent values.
    """
    return pmod(xxhash64(lit(f"{seed}:{name}"), row_id), lit(high - low + 1)) + low
