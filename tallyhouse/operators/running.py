"""Running aggregates that keep window partitions small on skewed data.

A window function sorts all rows for a key in one task. To avoid that, hot keys are split into
blocks along the ordering column. The blocks are pre-aggregated, and each receives one extra
carry-over row holding the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    desc_nulls_first,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.sources.workspace import materialize

BLOCK = "_block"

# Hot-key row count threshold. Counts are estimated by sampling one row in SAMPLE_EVERY.
CROWDED_ROWS = 10_000
SAMPLE_EVERY = 128
# Caps the broadcast at a few megabytes. Less frequent keys stay unsplit; results are still exact.
MAX_CROWDED_KEYS = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the current row, its ties, and either all preceding or all following rows."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    backwards: bool = False

    def window(self, keys: Sequence[str], order_col: str) -> WindowSpec:
        """Build a window over ``keys``, ordered by ``order_col`` in this aggregate's direction."""
        direction = desc_nulls_first if self.backwards else asc_nulls_first
        return Window.partitionBy(*keys).orderBy(direction(order_col))


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define the sum of ``value`` up to and including the current row."""
    return RunningAggregate(F.sum, value)


def reverse_running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define the sum of ``value`` from the current row onwards."""
    return RunningAggregate(F.sum, value, backwards=True)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define the maximum non-null ``value`` up to and including the current row."""
    return RunningAggregate(F.max, value)


def reverse_running_min(value: ColumnOrName) -> RunningAggregate:
    """Define the minimum non-null ``value`` from the current row onwards."""
    return RunningAggregate(F.min, value, backwards=True)


def split_hot_keys(rows: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Add the ``BLOCK`` column: ``block`` for rows with a hot key, null for all others.

    ``rows`` is scanned several times, so it should be materialized. It should also be deduplicated,
    since identical rows cannot be split across blocks.
    """
    key_hash = xxhash64(*keys)
    hot_keys = (
        rows.filter(pmod(xxhash64(*rows.columns), lit(SAMPLE_EVERY)) == 0)
        .groupBy(key_hash.alias("_crowded"))
        .count()
        .filter(col("count") * SAMPLE_EVERY >= CROWDED_ROWS)
        .orderBy(desc("count"), "_crowded")
        .limit(MAX_CROWDED_KEYS)
        .select("_crowded")
    )
    flagged_rows = rows.join(broadcast(hot_keys), key_hash == col("_crowded"), "left")
    return flagged_rows.withColumn(BLOCK, when(col("_crowded").isNotNull(), block))


def aggregate_over_blocks(
    split_rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: dict[str, RunningAggregate],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregate ``columns`` to rows that :func:`split_hot_keys` split by ``keys``.

    Aggregates are computed separately for each combination of ``keys`` and ``within``. The result
    stays partitioned by ``keys`` and ``BLOCK``, so further windows over those need no shuffle.
    """
    group_keys = [*keys, *within]
    preceding_block_aggs = [
        spec.aggregate(spec.aggregate(name))
        .over(spec.window(group_keys, BLOCK).rowsBetween(Window.unboundedPreceding, -1))
        .alias(name)
        for name, spec in columns.items()
    ]
    within_block_aggs = {
        name: spec.aggregate(name).over(spec.window([*group_keys, BLOCK], order_col))
        for name, spec in columns.items()
    }
    input_rows = split_rows.withColumns(
        {name: as_column(spec.value) for name, spec in columns.items()}
    )
    carry_over_rows = (
        input_rows.filter(col("_crowded").isNotNull())
        .groupBy(*group_keys, BLOCK)
        .agg(*preceding_block_aggs, lit(True).alias("_carried"))
    )
    return (
        input_rows.drop("_crowded")
        .unionByName(carry_over_rows, allowMissingColumns=True)
        .repartition(*keys, BLOCK)
        .withColumns(within_block_aggs)
        .filter(col("_carried").isNull())
        .drop("_carried")
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and ordered by the non-null ``order_col``.

    ``block`` defines how hot keys are split, and must be non-decreasing in ``order_col``.
    """
    split_rows = split_hot_keys(materialize(rows), keys, block)
    return aggregate_over_blocks(split_rows, keys, order_col, columns).drop(BLOCK)


def integer_block(order_col: ColumnOrName) -> Column:
    """Bucket ``order_col`` into blocks of 16,384 consecutive integers."""
    return shiftright(order_col, 14)


def with_row_number(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``place``, a 1-based row number ordered by an integer column unique within ``keys``."""
    return with_running_aggregates(
        rows, keys, order_col, integer_block(order_col), place=running_sum(lit(1))
    )


def with_next_value(
    rows: DataFrame, keys: Sequence[str], order_col: str, block: Column
) -> DataFrame:
    """Add ``next``, the following value of ``order_col``, or null for the last row of each key.

    ``order_col`` must be unique within ``keys``.
    """
    numbered_rows = materialize(
        with_running_aggregates(rows, keys, order_col, block, place=running_sum(lit(1)))
    )
    next_values = numbered_rows.filter(col("place") > 1).select(
        *keys, (col("place") - 1).alias("place"), col(order_col).alias("next")
    )
    return numbered_rows.join(next_values, [*keys, "place"], "left").drop("place")
