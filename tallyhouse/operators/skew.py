"""Utilities for data skewed by hot keys or heavily duplicated rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    sqrt,
)

from tallyhouse.operators import running

COPIES = "copies"

_MAX_INLINE_COPIES = 64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with a ``copies`` count, partially aggregated before the shuffle."""
    return df.groupBy(df.columns).agg(count("*").alias(COPIES))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, reversing :func:`collapse_duplicates`.

    Small counts are exploded without a shuffle. Large counts are split into chunks and
    repartitioned first: a billion copies become about 30,000 chunks of about 30,000 rows each,
    spread across all tasks.
    """
    is_small_count = col(COPIES) <= _MAX_INLINE_COPIES
    chunk_size = ceil(sqrt(COPIES))
    chunks = (
        df.filter(~is_small_count)
        .withColumn("_left", explode(sequence(col(COPIES), lit(1), -chunk_size)))
        .repartition(*df.columns, "_left")
        .withColumn(COPIES, least("_left", chunk_size))
        .drop("_left")
    )
    exploded_copies = explode(array_repeat(lit(True), col(COPIES).cast("int")))
    return (
        df.filter(is_small_count)
        .unionByName(chunks)
        .withColumn("_copy", exploded_copies)
        .drop(COPIES, "_copy")
    )


def detect_hot_keys(
    df: DataFrame, key: str, threshold_factor: float = 1.0
) -> DataFrame | None:
    """Sample ``df`` and return the hot values of ``key``, or None if there are none.

    ``threshold_factor`` scales the default row count threshold. The number of keys is capped, so
    they can be broadcast. Callers use them only to choose a plan; they never affect results.
    """
    hot_keys = (
        df.select(key)
        .sample(1 / running.SAMPLE_EVERY, seed=0)
        .groupBy(key)
        .count()
        .filter(
            col("count") * running.SAMPLE_EVERY
            >= threshold_factor * running.CROWDED_ROWS
        )
        .orderBy(desc("count"))
        .limit(running.MAX_CROWDED_KEYS)
        .select(key)
    )
    arrow_table = hot_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if len(arrow_table)
        else None
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` table that has one row per ``key``.

    Rows with hot keys use a broadcast join to their few matching lookup rows, avoiding a shuffle.
    A null key never matches, but can still be a hot key.
    """
    hot_keys = detect_hot_keys(df, key)
    if hot_keys is None:
        return df.join(lookup, key, how)
    hot_keys = broadcast(hot_keys)
    hot_lookup = broadcast(lookup.join(hot_keys, key, "left_semi"))
    regular_rows, hot_rows = (
        join_aggregated(df, hot_keys, [key], join_type)
        for join_type in ("left_anti", "left_semi")
    )
    return regular_rows.join(lookup, key, how).unionByName(
        hot_rows.join(hot_lookup, key, how)
    )


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a DataFrame aggregated by ``keys``, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of the join come
    directly from a shuffle, but a plain join would reuse the aggregation's partitioning. Null-safe
    equality partitions differently, forcing the extra shuffle of ``aggregated`` that AQE needs.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        aggregated.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``other``. Both sides may be skewed."""
    return join_aggregated(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``. Both sides may be skewed."""
    return join_aggregated(df, other.select(*keys).distinct(), keys, "left_anti")
