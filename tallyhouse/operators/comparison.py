"""Check whether each row has a match in the other source, without a pairwise join.

If any amount in the other source is within tolerance, so is the nearest one below or above. Sorting
both sources together finds those two amounts, which can then be checked against any tolerance. The
matching rule is the same as in :mod:`tallyhouse.operators.matching`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.amounts import Number, within_tolerance
from tallyhouse.functions.columns import any_of
from tallyhouse.functions.dates import truncate_to_date
from tallyhouse.functions.fingerprints import party
from tallyhouse.operators.running import (
    BLOCK,
    running_max,
    reverse_running_min,
    aggregate_over_blocks,
    split_hot_keys,
)
from tallyhouse.operators.skew import COPIES, union_by_name
from tallyhouse.schemas import (
    LEDGER_ADAPTER_ID,
    STATEMENTS_ADAPTER_ID,
    TRANSACTION_COLUMNS,
)
from tallyhouse.sources.workspace import materialize

OPPOSITE_SOURCE = {
    LEDGER_ADAPTER_ID: STATEMENTS_ADAPTER_ID,
    STATEMENTS_ADAPTER_ID: LEDGER_ADAPTER_ID,
}
ROW_COUNT_COLUMNS = {
    LEDGER_ADAPTER_ID: "bank_rows",
    STATEMENTS_ADAPTER_ID: "statement_rows",
}


def union_sources(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """Union the transactions from both sources, tagging each row with its ``adapterid``."""
    return union_by_name(
        df.select(lit(source).cast("long").alias("adapterid"), *TRANSACTION_COLUMNS)
        for source, df in (
            (LEDGER_ADAPTER_ID, ledger),
            (STATEMENTS_ADAPTER_ID, statements),
        )
    )


def is_from_source(source: int) -> Column:
    """Return whether a row comes from ``source``."""
    return col("adapterid") == source


def source_row_counts() -> list[Column]:
    """Build aggregates that count ``bank_rows`` and ``statement_rows`` in the unioned sources."""
    return [
        count_if(is_from_source(source)).alias(name)
        for source, name in ROW_COUNT_COLUMNS.items()
    ]


def count_versions_by_source(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """Count each distinct transaction's rows per source and materialize the result."""
    return materialize(
        union_sources(ledger, statements)
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(*source_row_counts())
    )


def occurs_in_source(source: int) -> Column:
    """Return whether a transaction from :func:`count_versions_by_source` occurs in ``source``."""
    return col(ROW_COUNT_COLUMNS[source]) > 0


def compare_sources(
    transactions: DataFrame,
    sources: Sequence[int] = (LEDGER_ADAPTER_ID, STATEMENTS_ADAPTER_ID),
) -> DataFrame:
    """Prepare the output of :func:`count_versions_by_source` for :func:`is_matched`.

    Returns one row per distinct transaction in each of ``sources``, with its ``adapterid`` and its
    row count in that source (``copies``).
    """
    match_keys = ["id", "party", "day"]
    keyed = transactions.withColumns(
        {"party": party(), "day": truncate_to_date("transaction_date")}
    )
    fingerprint_window = Window.partitionBy(*match_keys, BLOCK, "amount")
    nearest_amounts = {}
    exact_match_flags = {}
    source_structs = []
    for source in sources:
        in_other_source = occurs_in_source(OPPOSITE_SOURCE[source])
        nearest_amounts[f"below_{source}"] = running_max(
            when(in_other_source, col("amount"))
        )
        nearest_amounts[f"above_{source}"] = reverse_running_min(
            when(in_other_source, col("amount"))
        )
        exact_match_flags[f"has_twin_{source}"] = bool_or(in_other_source).over(
            fingerprint_window
        )
        source_structs.append(
            struct(
                lit(source).cast("long").alias("adapterid"),
                col(ROW_COUNT_COLUMNS[source]).alias(COPIES),
                *(
                    col(f"{name}_{source}").alias(name)
                    for name in ("has_twin", "below", "above")
                ),
            )
        )
    with_blocks = split_hot_keys(keyed, match_keys, block=floor("amount"))
    return (
        aggregate_over_blocks(
            with_blocks,
            match_keys,
            "amount",
            nearest_amounts,
            within=["client_id", "transaction_date"],
        )
        .withColumns(exact_match_flags)
        .select(*TRANSACTION_COLUMNS, inline(array(source_structs)))
        .filter(col(COPIES) > 0)
    )


def is_matched(tolerance: Number | None) -> Column:
    """Return whether a :func:`compare_sources` row has a match. Pass ``None`` for exact matching."""
    if tolerance is None:
        return col("has_twin")
    if tolerance > 100:
        raise ValueError(
            f"nearest amounts decide only up to a tolerance of 100, got {tolerance}"
        )
    tolerance_checks = [
        within_tolerance("amount", nearest_col, tolerance)
        for nearest_col in ("below", "above")
    ]
    return any_of([col("has_twin"), *tolerance_checks]).eqNullSafe(True)


def total_amount_with_duplicates() -> Column:
    """Return a row's amount multiplied by its number of copies."""
    return col("amount") * col(COPIES)
