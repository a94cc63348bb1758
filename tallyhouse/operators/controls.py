"""Reconciliation control reports on unmatched rows (breaks) and their causes."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    datediff,
    greatest,
    inline,
    lit,
    row_number,
    sha1,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.amounts import Number, classify_amount_match, total, sum_where
from tallyhouse.functions.columns import any_of
from tallyhouse.functions.dates import truncate_to_date, truncate_to_month
from tallyhouse.operators.comparison import (
    OPPOSITE_SOURCE,
    total_amount_with_duplicates,
    compare_sources,
    is_from_source,
    is_matched,
    occurs_in_source,
    union_sources,
    source_row_counts,
    count_versions_by_source,
)
from tallyhouse.operators.matching import DEFAULT_TOLERANCE
from tallyhouse.operators.skew import (
    COPIES,
    expand_duplicates,
    join_aggregated,
    union_by_name,
    semi_join,
)
from tallyhouse.schemas import (
    GATEWAY_ADAPTER_ID,
    LEDGER_ADAPTER_ID,
    STATEMENTS_ADAPTER_ID,
    TOTAL,
    TRANSACTION_COLUMNS,
)
from tallyhouse.sources.workspace import materialize

_ID_AND_PARTY = ["id", "client_id", "account_number"]


def find_breaks(
    ledger: DataFrame,
    statements: DataFrame,
    tolerance: Number | None = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the unmatched rows from both sources, each with a break ``reason``.

    The reason is the first level at which no row in the other source matches: id (``missing``),
    then client and account (``party``), then day (``date``), and otherwise ``amount``.
    """
    transactions = count_versions_by_source(ledger, statements)
    unmatched = materialize(
        compare_sources(transactions).filter(~is_matched(tolerance))
    )
    candidates = materialize(semi_join(transactions, unmatched, ["id"]))
    day = truncate_to_date("transaction_date").alias("day")
    presence_flags = candidates.select(
        *_ID_AND_PARTY,
        day,
        *(
            occurs_in_source(source).alias(f"day_in_{source}")
            for source in OPPOSITE_SOURCE
        ),
    )
    # Roll up the id and party flags from the day flags so all three share one scan and shuffle.
    day_flags = presence_flags.groupBy(*_ID_AND_PARTY, "day").agg(
        *_source_presence_flags("day")
    )
    id_flags = day_flags.groupBy("id").agg(*_source_presence_flags("id"))
    # Each window partition has at most one row per calendar day, even for a heavily skewed id.
    day_flags = day_flags.select(
        "*", *_source_presence_flags("party", Window.partitionBy(_ID_AND_PARTY))
    )
    breaks = join_aggregated(
        join_aggregated(unmatched, id_flags, ["id"]).select("*", day),
        day_flags,
        [*_ID_AND_PARTY, "day"],
    )
    reason = (
        when(~_in_other_source("id"), "missing")
        .when(~_in_other_source("party"), "party")
        .when(~_in_other_source("day"), "date")
        .otherwise("amount")
        .alias("reason")
    )
    return expand_duplicates(
        breaks.select("adapterid", *TRANSACTION_COLUMNS, reason, COPIES)
    )


def daily_control_totals(
    ledger: DataFrame,
    statements: DataFrame,
    tolerance: Number | None = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compute total, matched and open row counts and amounts by source and day."""
    matched = col("matched")
    return (
        compare_sources(count_versions_by_source(ledger, statements))
        .withColumn("matched", is_matched(tolerance))
        .groupBy(
            "adapterid", truncate_to_date("transaction_date").alias("transaction_day")
        )
        .agg(
            *_count_and_sum_where("total", lit(True)),
            *_count_and_sum_where("matched", matched),
            *_count_and_sum_where("open", ~matched),
        )
    )


def break_aging(
    ledger: DataFrame,
    statements: DataFrame,
    as_of: date,
    tolerance: Number | None = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Bucket each client's unmatched ledger rows by age in days. Rows after ``as_of`` have age 0."""
    age = greatest(datediff(lit(as_of), truncate_to_date("transaction_date")), lit(0))
    bucket = when(age <= 30, "0-30").when(age <= 90, "31-90").otherwise("91+")
    return (
        compare_sources(
            count_versions_by_source(ledger, statements), [LEDGER_ADAPTER_ID]
        )
        .filter(~is_matched(tolerance))
        .groupBy("client_id", bucket.alias("age_bucket"))
        .agg(*_count_and_sum_where("open", lit(True)), F.max(age).alias("oldest_days"))
    )


def tolerance_sweep(
    ledger: DataFrame,
    statements: DataFrame,
    tolerance_pcts: Sequence[int] = (0, 1, 2, 5, 10, 20, 50),
) -> DataFrame:
    """Compute ledger match totals at each tolerance in a single pass over the sources."""

    def build_match_stats(pct: int) -> Column:
        matched = col(f"matched_{pct}")
        open_rows, _ = _count_and_sum_where("open", ~matched)
        return struct(
            lit(pct).alias("tolerance_pct"),
            *_count_and_sum_where("matched", matched),
            open_rows,
        )

    return (
        compare_sources(
            count_versions_by_source(ledger, statements), [LEDGER_ADAPTER_ID]
        )
        .withColumns({f"matched_{pct}": is_matched(pct) for pct in tolerance_pcts})
        .agg(array(*map(build_match_stats, tolerance_pcts)).alias("outcomes"))
        .select(inline("outcomes"))
    )


def find_surplus_rows(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """Find transactions whose row counts differ between the two sources."""
    day = truncate_to_date("transaction_date").alias("transaction_day")
    return (
        union_sources(ledger, statements)
        .groupBy("id", "client_id", "account_number", day, "amount")
        .agg(*source_row_counts())
        .withColumn("surplus", col("bank_rows") - col("statement_rows"))
        .filter(col("surplus") != 0)
    )


def reconcile_account_totals(
    ledger: DataFrame, statements: DataFrame, tolerance: Number = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare each account's monthly totals between the two sources and assign a match status."""
    bank_total = col("bank_total")
    statement_total = col("statement_total")
    status = when(bank_total.isNull() | statement_total.isNull(), "one_sided")
    return (
        union_sources(ledger, statements)
        .groupBy(
            "account_number", truncate_to_month("transaction_date").alias("month_start")
        )
        .agg(
            total(when(is_from_source(LEDGER_ADAPTER_ID), col("amount"))).alias(
                "bank_total"
            ),
            total(when(is_from_source(STATEMENTS_ADAPTER_ID), col("amount"))).alias(
                "statement_total"
            ),
        )
        .withColumns(
            {
                "difference": (
                    zeroifnull(bank_total) - zeroifnull(statement_total)
                ).cast(TOTAL),
                "status": status.otherwise(
                    classify_amount_match(bank_total, statement_total, tolerance)
                ),
            }
        )
    )


def max_amounts_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each id's maximum amount per source, in columns named by the keys of ``sources``."""
    amounts = union_by_name(
        df.select("id", col("amount").alias(name)).dropna()
        for name, df in sources.items()
    )
    return amounts.groupBy("id").agg(*(F.max(name).alias(name) for name in sources))


def reconcile_three_way(
    ledger: DataFrame, statements: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find ids whose maximum amount differs across three sources, and the outlier source, if any.

    The comparison is null-safe: two sources that are both missing an id are treated as agreeing.
    """
    sources = {
        "bank_amount": ledger,
        "statement_amount": statements,
        "gateway_amount": payments,
    }
    bank, statement, gateway = map(col, sources)
    outlier_source = (
        when(statement.eqNullSafe(gateway), LEDGER_ADAPTER_ID)
        .when(bank.eqNullSafe(gateway), STATEMENTS_ADAPTER_ID)
        .when(bank.eqNullSafe(statement), GATEWAY_ADAPTER_ID)
    )
    return (
        max_amounts_by_source(sources)
        .filter(~(bank.eqNullSafe(statement) & bank.eqNullSafe(gateway)))
        .withColumns(
            {
                "sources": sum(col(name).isNotNull().cast("int") for name in sources),
                "odd_source": outlier_source,
            }
        )
    )


def reconcile_instalments(
    ledger: DataFrame, instalments: DataFrame, tolerance: Number = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare each distinct ledger row paid in instalments with the sum of those instalments."""
    instalment_totals = (
        instalments.select("message_id", "id", "amount")
        .dropna()
        .distinct()
        .groupBy("id")
        .agg(count("*").alias("instalments"), total("amount").alias("paid_amount"))
    )
    return (
        join_aggregated(
            ledger.select(*TRANSACTION_COLUMNS), instalment_totals, ["id"], "inner"
        )
        .distinct()
        .withColumn("status", classify_amount_match("amount", "paid_amount", tolerance))
    )


def audit_sample(ledger: DataFrame, size: int = 50, seed: str = "audit") -> DataFrame:
    """Sample ``size`` ids per month, ordered by a seeded hash so the sample is reproducible."""
    id_totals = ledger.groupBy(
        truncate_to_month("transaction_date").alias("month_start"), "id"
    ).agg(total("amount").alias("total_amount"))
    # Counting the totals, not the rows, lets both branches share one shuffle.
    populations = id_totals.groupBy("month_start").agg(
        count("total_amount").alias("population")
    )
    sample_hash = sha1(concat(lit(f"{seed}:"), col("id").cast("string")))
    sampled = (
        id_totals.withColumn("ticket", sample_hash)
        .withColumn(
            "draw_no",
            row_number().over(Window.partitionBy("month_start").orderBy("ticket")),
        )
        .filter(col("draw_no") <= size)
    )
    return join_aggregated(sampled, populations, ["month_start"]).select(
        "month_start", "id", "draw_no", "total_amount", "population"
    )


def _source_presence_flags(
    level: str, window: WindowSpec | None = None
) -> Iterator[Column]:
    """Yield ``<level>_in_<source>`` aggregates, true if any day in the group occurs in the source."""
    for source in OPPOSITE_SOURCE:
        is_present = bool_or(f"day_in_{source}")
        yield (is_present if window is None else is_present.over(window)).alias(
            f"{level}_in_{source}"
        )


def _in_other_source(level: str) -> Column:
    return any_of(
        is_from_source(source) & col(f"{level}_in_{other}")
        for source, other in OPPOSITE_SOURCE.items()
    )


def _count_and_sum_where(prefix: str, condition: Column) -> tuple[Column, Column]:
    return (
        zeroifnull(F.sum(when(condition, col(COPIES)))).alias(f"{prefix}_rows"),
        sum_where(condition, total_amount_with_duplicates()).alias(f"{prefix}_amount"),
    )
