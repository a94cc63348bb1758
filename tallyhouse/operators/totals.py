"""Transaction totals for each bank client."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    substring_index,
    unix_date,
    when,
)

from tallyhouse.functions.amounts import Number, total
from tallyhouse.functions.dates import truncate_to_date, format_iso_date
from tallyhouse.operators.comparison import (
    total_amount_with_duplicates,
    compare_sources,
    is_matched,
    count_versions_by_source,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.matching import DEFAULT_TOLERANCE
from tallyhouse.operators.skew import COPIES, join_aggregated, union_by_name
from tallyhouse.schemas import LEDGER_ADAPTER_ID, TOTAL, TOTALS
from tallyhouse.sources.workspace import materialize

# Written in SQL so that the DataFrame and the catalog view share one definition.
DAY_MONTH_TOTALS = """
    SELECT client_id,
           lpad(CAST(day AS STRING), 2, '0') AS dtd,
           lpad(CAST(month AS STRING), 2, '0') AS dtm,
           count(*) AS row_count,
           CAST(sum(amount) AS DECIMAL(20, 4)) AS total_amount
    FROM (
        SELECT client_id, day(transaction_date) AS day, month(transaction_date) AS month, amount
        FROM {transactions}
    )
    GROUP BY client_id, day, month
"""


def totals_with_counts(transactions: DataFrame) -> DataFrame:
    """Return the row count and total amount per client, day of month ``dtd`` and month ``dtm``.

    The grouping key excludes the year, so the same day in different years aggregates to one row.
    Input is not deduplicated: a staged transaction that appears in two sources is counted twice.
    """
    return transactions.sparkSession.sql(DAY_MONTH_TOTALS, transactions=transactions)


def client_totals(transactions: DataFrame) -> DataFrame:
    """Return :func:`totals_with_counts` in the published schema, without the row count."""
    return totals_with_counts(transactions).select(TOTALS.names)


def trailing_totals(transactions: DataFrame, days: int = 90) -> DataFrame:
    """Return each client's daily total and rolling total for ``days`` calendar days ending that day."""
    trailing_window = (
        Window.partitionBy("client_id")
        .orderBy(unix_date("transaction_day"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return (
        transactions.groupBy(
            "client_id", truncate_to_date("transaction_date").alias("transaction_day")
        )
        .agg(count("*").alias("day_rows"), total("amount").alias("day_amount"))
        .select(
            "client_id",
            "transaction_day",
            "day_amount",
            F.sum("day_rows").over(trailing_window).alias("trailing_rows"),
            F.sum("day_amount")
            .over(trailing_window)
            .cast(TOTAL)
            .alias("trailing_amount"),
        )
    )


def reconciled_rollup(
    ledger: DataFrame,
    statements: DataFrame,
    tolerance: Number | None = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Roll up matched ledger rows, each counted once, by client-day, client-month, client and overall."""
    daily_totals = (
        compare_sources(
            count_versions_by_source(ledger, statements), [LEDGER_ADAPTER_ID]
        )
        .filter(is_matched(tolerance))
        .groupBy("client_id", truncate_to_date("transaction_date").alias("day"))
        .agg(
            F.sum(COPIES).alias("row_count"),
            total(total_amount_with_duplicates()).alias("total_amount"),
        )
        .withColumns(
            {
                "day": format_iso_date("day"),
                "month": substring_index(format_iso_date("day"), "-", 2),
            }
        )
    )
    # A rollup of empty input has no grand total, so always add a placeholder row.
    placeholder_row = ledger.sparkSession.sql(
        "SELECT 0 AS row_count, 0 AS total_amount"
    )
    grain = (
        when(grouping("client_id") == 1, "all")
        .when(grouping("month") == 1, "client")
        .when(grouping("day") == 1, "month")
        .otherwise("day")
    )
    return (
        union_by_name([daily_totals, placeholder_row])
        .rollup("client_id", "month", "day")
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            total("total_amount").alias("total_amount"),
        )
        .filter((col("row_count") > 0) | (col("grain") == "all"))
        .withColumn("period", coalesce("day", "month"))
        .select("grain", "client_id", "period", "row_count", "total_amount")
    )


def linked_clients(transactions: DataFrame) -> DataFrame:
    """Group clients connected by shared accounts and return each with its group's size and total.

    Edges link an account's holders to its lowest ``client_id`` rather than pairwise. The lowest
    ``client_id`` in each connected component is its ``group_id``.
    """
    account_totals = materialize(
        transactions.groupBy("account_number", "client_id").agg(
            total("amount").alias("amount")
        )
    )
    shared_accounts = (
        account_totals.groupBy("account_number")
        .agg(F.min("client_id").alias("a"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = join_aggregated(
        account_totals, shared_accounts, ["account_number"], "inner"
    )
    components = connected_components(edges.select("a", col("client_id").alias("b")))
    clients = materialize(
        account_totals.groupBy("client_id")
        .agg(total("amount").alias("amount"))
        .join(components, col("client_id") == col("node"), "left")
        .select(
            "client_id", "amount", coalesce("component", "client_id").alias("component")
        )
    )
    group_totals = clients.groupBy("component").agg(
        F.min("client_id").alias("group_id"),
        count("*").alias("group_clients"),
        total("amount").alias("group_amount"),
    )
    return join_aggregated(clients, group_totals, ["component"]).drop(
        "component", "amount"
    )
