"""Deposit and withdrawal reports for real accounts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    desc,
    lag,
    lit,
    rank,
    when,
    zeroifnull,
)

from tallyhouse.functions.amounts import Number, is_mean_at_least, total
from tallyhouse.functions.columns import truncated_mean
from tallyhouse.functions.dates import (
    truncate_to_date,
    lookback_cutoff,
    truncate_to_month,
    seconds_between,
)
from tallyhouse.operators.activity import (
    LOOKBACK_DAYS,
    filter_cash_movements,
    aggregate_per_user,
    is_deposit,
    join_real_logins,
    join_users,
)
from tallyhouse.operators.running import running_sum, with_running_aggregates
from tallyhouse.operators.skew import COPIES, expand_duplicates, join_aggregated
from tallyhouse.schemas import TOTAL

HIGH_AVERAGE_THRESHOLD = 1000
DEFAULT_MAX_RANK = 3

# Aggregate function for each column when merging partial deposit totals.
DEPOSIT_MERGE_AGGS = {
    "deposit_count": F.sum,
    "total_amount": total,
    "last_deposit_at": F.max,
}


def deposit_totals(
    logins: DataFrame, operations: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute ``deposit_count``, ``total_amount`` and ``last_deposit_at`` per user and ``by`` group."""
    deposits = operations.filter(is_deposit()).select(
        "login",
        *by,
        lit(1).alias("deposit_count"),
        col("amount").alias("total_amount"),
        col("operation_date").alias("last_deposit_at"),
    )
    return aggregate_per_user(deposits, logins, by, **DEPOSIT_MERGE_AGGS)


def high_average_depositors(
    logins: DataFrame, operations: DataFrame, threshold: Number = HIGH_AVERAGE_THRESHOLD
) -> DataFrame:
    """Return the ``user_uid`` of each user whose mean real deposit is at least ``threshold``."""
    meets_threshold = is_mean_at_least("total_amount", "deposit_count", threshold)
    return deposit_totals(logins, operations).filter(meets_threshold).select("user_uid")


def segments(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    threshold: Number = HIGH_AVERAGE_THRESHOLD,
) -> DataFrame:
    """Count all users and those whose mean deposit is at least ``threshold``, by country."""
    segment_users = high_average_depositors(logins, operations, threshold)
    return (
        users.join(segment_users, col("uuid") == col("user_uid"), "left")
        .groupBy("country")
        .agg(
            count("*").alias("number_of_customers"),
            count("user_uid").alias("number_of_customers_with_1000"),
        )
    )


def segment_changes(
    logins: DataFrame, operations: DataFrame, threshold: Number = HIGH_AVERAGE_THRESHOLD
) -> DataFrame:
    """Find the months when a user's cumulative mean deposit at month end crosses ``threshold``."""
    operations_with_month = operations.withColumn(
        "month_start", truncate_to_month("operation_date")
    )
    user_window = Window.partitionBy("user_uid").orderBy("month_start")
    in_segment = is_mean_at_least("amount_so_far", "deposits_so_far", threshold)
    return (
        deposit_totals(logins, operations_with_month, by=("month_start",))
        .withColumns(
            {
                "deposits_so_far": F.sum("deposit_count").over(user_window),
                "amount_so_far": F.sum("total_amount").over(user_window).cast(TOTAL),
            }
        )
        .withColumn("was_inside", lag(in_segment, default=False).over(user_window))
        .filter(in_segment != col("was_inside"))
        .select(
            "user_uid",
            "month_start",
            when(in_segment, "entered").otherwise("left").alias("movement"),
            "deposits_so_far",
            "amount_so_far",
        )
    )


def with_time_rank(deposits: DataFrame, partition_col: str) -> DataFrame:
    """Add ``rn``, the dense rank of each deposit by ``operation_date`` within ``partition_col``."""
    earliest_first = Window.partitionBy(partition_col).orderBy("operation_date")
    return deposits.withColumn("rn", dense_rank().over(earliest_first))


def ranked_deposits(
    logins: DataFrame, operations: DataFrame, ranks: int = DEFAULT_MAX_RANK
) -> DataFrame:
    """Aggregate real deposits by login and timestamp, keeping each user's first ``ranks`` timestamps.

    Each row has its rank (``rn``), deposit count (``copies``) and total ``amount``. Spark applies
    each rank limit before the shuffle, so only a high-volume login's earliest rows are shuffled.
    """
    timestamp_totals = (
        operations.filter(is_deposit())
        .groupBy("login", "operation_date")
        .agg(count("*").alias(COPIES), total("amount").alias("amount"))
    )
    within_rank_limit = col("rn") <= ranks
    earliest_per_login = with_time_rank(timestamp_totals, "login").filter(
        within_rank_limit
    )
    return with_time_rank(
        join_real_logins(earliest_per_login, logins), "user_uid"
    ).filter(within_rank_limit)


def first_deposits(
    logins: DataFrame, operations: DataFrame, ranks: int = DEFAULT_MAX_RANK
) -> DataFrame:
    """Return each user's first real deposits. Ties on timestamp share a rank and are all kept."""
    ranked = ranked_deposits(logins, operations, ranks)
    return expand_duplicates(
        ranked.select("user_uid", "login", "operation_date", "rn", COPIES)
    )


def redeposit_ladder(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    ranks: int = DEFAULT_MAX_RANK,
) -> DataFrame:
    """Compute user count, amount and mean time since the previous deposit, by country and rank."""
    previous_deposit_at = lag("operation_date").over(
        Window.partitionBy("user_uid").orderBy("rn")
    )
    rank_totals = (
        ranked_deposits(logins, operations, ranks)
        .groupBy("user_uid", "rn", "operation_date")
        .agg(total("amount").alias("amount"))
        .withColumn("gap", seconds_between(previous_deposit_at, "operation_date"))
    )
    return (
        join_users(users, rank_totals)
        .groupBy("country", "rn")
        .agg(
            count("*").alias("customers"),
            total("amount").alias("total_amount"),
            truncated_mean("gap").alias("avg_gap_seconds"),
        )
    )


def top_depositors(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    top_n: int = 10,
) -> DataFrame:
    """Return each country's top depositors and their share over the lookback period, with ties."""
    recent_operations = operations.filter(
        (col("operation_date") > lookback_cutoff(as_of, lookback_days))
        & (col("amount") > 0)
    )
    depositors = join_users(users, deposit_totals(logins, recent_operations))
    country_totals = depositors.groupBy("country").agg(
        F.sum("total_amount").alias("country_amount")
    )
    largest_first = Window.partitionBy("country").orderBy(desc("total_amount"))
    ranked = depositors.withColumn("country_rank", rank().over(largest_first))
    return join_aggregated(
        ranked.filter(col("country_rank") <= top_n), country_totals, ["country"]
    ).select(
        "country",
        "uuid",
        "deposit_count",
        "total_amount",
        "country_rank",
        (col("total_amount").cast("double") / col("country_amount")).alias("share"),
    )


def monthly_net_deposits(
    users: DataFrame, logins: DataFrame, operations: DataFrame
) -> DataFrame:
    """Summarise deposits, withdrawals, depositors and first-time depositors by country and month."""
    cash_flows = filter_cash_movements(operations).select(
        "login",
        truncate_to_month("operation_date").alias("month_start"),
        when(is_deposit(), col("amount")).alias("paid_in"),
        when(~is_deposit(), col("amount")).alias("paid_out"),
    )
    deposit_month = when(col("paid_in").isNotNull(), col("month_start"))
    user_months = aggregate_per_user(
        cash_flows, logins, ["month_start"], paid_in=total, paid_out=total
    )
    first_month = F.min(deposit_month).over(Window.partitionBy("user_uid"))
    deposited, withdrawn = (total(zeroifnull(name)) for name in ("paid_in", "paid_out"))
    return (
        join_users(users, user_months.withColumn("first_month", first_month))
        .groupBy("country", "month_start")
        .agg(
            deposited.alias("deposited"),
            withdrawn.alias("withdrawn"),
            (deposited - withdrawn).cast(TOTAL).alias("net_amount"),
            count("paid_in").alias("depositors"),
            count_if(col("month_start") == col("first_month")).alias("new_depositors"),
        )
    )


def running_net(logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Compute deposits minus withdrawals per real login and timestamp, with a running total."""
    signed_amount = when(is_deposit(), col("amount")).otherwise(-col("amount"))
    net_changes = (
        filter_cash_movements(operations)
        .groupBy("login", "operation_date")
        .agg(total(signed_amount).alias("net_change"))
    )
    balances = with_running_aggregates(
        join_real_logins(net_changes, logins).drop("user_uid"),
        ["login"],
        "operation_date",
        block=truncate_to_date("operation_date"),
        running_net=running_sum("net_change"),
    )
    return balances.withColumn("running_net", col("running_net").cast(TOTAL))
