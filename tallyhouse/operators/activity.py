"""Shared brokerage definitions: real accounts, deposits and per-user activity aggregates.

A login is a trading account, and is real unless its type is ``demo``. Reports aggregate across all
of a user's real logins.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhouse.operators.skew import skew_join, union_by_name

# Account types and operation types.
REAL = "real"
DEMO = "demo"
DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"

LOOKBACK_DAYS = 90


def is_real() -> Column:
    """Return whether a login is a real-money account."""
    return col("account_type") != DEMO


def is_deposit() -> Column:
    """Return whether an operation is a deposit."""
    return col("operation_type") == DEPOSIT


def filter_cash_movements(operations: DataFrame) -> DataFrame:
    """Filter ``operations`` to deposits and withdrawals."""
    return operations.filter(col("operation_type").isin(DEPOSIT, WITHDRAWAL))


def join_real_logins(df: DataFrame, logins: DataFrame) -> DataFrame:
    """Inner join ``df`` to real logins on ``login``, adding the owner's ``user_uid``."""
    return df.join(logins.filter(is_real()).select("login", "user_uid"), "login")


def get_real_deposits(logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Return all deposits on real logins, with the owner's ``user_uid``."""
    deposits = skew_join(
        operations.filter(is_deposit()), logins.filter(is_real()), "login"
    )
    return deposits.select("user_uid", "login", "operation_date", "amount")


def join_users(users: DataFrame, df: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``users`` to ``df`` on ``users.uuid == df.user_uid``."""
    return users.join(df.withColumnRenamed("user_uid", "uuid"), "uuid", how)


def aggregate_per_user(
    events: DataFrame,
    logins: DataFrame,
    by: Sequence[str] = (),
    **agg_fns: Callable[[str], Column]
) -> DataFrame:
    """Aggregate events across each user's real logins, e.g. ``amount=F.sum``.

    Events are pre-aggregated per login so that high-volume accounts do not skew the join with
    ``logins``. Each function must therefore support re-aggregating its own partial results, as sum,
    min and max do.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    per_login = events.groupBy("login", *by).agg(*agg_exprs)
    return join_real_logins(per_login, logins).groupBy("user_uid", *by).agg(*agg_exprs)


def build_funnel_events(operations: DataFrame, trades: DataFrame) -> DataFrame:
    """Union deposits and trades into rows of ``login`` and ``deposit_at`` or ``trade_at``."""
    deposits = operations.filter(is_deposit())
    return union_by_name(
        [
            deposits.select("login", col("operation_date").alias("deposit_at")),
            trades.select("login", col("order_close_date").alias("trade_at")),
        ]
    )


def get_first_event_times(
    logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return each active user's earliest real ``deposit_at`` and ``trade_at``; one may be null."""
    events = build_funnel_events(operations, trades)
    return aggregate_per_user(events, logins, deposit_at=F.min, trade_at=F.min)


def get_first_deposit_times(logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Return each depositor's earliest real ``deposit_at``."""
    deposits = operations.filter(is_deposit()).withColumnRenamed(
        "operation_date", "deposit_at"
    )
    return aggregate_per_user(deposits, logins, deposit_at=F.min)


def count_logins_per_user(logins: DataFrame) -> DataFrame:
    """Count ``real_logins`` and ``demo_logins`` for each user with at least one login."""
    return logins.groupBy("user_uid").agg(
        count_if(is_real()).alias("real_logins"),
        count_if(~is_real()).alias("demo_logins"),
    )
