"""Time-series operators for trades, which may be heavily skewed by a single automated account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    lit,
    make_dt_interval,
)

from tallyhouse.functions.dates import truncate_to_date, epoch_seconds, seconds_between
from tallyhouse.operators.activity import join_real_logins, get_real_deposits
from tallyhouse.operators.running import reverse_running_min, with_running_aggregates
from tallyhouse.operators.skew import join_aggregated, union_by_name
from tallyhouse.sources.workspace import materialize


def sessionize_trades(trades: DataFrame, max_gap_seconds: int = 30 * 60) -> DataFrame:
    """Group each login's trades into sessions with no gap longer than ``max_gap_seconds``.

    Trades in the same time bucket of that length always share a session. They are aggregated before
    the shuffle, so the window processes at most one row per bucket, even for high-volume logins.
    """
    if max_gap_seconds < 1:
        raise ValueError("a pause must last at least one second")
    trade_time = col("order_close_date")
    buckets = trades.groupBy(
        "login", floor(epoch_seconds(trade_time) / max_gap_seconds)
    ).agg(
        F.min(trade_time).alias("first"),
        F.max(trade_time).alias("last"),
        count("*").alias("trades"),
    )
    login_window = Window.partitionBy("login").orderBy("first")
    gap = col("first") - lag("last").over(login_window)
    return (
        buckets.withColumn("is_new", gap > make_dt_interval(secs=lit(max_gap_seconds)))
        .withColumn("session", count_if("is_new").over(login_window))
        .groupBy("login", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("trades").alias("trade_count"),
        )
        .drop("session")
    )


def find_next_trades(
    logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> DataFrame:
    """As-of join each real deposit to the user's first real trade at or after it, on any login."""
    deposits = materialize(get_real_deposits(logins, operations))
    events = (
        union_by_name([deposits, _candidate_next_trades(deposits, logins, trades)])
        .groupBy("user_uid", coalesce("operation_date", "trade_at").alias("time"))
        .agg(
            F.min("operation_date").alias("operation_date"),
            F.min("trade_at").alias("trade_at"),
        )
    )
    next_trades = (
        with_running_aggregates(
            events,
            ["user_uid"],
            "time",
            truncate_to_date("time"),
            next_trade_at=reverse_running_min("trade_at"),
        )
        .filter(col("operation_date").isNotNull())
        .select("user_uid", "operation_date", "next_trade_at")
    )
    return deposits.join(next_trades, ["user_uid", "operation_date"], "left").select(
        *deposits.columns,
        "next_trade_at",
        seconds_between("operation_date", "next_trade_at").alias("wait_seconds"),
    )


def _candidate_next_trades(
    deposits: DataFrame, logins: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return each login's first trade per day, plus the rest if deposit and trade times overlap.

    Trades far outnumber deposits, so this leaves only a fraction of them to sort.
    """
    trade_time = col("order_close_date")
    dated_trades = trades.select(
        "login", trade_time.alias("trade_at"), truncate_to_date(trade_time).alias("day")
    )
    trading_days = dated_trades.groupBy("login", "day").agg(
        F.min("trade_at").alias("trade_at"), F.max("trade_at").alias("last_trade")
    )
    deposit_days = deposits.groupBy(
        "user_uid", truncate_to_date("operation_date").alias("day")
    ).agg(
        F.min("operation_date").alias("first_paid"),
        F.max("operation_date").alias("last_paid"),
    )
    first_trades = materialize(
        join_aggregated(
            join_real_logins(trading_days, logins), deposit_days, ["user_uid", "day"]
        )
        .withColumn(
            "is_mixed", expr("trade_at < last_paid AND first_paid <= last_trade")
        )
        .select("user_uid", "login", "day", "trade_at", "is_mixed")
    )
    later_trades = dated_trades.join(
        first_trades.filter("is_mixed").drop("trade_at"), ["login", "day"]
    )
    return union_by_name(
        df.select("user_uid", "trade_at") for df in (first_trades, later_trades)
    )
