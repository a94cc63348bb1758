"""Cohort conversion and retention reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    product,
    when,
)

from tallyhouse.functions.columns import integer_divide, truncated_mean
from tallyhouse.functions.dates import (
    SECONDS_PER_DAY,
    start_of_day,
    truncate_to_month,
    calendar_months_between,
    seconds_between,
)
from tallyhouse.operators.activity import (
    count_logins_per_user,
    get_first_deposit_times,
    aggregate_per_user,
    build_funnel_events,
    is_deposit,
    is_real,
    join_users,
)
from tallyhouse.operators.skew import skew_join


def cohort_conversion(
    users: DataFrame, logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> DataFrame:
    """Count users who complete each funnel stage in order, by country and registration month.

    Events dated before the previous stage are ignored. A user traded after depositing if and only
    if their last trade follows the deposit, so trades are aggregated to their latest timestamp
    instead of being joined row by row.
    """
    login_owners = join_users(users, logins.filter(is_real())).select(
        "login", "uuid", "registration_date"
    )
    first_deposits = (
        skew_join(operations.filter(is_deposit()), login_owners, "login")
        .filter(col("operation_date") >= col("registration_date"))
        .groupBy(col("uuid").alias("user_uid"))
        .agg(F.min("operation_date").alias("deposit_at"))
    )
    last_trades = aggregate_per_user(trades, logins, order_close_date=F.max)
    for user_metrics in (count_logins_per_user(logins), first_deposits, last_trades):
        users = join_users(users, user_metrics, "left")
    return (
        users.groupBy(
            "country", truncate_to_month("registration_date").alias("cohort_month")
        )
        .agg(
            count("*").alias("registered"),
            count_if(col("real_logins") > 0).alias("with_real_account"),
            count("deposit_at").alias("deposited"),
            count_if(col("order_close_date") >= col("deposit_at")).alias("traded"),
        )
        .withColumn("conversion_rate", col("traded") / col("registered"))
    )


def demo_conversion(
    users: DataFrame, logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> DataFrame:
    """Count users with a demo trade before any real deposit, and how many converted, by country."""
    first_events = (
        build_funnel_events(operations, trades)
        .groupBy("login")
        .agg(
            F.min("deposit_at").alias("deposit_at"), F.min("trade_at").alias("trade_at")
        )
        .join(logins, "login")
        .groupBy("user_uid")
        .agg(
            F.min(when(is_real(), col("deposit_at"))).alias("deposit_at"),
            F.min(when(~is_real(), col("trade_at"))).alias("demo_at"),
        )
    )
    deposit_at = col("deposit_at")
    demo_at = col("demo_at")
    demo_starters = first_events.filter(
        demo_at.isNotNull() & (deposit_at.isNull() | (deposit_at > demo_at))
    )
    return (
        join_users(users, demo_starters)
        .groupBy("country")
        .agg(
            count("*").alias("demo_starters"),
            count(deposit_at).alias("converted"),
            truncated_mean(seconds_between(demo_at, deposit_at)).alias(
                "avg_seconds_to_deposit"
            ),
        )
    )


def deposit_survival_curve(
    users: DataFrame, logins: DataFrame, operations: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the share of users with no real deposit yet, by country and day since registration.

    Uses the Kaplan-Meier estimator: users who have not deposited are right-censored at ``as_of``.
    """
    cutoff = start_of_day(as_of)
    first_deposits = get_first_deposit_times(
        logins, operations.filter(col("operation_date") < cutoff)
    )
    elapsed_seconds = seconds_between(
        "registration_date", coalesce("deposit_at", cutoff)
    )
    day_no = integer_divide(greatest(elapsed_seconds, lit(0)), SECONDS_PER_DAY).cast(
        "int"
    )
    country_window = Window.partitionBy("country")
    daily_survival = 1 - col("deposited") / col("at_risk")
    return (
        join_users(
            users.filter(col("registration_date") < cutoff), first_deposits, "left"
        )
        .groupBy("country", day_no.alias("day_no"))
        .agg(count("*").alias("users"), count("deposit_at").alias("deposited"))
        .withColumn(
            "at_risk", F.sum("users").over(country_window.orderBy(desc("day_no")))
        )
        .filter(col("deposited") > 0)
        .select(
            "country",
            "day_no",
            "at_risk",
            "deposited",
            product(daily_survival)
            .over(country_window.orderBy("day_no"))
            .alias("share_waiting"),
        )
    )


def trading_retention(
    logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compute the share of each first-deposit cohort trading in its cohort month and each later one."""
    user_cohorts = get_first_deposit_times(logins, operations).select(
        "user_uid", truncate_to_month("deposit_at").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )
    trades_with_month = trades.withColumn(
        "month", truncate_to_month("order_close_date")
    )
    active_counts = (
        aggregate_per_user(trades_with_month, logins, ["month"], order_close_date=F.min)
        .join(user_cohorts, "user_uid")
        .filter(col("month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_no"),
        )
        .agg(count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_no",
        "cohort_users",
        "active_users",
        (col("active_users") / col("cohort_users")).alias("retention"),
    )
