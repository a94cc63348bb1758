"""Row-level and aggregate brokerage extracts for drilling down into the reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, row_number

from tallyhouse.functions.columns import integer_divide
from tallyhouse.functions.dates import (
    SECONDS_PER_DAY,
    format_duration,
    start_of_day,
    parse_timestamp,
)
from tallyhouse.functions.draws import uniform_integer
from tallyhouse.operators import activity, deposits, funnel
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.periods import REPORTING_DAY
from tallyhouse.sources.dataset import Dataset


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's registration as the first funnel milestone."""
    return funnel.registration_milestones(Dataset(spark, data_dir).users)


def recent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who registered in the last 90 days."""
    return funnel.recent_users(Dataset(spark, data_dir).users, REPORTING_DAY)


def users_with_real_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with at least one real account."""
    data = Dataset(spark, data_dir)
    account_holders = activity.count_logins_per_user(data.logins).filter(
        col("real_logins") > 0
    )
    return activity.join_users(data.users, account_holders, "left_semi")


def countries_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries in descending order of user count."""
    user_counts = Dataset(spark, data_dir).users.groupBy("country").count()
    return user_counts.orderBy(desc("count"), "country").select("country")


def experiment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a deterministic pseudorandom group from 1 to 10."""
    group = uniform_integer("uuid", 1, 10, seed=42, name="group")
    return Dataset(spark, data_dir).users.select("uuid", group.alias("group_no"))


def owned_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations on known accounts, enriched with the account owner and type."""
    data = Dataset(spark, data_dir)
    return skew_join(data.operations, data.logins, "login")


def real_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits on real accounts, enriched with the account owner."""
    data = Dataset(spark, data_dir)
    return activity.get_real_deposits(data.logins, data.operations)


def earliest_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest real deposit across all users."""
    return (
        real_deposits(spark, data_dir)
        .orderBy("operation_date", "login", "amount")
        .limit(1)
    )


def ranked_deposit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposit totals per account at each user's first three distinct deposit timestamps."""
    data = Dataset(spark, data_dir)
    return deposits.ranked_deposits(data.logins, data.operations)


def second_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposits at each user's second distinct deposit timestamp."""
    data = Dataset(spark, data_dir)
    return deposits.first_deposits(data.logins, data.operations, ranks=2).filter(
        col("rn") == 2
    )


def high_average_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose mean real deposit is at least 1000."""
    data = Dataset(spark, data_dir)
    return deposits.high_average_depositors(data.logins, data.operations)


def users_and_first_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with their first real deposit timestamp, or null if they have none."""
    data = Dataset(spark, data_dir)
    first_deposit_times = activity.get_first_deposit_times(data.logins, data.operations)
    return activity.join_users(data.users, first_deposit_times, "left")


def funded_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all users and users with a real deposit, by country."""
    return (
        users_and_first_deposits(spark, data_dir)
        .groupBy("country")
        .agg(count("uuid").alias("users"), count("deposit_at").alias("funded"))
    )


def user_deposit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum of real deposits for every user, defaulting to zero."""
    data = Dataset(spark, data_dir)
    totals = deposits.deposit_totals(data.logins, data.operations)
    users_with_totals = activity.join_users(data.users, totals, "left")
    return users_with_totals.select("uuid", "deposit_count", "total_amount").fillna(0)


def idle_funded_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposit totals for real accounts that have deposits but no trades."""
    data = Dataset(spark, data_dir)
    return spark.sql(
        """
        WITH funded AS (SELECT login, sum(amount) AS deposited FROM {deposits} GROUP BY login),
        trading AS (SELECT DISTINCT login FROM {trades}),
        idle AS (SELECT * FROM funded ANTI JOIN trading USING (login))
        SELECT user_uid, login, deposited FROM idle JOIN {real_logins} USING (login)
        """,
        deposits=data.operations.filter(activity.is_deposit()),
        trades=data.trades,
        real_logins=data.logins.filter(activity.is_real()),
    )


def first_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first real trade and its account, breaking ties by login."""
    data = Dataset(spark, data_dir)
    per_login = data.trades.groupBy("login").agg(
        F.min("order_close_date").alias("trade_at")
    )
    user_window = Window.partitionBy("user_uid").orderBy("trade_at", "login")
    return (
        activity.join_real_logins(per_login, data.logins)
        .withColumn("place", row_number().over(user_window))
        .filter(col("place") == 1)
        .select("user_uid", "login", "trade_at")
    )


def daily_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per calendar day."""
    day_start = start_of_day(col("order_close_date")).alias("day_start")
    return (
        Dataset(spark, data_dir)
        .trades.groupBy(day_start)
        .agg(count("*").alias("trade_count"))
    )


def stages_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's milestones with the total number of stages reached."""
    timeline = funnel.build_milestone_timeline(*Dataset(spark, data_dir).brokerage)
    return timeline.select("uuid", "stage", "stages_reached")


def next_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's milestones with the timestamp of the next milestone."""
    return funnel.build_milestone_timeline(*Dataset(spark, data_dir).brokerage).drop(
        "stages_reached"
    )


def completed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with both a real deposit and a real trade, and the first timestamp of each."""
    return funnel.completed_users(*Dataset(spark, data_dir).brokerage)


def all_time_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time sequence funnel's user count and mean gap in seconds, by country."""
    return funnel.mean_gaps_by_country(
        completed_users(spark, data_dir), funnel.gap_to_next_milestone()
    )


def user_gap_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each user's time from first deposit to first trade as in the funnel reports."""
    formatted_gap = format_duration(funnel.deposit_to_trade_seconds())
    return completed_users(spark, data_dir).select("uuid", formatted_gap.alias("gap"))


def user_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's deposit-to-trade gap as days, remaining seconds and a 24-hour bucket."""
    gap_seconds = funnel.deposit_to_trade_seconds()
    return completed_users(spark, data_dir).select(
        "uuid",
        integer_divide(gap_seconds, SECONDS_PER_DAY).alias("whole_days"),
        (gap_seconds % SECONDS_PER_DAY).alias("seconds_over"),
        floor(gap_seconds / SECONDS_PER_DAY).alias("day_bucket"),
    )


def offered_trade_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming trade timestamps as they would be stored, returning null if invalid."""
    closed_at = parse_timestamp("order_close_date").alias("closed_at")
    return Dataset(spark, data_dir).trade_loads.select(
        "load_id", "order_close_date", closed_at
    )
