"""Queries on the conversion funnel from registration to deposit to trade."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.brokerage import backfill_funnel
from tallyhouse.operators import cohorts, funnel, trading
from tallyhouse.plans.periods import HISTORY_START, REPORTING_DAY
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Namespace


def funnel_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean time from first deposit to the next milestone in the last 90 days, by country."""
    return funnel.sequence_funnel(*Dataset(spark, data_dir).brokerage, REPORTING_DAY)


def funnel_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean time from first deposit to first trade, by country.

    Only users who registered in the last 90 days are included.
    """
    return funnel.first_touch_funnel(*Dataset(spark, data_dir).brokerage, REPORTING_DAY)


def funnel_two_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean time to deposit and from deposit to trade by country, including non-traders."""
    return funnel.two_step_funnel(*Dataset(spark, data_dir).brokerage, REPORTING_DAY)


def funnel_variant_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose results differ between the sequence and first-touch funnels."""
    return funnel.compare_funnel_variants(
        *Dataset(spark, data_dir).brokerage, REPORTING_DAY
    )


def funnel_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90 and p99 of deposit-to-trade time, by country."""
    return funnel.gap_percentiles(*Dataset(spark, data_dir).brokerage, REPORTING_DAY)


def funnel_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table of daily first-touch funnel snapshots for the past year."""
    tables = Dataset(spark, data_dir).brokerage
    return backfill_funnel(
        Namespace.scratch(spark, "funnel"), tables, HISTORY_START, REPORTING_DAY
    )


def user_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each user's first deposit, first trade and funnel stage."""
    milestones = funnel.milestones(*Dataset(spark, data_dir).brokerage)
    return Namespace.scratch(spark, "funnel").save("milestones", milestones)


def funnel_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who complete each funnel stage in order, by country and registration month."""
    return cohorts.cohort_conversion(*Dataset(spark, data_dir).brokerage)


def demo_to_real_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion counts and mean time to deposit for demo-first users, by country."""
    return cohorts.demo_conversion(*Dataset(spark, data_dir).brokerage)


def time_to_deposit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve of users yet to deposit, by country and days since registration."""
    data = Dataset(spark, data_dir)
    return cohorts.deposit_survival_curve(
        data.users, data.logins, data.operations, REPORTING_DAY
    )


def trading_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trading retention for cohorts defined by first deposit month."""
    data = Dataset(spark, data_dir)
    return cohorts.trading_retention(data.logins, data.operations, data.trades)


def deposit_to_next_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each real deposit with the time until the user's next real trade."""
    data = Dataset(spark, data_dir)
    return trading.find_next_trades(data.logins, data.operations, data.trades)


def trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's trades, splitting on gaps longer than 30 minutes."""
    return trading.sessionize_trades(Dataset(spark, data_dir).trades)
