"""Queries on deposits and withdrawals."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import deposits
from tallyhouse.plans.periods import REPORTING_DAY
from tallyhouse.sources.dataset import Dataset


def deposit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all users and users whose mean real deposit is at least 1000, by country."""
    data = Dataset(spark, data_dir)
    return deposits.segments(data.users, data.logins, data.operations)


def deposit_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a user's cumulative mean deposit crosses the 1000 threshold."""
    data = Dataset(spark, data_dir)
    return deposits.segment_changes(data.logins, data.operations)


def first_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real deposits at each user's first three distinct deposit timestamps."""
    data = Dataset(spark, data_dir)
    return deposits.first_deposits(data.logins, data.operations)


def redeposit_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who make a first, second and third deposit, by country."""
    data = Dataset(spark, data_dir)
    return deposits.redeposit_ladder(data.users, data.logins, data.operations)


def top_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten depositors by total amount over the last 90 days."""
    data = Dataset(spark, data_dir)
    return deposits.top_depositors(
        data.users, data.logins, data.operations, REPORTING_DAY
    )


def net_deposits_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate real deposits, withdrawals and first-time depositors by country and month."""
    data = Dataset(spark, data_dir)
    return deposits.monthly_net_deposits(data.users, data.logins, data.operations)


def account_running_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each real account's running total of deposits minus withdrawals."""
    data = Dataset(spark, data_dir)
    return deposits.running_net(data.logins, data.operations)
