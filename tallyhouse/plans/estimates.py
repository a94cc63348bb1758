"""Queries that use approximate aggregations or machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import customers, matcher
from tallyhouse.operators import estimates
from tallyhouse.plans.periods import YEAR_START
from tallyhouse.schemas import (
    GATEWAY_ADAPTER_ID,
    LEDGER_ADAPTER_ID,
    STATEMENTS_ADAPTER_ID,
)
from tallyhouse.sources.dataset import Dataset


def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct real-account traders per day and over a trailing 90-day window."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_active_traders(data.logins, data.trades)


def approx_deposit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of real deposit amounts by country."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_deposit_quantiles(
        data.users, data.logins, data.operations
    )


def approx_heavy_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts with at least 1/500 of all trades."""
    return estimates.find_heavy_hitter_logins(Dataset(spark, data_dir).trades)


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of transaction IDs shared by each pair of sources."""
    data = Dataset(spark, data_dir)
    sources = {
        LEDGER_ADAPTER_ID: data.ledger,
        STATEMENTS_ADAPTER_ID: data.statements,
        GATEWAY_ADAPTER_ID: data.gateway,
    }
    return estimates.estimate_source_overlap(sources)


def predict_first_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 30-day deposit probability for users who registered in January or February."""
    return customers.predict_first_deposit(
        *Dataset(spark, data_dir).brokerage,
        train_before=date(2024, 12, 1),
        score_between=(YEAR_START, date(2025, 3, 1)),
    )


def predict_deposit_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 90-day deposit totals for users who first deposited in Q4 2024."""
    return customers.predict_deposit_value(
        *Dataset(spark, data_dir).brokerage,
        train_before=date(2024, 7, 1),
        score_between=(date(2024, 10, 1), YEAR_START),
    )


def depositor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster depositors into four segments by deposit size, frequency and trading activity."""
    data = Dataset(spark, data_dir)
    return customers.cluster_depositors(data.logins, data.operations, data.trades)


def recon_learned_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match this year's gateway payments to ledger IDs with a model trained on earlier payments."""
    data = Dataset(spark, data_dir)
    return matcher.match_payments(data.ledger, data.gateway, train_before=YEAR_START)
