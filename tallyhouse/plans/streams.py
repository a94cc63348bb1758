"""Streaming queries that process all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.periods import REPORTING_DAY
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Namespace
from tallyhouse.streaming import brokerage, ingestion, reconciliation, totals


def stream_stage_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream statement records into staging with their fingerprints."""
    job = ingestion.StatementStaging(Namespace.scratch(spark, "stream"))
    return job.follow(Dataset(spark, data_dir))


def stream_validate_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine each incoming operation and return its validation status."""
    data = Dataset(spark, data_dir)
    job = ingestion.OperationValidation(Namespace.scratch(spark, "stream"), data.logins)
    return job.follow(data)


def stream_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate ledger and statement amounts by client, day and month."""
    job = totals.ClientTotals(Namespace.scratch(spark, "stream"))
    return job.follow(Dataset(spark, data_dir))


def stream_gateway_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated gateway payments by day, reporting late arrivals separately."""
    job = totals.GatewayVolume(Namespace.scratch(spark, "stream"))
    return job.follow(Dataset(spark, data_dir))


def stream_deposit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's deposit count, total and high-average flag."""
    data = Dataset(spark, data_dir)
    job = brokerage.DepositSegments(Namespace.scratch(spark, "stream"), data.logins)
    return job.follow(data)


def stream_first_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's first three deposits, handling out-of-order arrivals."""
    data = Dataset(spark, data_dir)
    job = brokerage.FirstDeposits(Namespace.scratch(spark, "stream"), data.logins)
    return job.follow(data)


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the 90-day funnel by country from the registration, operation and trade streams."""
    data = Dataset(spark, data_dir)
    job = brokerage.Funnel(
        Namespace.scratch(spark, "stream"), data.logins, REPORTING_DAY
    )
    return job.follow(data)


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ledger rows to gateway payments regardless of arrival order."""
    job = reconciliation.Reconciliation(Namespace.scratch(spark, "stream"))
    return job.follow(Dataset(spark, data_dir))


def stream_unconfirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows for which no gateway message arrived within three days."""
    job = reconciliation.UnconfirmedAlerts(Namespace.scratch(spark, "stream"))
    return job.follow(Dataset(spark, data_dir))
