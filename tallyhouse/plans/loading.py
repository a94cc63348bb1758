"""Queries that load the brokerage tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs.brokerage import load_brokerage, run_brokerage
from tallyhouse.jobs.normalisation import normalise_tables
from tallyhouse.jobs.upserts import upsert_users
from tallyhouse.plans.periods import REPORTING_DAY
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Namespace


def brokerage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and load the four tables, and return the load status of each incoming row."""
    data = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "brokerage")
    return load_brokerage(namespace, data.brokerage, data.loads).verdicts


def brokerage_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables, write the four reports, and return a summary by country."""
    namespace = Namespace.scratch(spark, "brokerage")
    return run_brokerage(
        spark, data_dir, namespace.folder.path, REPORTING_DAY, namespace.name
    )


def brokerage_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the brokerage tables with surrogate keys and return decoded operations and trades."""
    data = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "normalised")
    return normalise_tables(
        namespace, data.logins, data.operations, data.trades
    ).events()


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming users into a copy of the users table and return each user's outcome."""
    data = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "users")
    users_table = namespace.table("users", schemas.USERS)
    users_table.replace(data.users)
    return upsert_users(namespace, users_table, data.user_loads)
