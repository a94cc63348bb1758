"""Generate synthetic transactions at any scale for testing a reconciliation setup."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_add, lit

from tallyhouse.functions.columns import integer_divide
from tallyhouse.functions.dates import start_of_day
from tallyhouse.functions.draws import uniform_integer
from tallyhouse.schemas import AMOUNT

# Dummy account prefix and start date for synthetic transactions.
ACCOUNT_PREFIX = "55500000000000000"
FIRST_DAY = date(2020, 1, 1)

SERIES_PERIOD = 100


def generate_series_transactions(spark: SparkSession, num_rows: int = 100) -> DataFrame:
    """Generate transactions 1 to ``num_rows``. Account, date and amount repeat every 100 IDs."""
    cycle_position = (col("id") - 1) % SERIES_PERIOD + 1
    return _build_transactions(
        spark.range(1, num_rows + 1),
        client=col("id"),
        account_suffix=100 + cycle_position,
        days=cycle_position - 1,
        amount=100 * cycle_position,
    )


def generate_random_transactions(
    spark: SparkSession, num_rows: int = 99_900, first_id: int = 101, seed: int = 42
) -> DataFrame:
    """Generate random transactions with consecutive IDs, deterministic for a given ``seed``."""

    def random_int(salt: str, low: int, high: int) -> Column:
        return uniform_integer("id", low, high, seed, salt)

    return _build_transactions(
        spark.range(first_id, first_id + num_rows),
        client=random_int("client", 1, 99),
        account_suffix=random_int("account", 1, 99),
        days=random_int("day", 0, 98),
        amount=integer_divide(
            10_000 * random_int("numerator", 1, 4), random_int("denominator", 5, 9)
        ),
    )


def _build_transactions(
    ids_df: DataFrame,
    client: Column,
    account_suffix: Column,
    days: Column,
    amount: Column,
) -> DataFrame:
    return ids_df.select(
        "id",
        client.alias("client_id"),
        concat(lit(ACCOUNT_PREFIX), account_suffix.cast("string")).alias(
            "account_number"
        ),
        start_of_day(date_add(lit(FIRST_DAY), days.cast("int"))).alias(
            "transaction_date"
        ),
        amount.cast(AMOUNT).alias("amount"),
    )
