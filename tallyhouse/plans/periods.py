"""Reporting dates used by the predefined queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.dates import start_of_day

REPORTING_DAY = date(2025, 4, 1)
HISTORY_START = date(2024, 4, 1)
YEAR_START = date(2025, 1, 1)
# Statement deliveries are processed in three batches, split at these dates.
DELIVERY_CUTOFFS = (YEAR_START, date(2025, 3, 1))


def split_into_batches(
    df: DataFrame, timestamp_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split ``df`` into one batch before each of the ascending ``cutoffs``, plus the remainder."""
    batches = []
    for cutoff in cutoffs:
        batches.append(df.filter(col(timestamp_col) < start_of_day(cutoff)))
        df = df.filter(col(timestamp_col) >= start_of_day(cutoff))
    return [*batches, df]
