"""Bank transaction extracts for drilling down into reconciliation results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, month, when

from tallyhouse.functions.amounts import percent_difference
from tallyhouse.functions.dates import (
    truncate_to_date,
    format_iso_date,
    seconds_between,
    format_two_digits,
)
from tallyhouse.functions.fingerprints import amount_text, fingerprint, party
from tallyhouse.operators import comparison, controls, leftovers, matching, totals
from tallyhouse.operators.matching import DEFAULT_TOLERANCE
from tallyhouse.operators.skew import COPIES
from tallyhouse.schemas import LEDGER_ADAPTER_ID, STATEMENTS_ADAPTER_ID
from tallyhouse.sources import gateway
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.documents import flatten_items


def pooled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ledger and statement records, tagging each row with its source."""
    data = Dataset(spark, data_dir)
    return comparison.union_sources(data.ledger, data.statements)


def statement_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement record's parsed numeric fields, file name and line number."""
    statements_df = Dataset(spark, data_dir).statements
    return statements_df.select("file_name", "line_no", "id", "client_id", "amount")


def ledger_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger row's default fingerprint and a stricter, field-delimited variant."""
    return Dataset(spark, data_dir).ledger.select(
        "id",
        fingerprint().alias("hash_val"),
        fingerprint(separator="|").alias("separated_hash"),
    )


def fingerprint_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party and amount strings hashed into each ledger row's fingerprint."""
    ledger_df = Dataset(spark, data_dir).ledger
    return ledger_df.select(
        "id", party().alias("party"), amount_text().alias("amount_text")
    )


def ledger_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows by date, including the day and month keys used in the totals."""
    daily_df = (
        Dataset(spark, data_dir)
        .ledger.groupBy(truncate_to_date("transaction_date").alias("day"))
        .count()
    )
    return daily_df.select(
        format_iso_date("day").alias("day_text"),
        format_two_digits(day("day")).alias("dtd"),
        format_two_digits(month("day")).alias("dtm"),
        col("count").alias("row_count"),
    )


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows that match within a 10% tolerance, without writing any output."""
    return matching.reconcile(
        _stage_transactions(spark, data_dir), DEFAULT_TOLERANCE
    ).drop("confirmed_by")


def exactly_matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger row of each pair that matches on ID and fingerprint."""
    return matching.reconcile(_stage_transactions(spark, data_dir)).drop("confirmed_by")


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched ledger rows per client, with and without tolerance."""
    data = Dataset(spark, data_dir)
    count_exprs = [
        F.sum(when(comparison.is_matched(tolerance), col(COPIES)).otherwise(0)).alias(
            name
        )
        for name, tolerance in (
            ("strict_rows", None),
            ("tolerant_rows", DEFAULT_TOLERANCE),
        )
    ]
    compared_df = comparison.compare_sources(
        comparison.count_versions_by_source(data.ledger, data.statements),
        [LEDGER_ADAPTER_ID],
    )
    return compared_df.groupBy("client_id").agg(*count_exprs)


def gateway_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway payments that differ from a ledger row only in amount, by up to 10%."""
    data = Dataset(spark, data_dir)
    pairs_df = matching.find_tolerance_pairs(
        data.ledger, gateway.complete_payments(data.gateway)
    )
    return pairs_df.withColumnRenamed("statement_amount", "gateway_amount")


def amount_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs whose maximum ledger and statement amounts differ, with the percent difference."""
    data = Dataset(spark, data_dir)
    amount_cols = ["bank_amount", "statement_amount"]
    return (
        controls.max_amounts_by_source(
            dict(zip(amount_cols, [data.ledger, data.statements]))
        )
        .filter(col("bank_amount") != col("statement_amount"))
        .withColumn("diff_pct", percent_difference(*amount_cols))
    )


def unmentioned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct ledger rows whose ID is absent from the gateway feed."""
    data = Dataset(spark, data_dir)
    return leftovers.unmentioned(data.ledger, data.gateway)


def reporting_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gateway reporting deadline for each ledger row."""
    ledger_df = Dataset(spark, data_dir).ledger
    return ledger_df.select(
        "id", "transaction_date", gateway.deadline().alias("deadline")
    )


def gateway_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway message's delay from transaction time to arrival, in seconds."""
    delay = seconds_between("transaction_date", "received_at").alias("delay_seconds")
    return Dataset(spark, data_dir).gateway.select("message_id", delay).distinct()


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client totals from the ledger only, to avoid double counting across sources."""
    return totals.client_totals(Dataset(spark, data_dir).ledger)


def statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client totals from the statements only, ordered by client."""
    return totals.client_totals(Dataset(spark, data_dir).statements).orderBy(
        "client_id"
    )


def fetched_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten totals service responses into one row per item, with its fetch timestamp."""
    return flatten_items(Dataset(spark, data_dir).responses)


def _stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return matching.stage(
        {LEDGER_ADAPTER_ID: data.ledger, STATEMENTS_ADAPTER_ID: data.statements}
    )
