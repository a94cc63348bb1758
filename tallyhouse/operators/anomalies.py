"""Detect anomalies that pass table constraints but would distort reports or reconciliations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    concat,
    conv,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    sha2,
    struct,
    substr,
    substring,
    unhex,
)

from tallyhouse.functions.amounts import total
from tallyhouse.functions.dates import truncate_to_date, seconds_between
from tallyhouse.functions.fingerprints import fingerprint, party
from tallyhouse.operators.activity import join_users
from tallyhouse.operators.running import with_row_number
from tallyhouse.operators.skew import skew_join, join_aggregated, union_by_name
from tallyhouse.schemas import TOTAL, TRANSACTION_COLUMNS
from tallyhouse.sources.statements import HEADER_LINE
from tallyhouse.sources.workspace import materialize


def find_activity_before_registration(
    users: DataFrame, logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> DataFrame:
    """Find users with operations or trades of any type dated before their registration."""
    events = union_by_name(
        df.select(
            "login", col(time_col).alias("time"), lit(df is trades).alias("is_trade")
        )
        for df, time_col in (
            (operations, "operation_date"),
            (trades, "order_close_date"),
        )
    )
    return (
        skew_join(events, join_users(users, logins), "login")
        .filter(col("time") < col("registration_date"))
        .groupBy("uuid")
        .agg(
            count_if(~col("is_trade")).alias("early_operations"),
            count_if("is_trade").alias("early_trades"),
            F.min("time").alias("earliest_activity"),
            seconds_between(F.min("time"), F.min("registration_date")).alias(
                "seconds_early"
            ),
        )
    )


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Find duplicate ids within each ``adapterid``. Multiple ``variants`` indicate a reused id."""
    return (
        transactions.groupBy("adapterid", *TRANSACTION_COLUMNS)
        .agg(count("*").alias("rows"), total("amount").alias("total_amount"))
        .groupBy("adapterid", "id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("variants"),
            total("total_amount").alias("total_amount"),
        )
        .filter(col("row_count") > 1)
    )


def find_duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Find payments with the same client, account, day and amount posted under multiple ids."""
    day = truncate_to_date("transaction_date").alias("transaction_day")
    return (
        ledger.groupBy("client_id", "account_number", day, "amount")
        .agg(
            count_distinct("id").alias("id_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter(col("id_count") > 1)
        .withColumn(
            "excess_amount", (col("amount") * (col("id_count") - 1)).cast(TOTAL)
        )
    )


def find_fingerprint_collisions(transactions: DataFrame) -> DataFrame:
    """Find fingerprints shared by multiple (client, account) pairs.

    Rows are grouped by the fingerprint's inputs, so only the collisions need to be hashed.
    """
    day = truncate_to_date("transaction_date").alias("day")
    client = col("min_client_id")
    account = substr("party", length(client.cast("string")) + 1)
    return (
        transactions.groupBy(party().alias("party"), day, "amount")
        .agg(
            bit_count(bit_or(_client_account_boundary_bit()))
            .cast("long")
            .alias("parties"),
            count("*").alias("row_count"),
            F.min("client_id").alias("min_client_id"),
            F.max("client_id").alias("max_client_id"),
        )
        .filter(col("parties") > 1)
        .select(
            fingerprint(client, account, "day", "amount").alias("hash_val"),
            "parties",
            "row_count",
            "min_client_id",
            "max_client_id",
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines in the same order as an earlier file, ignoring the header.

    Files are compared by a 180-bit digest of their lines and line positions. The digest can be
    aggregated in any order, so no single task has to hold a whole file.
    """
    line_hashes = lines.filter(col("line_no") != HEADER_LINE).select(
        "file_name", "line_no", unhex(sha2("line_text", 256)).alias("line_hash")
    )
    positional_hash = sha2(
        concat("line_hash", col("place").cast("string").cast("binary")), 256
    )
    hash_words = [
        conv(substring("placed", start, 15), 16, 10).cast("long")
        for start in (1, 16, 31)
    ]
    content_keys = ["data_lines", "digest"]
    file_digests = materialize(
        with_row_number(line_hashes, ["file_name"], "line_no")
        .withColumn("placed", positional_hash)
        .groupBy("file_name")
        .agg(
            count("*").alias("data_lines"),
            array(*map(bit_xor, hash_words)).alias("digest"),
        )
        .join(
            lines.groupBy("file_name").agg(F.min("delivered_at").alias("arrival")),
            "file_name",
        )
    )
    first_file = F.min(struct("arrival", "file_name"))["file_name"]
    originals = file_digests.groupBy(content_keys).agg(
        first_file.alias("original_file")
    )
    return (
        join_aggregated(file_digests, originals, content_keys)
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "original_file", "data_lines")
    )


def _client_account_boundary_bit() -> Column:
    """Encode the client id's length as a bit flag to distinguish pairs with the same ``party``."""
    client_id_length = length(col("client_id").cast("string"))
    return call_function("shiftleft", lit(1), client_id_length)
