"""Streaming jobs that incrementally update transaction totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import DateType

from tallyhouse.functions.amounts import sum_where
from tallyhouse.functions.dates import truncate_to_date
from tallyhouse.operators.comparison import union_sources
from tallyhouse.operators.totals import totals_with_counts
from tallyhouse.schemas import (
    GATEWAY_MESSAGES,
    LONG,
    TOTAL,
    TOTALS,
    TOTALS_KEY,
    build_schema,
)
from tallyhouse.sources.gateway import PAYMENT, deadline, of_type
from tallyhouse.sources.statements import parse_statement_records
from tallyhouse.sources.tables import Namespace
from tallyhouse.sources.workspace import materialize, release
from tallyhouse.streaming.base import StatefulJob, StreamJob


class ClientTotals(StatefulJob):
    """Maintains totals by client, day and month across the ledger and statements.

    Running totals are held in Spark's state store, and each batch upserts the ones it changed.
    """

    inputs = ("bank_transactions", "statement_lines")

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        schema = build_schema(
            TOTALS[: len(TOTALS_KEY)], row_count=LONG, total_amount=TOTAL
        )
        self.table = namespace.keyed_table("live_totals", schema, TOTALS_KEY)

    def prepare(self, ledger: DataFrame, statement_lines: DataFrame) -> DataFrame:
        return totals_with_counts(
            union_sources(ledger, parse_statement_records(statement_lines))
        )


class GatewayVolume(StreamJob):
    """Maintains deduplicated daily gateway payment volume, split into on-time and late messages.

    The state store drops redeliveries however late they arrive, so no batch rereads old messages.
    """

    inputs = ("gateway_messages",)

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        schema = build_schema(
            transaction_day=DateType(),
            on_time_messages=LONG,
            on_time_amount=TOTAL,
            late_messages=LONG,
            late_amount=TOTAL,
        )
        self.volume = namespace.keyed_table(
            "daily_volume", schema, ["transaction_day"], 16
        )
        self.late = namespace.table("late_messages", GATEWAY_MESSAGES)

    def prepare(self, messages: DataFrame) -> DataFrame:
        payments = of_type(messages, PAYMENT).dropna(
            subset=["transaction_date", "amount"]
        )
        return payments.dropDuplicates(["message_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        payments = materialize(batch_df)
        is_late = col("received_at") > deadline()
        daily_volume = payments.groupBy(
            truncate_to_date("transaction_date").alias("transaction_day")
        ).agg(
            count_if(~is_late).alias("on_time_messages"),
            sum_where(~is_late, "amount").alias("on_time_amount"),
            count_if(is_late).alias("late_messages"),
            sum_where(is_late, "amount").alias("late_amount"),
        )
        self.volume.accumulate(
            daily_volume, dict.fromkeys(daily_volume.columns[1:], F.sum), batch_id
        )
        self.late.append(payments.filter(is_late), batch_id)
        release(payments)

    def result(self) -> DataFrame:
        return self.volume.read()
