"""Streaming jobs that reconcile the ledger with the gateway feed.

Either side of a transaction may arrive months after the other, so neither job uses a watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct

from tallyhouse.functions.amounts import Number
from tallyhouse.functions.fingerprints import fingerprint
from tallyhouse.operators.matching import DEFAULT_TOLERANCE, find_matching_pairs
from tallyhouse.operators.skew import union_by_name
from tallyhouse.schemas import (
    LONG,
    TEXT,
    TIMESTAMP,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    build_schema,
)
from tallyhouse.sources.gateway import PAYMENT, complete_payments, deadline, of_type
from tallyhouse.sources.tables import Namespace
from tallyhouse.sources.workspace import cached, materialize, release
from tallyhouse.streaming.base import StreamJob

_UNCONFIRMED_SQL = """
    SELECT DISTINCT * FROM {rows} AS due LEFT ANTI JOIN {mentions} AS mention
    ON due.id = mention.id AND mention.first_mention <= due.deadline
"""


def _is_message() -> Column:
    return col("message_id").isNotNull()


class Reconciliation(StreamJob):
    """Appends each matching pair of a ledger row and a payment once both have arrived.

    Previously seen rows are stored in tables, and each batch looks up only the IDs it contains.
    """

    inputs = ("bank_transactions", "gateway_messages")

    def __init__(
        self, namespace: Namespace, tolerance: Number | None = DEFAULT_TOLERANCE
    ):
        super().__init__(namespace)
        self.tolerance = tolerance
        state_schema = build_schema(TRANSACTIONS, hash_val=TEXT)
        self.ledger = namespace.table("seen_ledger", state_schema)
        self.payments = namespace.table(
            "seen_payments", build_schema(state_schema, message_id=LONG)
        )
        self.pairs = namespace.table(
            "confirmed_pairs", build_schema(TRANSACTIONS, message_id=LONG)
        )

    def prepare(self, ledger: DataFrame, messages: DataFrame) -> DataFrame:
        return union_by_name([ledger, of_type(messages, PAYMENT).drop("received_at")])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_ledger = self.ledger.related(batch_df.filter(_is_message()), ["id"])
        existing_payments = self.payments.related(batch_df, ["id"])
        new_ledger = batch_df.filter(~_is_message()).withColumn(
            "hash_val", fingerprint()
        )
        unseen_payments = complete_payments(batch_df).join(
            existing_payments, "message_id", "left_anti"
        )
        with cached(
            unseen_payments.withColumn("hash_val", fingerprint())
        ) as new_payments:
            join_inputs = [
                (new_ledger, union_by_name([existing_payments, new_payments]))
            ]
            if self.ledger.write_count():
                join_inputs.append((existing_ledger, new_payments))
            pairs = union_by_name(
                find_matching_pairs(*sides, self.tolerance, "message_id")
                for sides in join_inputs
            )
            self.pairs.append(pairs, batch_id)
            self.ledger.append(new_ledger, batch_id)
            self.payments.append(new_payments, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


class UnconfirmedAlerts(StreamJob):
    """Maintains an alert for each ledger row that no message referenced by its deadline.

    The event-time clock is the maximum ``received_at`` over all messages. A row is pending until
    the clock passes its deadline. Its alert is retracted if a later batch has an on-time message.

    The state store tracks each ID's earliest message time and emits it in every batch with that ID.
    Alerts and retractions are append-only, and the ``alerts`` view shows the active alerts, so a
    batch only needs to read the pending rows.
    """

    inputs = ("bank_transactions", "gateway_messages")
    output_mode = "update"

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        schema = build_schema(TRANSACTIONS, deadline=TIMESTAMP)
        self.clock = namespace.table(
            "gateway_clock", build_schema(last_mention=TIMESTAMP)
        )
        self.withdrawals = namespace.table(
            "withdrawals", build_schema(id=LONG, first_mention=TIMESTAMP)
        )
        self.raised = namespace.table("raised_alerts", schema)
        self.waiting = namespace.table("waiting_rows", schema)
        self.alerts = namespace.create_view(
            "alerts",
            _UNCONFIRMED_SQL.format(
                rows=self.raised.name, mentions=self.withdrawals.name
            ),
        )

    def prepare(self, ledger: DataFrame, messages: DataFrame) -> DataFrame:
        # Each ledger row updates its own state key and (id, null), which emits the per-ID state.
        state_keys = explode(array(struct(*TRANSACTION_COLUMNS), lit(None))).alias(
            "row"
        )
        keyed_ledger = ledger.select("id", state_keys, deadline().alias("deadline"))
        return (
            union_by_name([keyed_ledger, messages.select("id", "received_at")])
            .groupBy("id", "row")
            .agg(
                F.min("deadline").alias("deadline"),
                F.min("received_at").alias("first_mention"),
                F.max("received_at").alias("last_mention"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_clock = union_by_name([self.clock.read(), batch_df]).agg(
            F.max("last_mention").alias("last_mention")
        )
        self.clock.replace(new_clock, batch_id)
        is_overdue = (col("deadline") < self.clock.read().scalar()).eqNullSafe(True)
        mentions = batch_df.dropna(subset=["id", "first_mention"])
        if self.raised.write_count():
            self.withdrawals.append(mentions.filter(is_overdue), batch_id)
        new_ledger = batch_df.dropna(subset=["row"]).select("row.*", "deadline")
        candidates = union_by_name([new_ledger, self.waiting.read()])
        unconfirmed = batch_df.sparkSession.sql(
            _UNCONFIRMED_SQL, rows=candidates, mentions=mentions
        )
        with cached(unconfirmed):
            self.raised.append(unconfirmed.filter(is_overdue), batch_id)
            self.waiting.replace(unconfirmed.filter(~is_overdue), batch_id)
        release(batch_df)

    def result(self) -> DataFrame:
        return self.namespace.spark.table(self.alerts)
