"""Upsert users, gateway transactions and fetched totals into stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, max_by, struct, when
from pyspark.sql.types import StructType

from tallyhouse import rules, schemas
from tallyhouse.operators.constraints import (
    LOAD_ID,
    VERDICT,
    cast_to_schema,
    first_row_violation,
)
from tallyhouse.schemas import LONG, TIMESTAMP, build_schema
from tallyhouse.sources.documents import flatten_items
from tallyhouse.sources.gateway import CORRECTION, PAYMENT, of_type
from tallyhouse.sources.tables import Namespace, Table
from tallyhouse.sources.workspace import cached, materialize


def upsert_users(
    namespace: Namespace, users: Table, incoming_df: DataFrame
) -> DataFrame:
    """Upsert the latest valid incoming row for each uuid into ``users``.

    Invalid rows are written to ``users_quarantine``. Returns every user with an ``outcome`` of
    ``inserted``, ``updated`` or ``unchanged``.
    """
    validated_df = incoming_df.withColumn(VERDICT, first_row_violation(rules.USERS))
    namespace.save("users_quarantine", validated_df.filter(col(VERDICT).isNotNull()))
    attributes = struct("registration_date", "country")
    latest_df = (
        cast_to_schema(validated_df.filter(col(VERDICT).isNull()), schemas.USERS)
        .groupBy("uuid")
        .agg(max_by(attributes, LOAD_ID).alias("offered"))
    )
    existing_df = users.read().select("uuid", attributes.alias("stored"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("offered") != col("stored"), "updated")
        .otherwise("unchanged")
    )
    merged_df = materialize(
        existing_df.join(latest_df, "uuid", "full")
        .withColumn("details", coalesce("offered", "stored"))
        .select("uuid", "details.*", outcome.alias("outcome"))
    )
    users.replace(merged_df)
    return merged_df


class LatestVersions:
    """A table of the latest version of each key, backed by a ``history`` table of all versions.

    Keys affected by a batch are recomputed from their history, so merges are idempotent and the
    result does not depend on batch boundaries or batch order.

    Args:
        order_by: Columns that order the versions of a key; the highest values mark the latest.
        counts: Additional columns, each defined by a count aggregate over a key's history.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType,
        key: Sequence[str],
        order_by: Sequence[str],
        **counts: Column,
    ):
        self._recency = order_by
        self._counts = counts
        self.history = namespace.table(f"{name}_history", schema)
        self.table = namespace.keyed_table(
            name, build_schema(schema, **dict.fromkeys(counts, LONG)), key
        )

    def merge(self, versions: DataFrame) -> None:
        """Merge new versions, skipping duplicates and rows that contain nulls."""
        self._catch_up()
        columns = self.history.schema.names
        with cached(versions.select(columns).dropna().distinct()) as incoming_df:
            existing_df = self.history.related(incoming_df, self.table.key)
            new_df = incoming_df.join(existing_df, columns, "left_anti")
            self.history.append(new_df, batch=self.history.write_count())
        self._catch_up()

    def _catch_up(self) -> None:
        """Recompute and upsert the keys in the latest history batch, unless already applied."""
        batch_id = self.history.write_count() - 1
        key = self.table.key
        if batch_id < 0 or self.table.has_batch(batch_id):
            return
        versions = self.history.read()
        if batch_id > 0:
            versions = self.history.related(self.history.read(batch_id), key)
        value_cols = [
            name for name in versions.columns if name not in (*key, *self._recency)
        ]
        latest_expr = F.max(struct(*self._recency, *value_cols)).alias("latest")
        count_exprs = [count.alias(name) for name, count in self._counts.items()]
        latest_df = versions.groupBy(key).agg(latest_expr, *count_exprs)
        self.table.upsert(latest_df.select(*key, "latest.*", *self._counts), batch_id)


class GatewayTransactions(LatestVersions):
    """The latest version of each gateway transaction, updated from payments and corrections."""

    def __init__(self, namespace: Namespace, name: str = "gateway_transactions"):
        schema = build_schema(
            build_schema(id=LONG, message_id=LONG),
            schemas.TRANSACTIONS[1:],
            received_at=TIMESTAMP,
        )
        order_by = ["received_at", "message_id"]
        super().__init__(
            namespace, name, schema, ["id"], order_by, versions=F.count("*")
        )

    def apply(self, messages: DataFrame) -> None:
        """Merge the payments and corrections in ``messages``, skipping incomplete records."""
        self.merge(of_type(messages, PAYMENT, CORRECTION))


class TotalsSnapshot(LatestVersions):
    """The latest known total for each client, day and month across repeated fetches."""

    def __init__(self, namespace: Namespace, name: str = "totals_snapshot"):
        schema = build_schema(schemas.TOTALS, response_id=LONG, fetched_at=TIMESTAMP)
        order_by = ["fetched_at", "response_id", "total_amount"]
        distinct_count = count_distinct("total_amount")
        super().__init__(
            namespace,
            name,
            schema,
            schemas.TOTALS_KEY,
            order_by,
            distinct_totals=distinct_count,
        )

    def apply(self, responses: DataFrame) -> None:
        """Merge the items in ``responses``, skipping malformed responses and incomplete items."""
        self.merge(flatten_items(responses))
