"""Streaming jobs that incrementally update the brokerage reports.

Per-user state is held in Spark's state store or in a few table rows, so a micro-batch never rereads
earlier input and writes only changed rows. Events are pre-aggregated by login within each task
before the join with logins, which reduces skew from high-volume logins.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    lit,
    nullifzero,
    rank,
    row_number,
    stack,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, IntegerType

from tallyhouse.functions.amounts import Number, is_mean_at_least
from tallyhouse.functions.columns import any_of, integer_divide
from tallyhouse.operators.activity import (
    LOOKBACK_DAYS,
    build_funnel_events,
    is_deposit,
    join_real_logins,
)
from tallyhouse.operators.deposits import (
    DEPOSIT_MERGE_AGGS,
    DEFAULT_MAX_RANK,
    HIGH_AVERAGE_THRESHOLD,
    with_time_rank,
)
from tallyhouse.operators.funnel import deposit_to_trade_seconds, recent_users
from tallyhouse.operators.skew import COPIES, expand_duplicates, union_by_name
from tallyhouse.schemas import LONG, TEXT, TIMESTAMP, TOTAL, build_schema
from tallyhouse.sources.tables import Namespace
from tallyhouse.sources.workspace import cached
from tallyhouse.streaming.base import MergingJob, StatefulJob, pre_aggregate

# Maps each per-user funnel column to the column that holds its pre-batch value.
_OLD_MILESTONE_COLUMNS = {
    name: f"old_{name}" for name in ("country", "deposit_at", "trade_at")
}


class DepositSegments(StatefulJob):
    """Maintains each user's real-account deposit count, total and high-average flag."""

    inputs = ("broker_operations",)

    def __init__(
        self,
        namespace: Namespace,
        logins: DataFrame,
        threshold: Number = HIGH_AVERAGE_THRESHOLD,
    ):
        super().__init__(namespace)
        self.logins = logins
        self.threshold = threshold
        schema = build_schema(
            user_uid=LONG,
            deposit_count=LONG,
            total_amount=TOTAL,
            last_deposit_at=TIMESTAMP,
            high_average=BooleanType(),
        )
        self.table = namespace.keyed_table("depositors", schema, ["user_uid"])

    def prepare(self, operations: DataFrame) -> DataFrame:
        deposits = operations.where(is_deposit()).select(
            "login",
            lit(1).cast(LONG).alias("deposit_count"),
            col("amount").cast(TOTAL).alias("total_amount"),
            col("operation_date").alias("last_deposit_at"),
        )
        partial_totals = pre_aggregate(
            deposits,
            ["login"],
            deposit_count="sum",
            total_amount="sum",
            last_deposit_at="max",
        )
        agg_exprs = (agg(name).alias(name) for name, agg in DEPOSIT_MERGE_AGGS.items())
        totals = (
            join_real_logins(partial_totals, self.logins)
            .groupBy("user_uid")
            .agg(*agg_exprs)
        )
        is_high_average = is_mean_at_least(
            "total_amount", "deposit_count", self.threshold
        )
        return totals.withColumn("high_average", is_high_average)


class FirstDeposits(MergingJob):
    """Maintains each user's first N real-account deposits, re-ranking when earlier ones arrive.

    A deposit evicted from the first N can never re-enter, so the table is the only state needed.
    """

    inputs = ("broker_operations",)

    def __init__(
        self, namespace: Namespace, logins: DataFrame, ranks: int = DEFAULT_MAX_RANK
    ):
        super().__init__(namespace)
        self.logins = logins
        self.ranks = ranks
        key_schema = build_schema(user_uid=LONG, login=TEXT, operation_date=TIMESTAMP)
        schema = build_schema(key_schema, rn=IntegerType(), copies=LONG)
        self.table = namespace.keyed_table(
            "live_first_deposits", schema, key_schema.names
        )

    def prepare(self, operations: DataFrame) -> DataFrame:
        max_rank = self.ranks
        schema = build_schema(operation_date=TEXT, login=TEXT, copies=LONG)

        def take_earliest_per_login(batches):
            for pdf in batches:
                counts = (
                    pdf.value_counts(sort=False).sort_index().reset_index(name=COPIES)
                )
                yield counts.groupby("login").head(max_rank)

        deposits = operations.where(is_deposit()).select(
            _format_timestamp("operation_date"), "login"
        )
        earliest_df = deposits.mapInPandas(take_earliest_per_login, schema)
        typed_df = earliest_df.withColumn(
            "operation_date", col("operation_date").cast(TIMESTAMP)
        )
        return join_real_logins(typed_df, self.logins)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.table.recall(batch_df, "user_uid") as existing_df:
            self.table.upsert(
                self.rerank(batch_df, existing_df),
                batch_id,
                delete=col("rn") > self.ranks,
            )

    def rerank(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return new deposits in the first N, plus existing ones that changed or were evicted."""
        # Unlike groupBy, a window sums duplicate counts in the same sort used for ranking.
        user_window = Window.partitionBy("user_uid").orderBy("operation_date", "login")
        peer_window = user_window.rangeBetween(Window.currentRow, Window.currentRow)
        merged = union_by_name(
            [batch_df, existing_df.withColumn("old_copies", col(COPIES))]
        ).select(
            *self.table.key,
            F.sum(COPIES).over(peer_window).alias(COPIES),
            F.max("old_copies").over(peer_window).alias("old_copies"),
            F.max("rn").over(peer_window).alias("old_rn"),
            (row_number().over(user_window) > rank().over(user_window)).alias(
                "is_repeat"
            ),
        )
        is_insert = col("old_rn").isNull() & (col("rn") <= self.ranks)
        is_changed = (col("rn") != col("old_rn")) | (col(COPIES) != col("old_copies"))
        return with_time_rank(merged.where(~col("is_repeat")), "user_uid").where(
            is_insert | is_changed
        )

    def result(self) -> DataFrame:
        return expand_duplicates(self.table.read())


class Funnel(MergingJob):
    """Maintains the first-touch funnel by country for users registered in the lookback window.

    When a batch updates a user's milestones, the user's previous contribution is retracted from
    the report and the new one is added.
    """

    inputs = ("broker_users", "broker_operations", "broker_trades")

    def __init__(
        self,
        namespace: Namespace,
        logins: DataFrame,
        as_of: date,
        days: int = LOOKBACK_DAYS,
    ):
        super().__init__(namespace)
        self.logins = logins
        self.as_of = as_of
        self.days = days
        report_schema = build_schema(
            country=TEXT,
            registered=LONG,
            deposited=LONG,
            completed=LONG,
            gap_seconds=LONG,
            avg_diff_seconds=LONG,
        )
        self.report = namespace.table("live_funnel", report_schema)
        milestone_schema = build_schema(
            uuid=LONG, country=TEXT, deposit_at=TIMESTAMP, trade_at=TIMESTAMP
        )
        self.table = namespace.keyed_table(
            "live_milestones", milestone_schema, ["uuid"]
        )

    def prepare(
        self, users: DataFrame, operations: DataFrame, trades: DataFrame
    ) -> DataFrame:
        events = build_funnel_events(operations, trades)
        first_events = pre_aggregate(
            events, ["login"], deposit_at="min", trade_at="min"
        )
        activity = join_real_logins(first_events, self.logins).select(
            col("user_uid").alias("uuid"),
            _format_timestamp("deposit_at"),
            _format_timestamp("trade_at"),
        )
        registrations = recent_users(users, self.as_of, self.days).select(
            "uuid", "country"
        )
        return union_by_name([registrations, activity])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Milestone values only decrease, so stale row versions do not affect the minimum.
        with (
            self.table.recall_revisions(batch_df, "uuid") as existing_df,
            cached(self.revise(batch_df, existing_df)) as changes,
        ):
            self.report.replace(self.report_after(changes), batch_id)
            self.table.upsert(changes, batch_id)

    def revise(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the users whose milestones changed, with both the old and new values."""
        previous = existing_df.select(
            "uuid",
            "country",
            _format_timestamp("deposit_at"),
            _format_timestamp("trade_at"),
        )
        previous = previous.withColumns(
            {old: col(new) for new, old in _OLD_MILESTONE_COLUMNS.items()}
        )
        # min() on strings needs a sort aggregate. Repartition to keep it out of the join stage.
        return (
            union_by_name([batch_df, previous])
            .repartition("uuid")
            .groupBy("uuid")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in [
                        *_OLD_MILESTONE_COLUMNS,
                        *_OLD_MILESTONE_COLUMNS.values(),
                    ]
                )
            )
            .where(
                any_of(
                    ~equal_null(new, old) for new, old in _OLD_MILESTONE_COLUMNS.items()
                )
            )
        )

    def report_after(self, changes: DataFrame) -> DataFrame:
        """Return the report with the old milestones in ``changes`` retracted and the new added."""
        metrics = {
            "registered": lit(1),
            "deposited": col("deposit_at").isNotNull().cast("int"),
            "completed": deposit_to_trade_seconds().isNotNull().cast("int"),
            "gap_seconds": zeroifnull(deposit_to_trade_seconds()),
        }
        signed_rows = stack(
            lit(2),
            *_OLD_MILESTONE_COLUMNS.values(),
            lit(-1),
            *_OLD_MILESTONE_COLUMNS,
            lit(1),
        )
        deltas = (
            changes.select(signed_rows.alias(*_OLD_MILESTONE_COLUMNS, "sign"))
            .where(col("country").isNotNull())
            .withColumns(
                {name: col(name).cast(TIMESTAMP) for name in ("deposit_at", "trade_at")}
            )
            .select(
                "country",
                *(
                    (col("sign") * metric).alias(name)
                    for name, metric in metrics.items()
                ),
            )
        )
        return (
            union_by_name([self.report.read(), deltas])
            .groupBy("country")
            .agg(*(F.sum(name).alias(name) for name in metrics))
            .withColumn(
                "avg_diff_seconds",
                integer_divide("gap_seconds", nullifzero("completed")),
            )
        )

    def result(self) -> DataFrame:
        return self.report.read().drop("gap_seconds")


def _format_timestamp(column: str) -> Column:
    """Cast a timestamp to a string, keeping sort order and avoiding Python time zone conversion."""
    return col(column).cast("string").alias(column)
