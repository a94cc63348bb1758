"""A normalised copy of the brokerage tables, with lookup tables and surrogate keys."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from tallyhouse.jobs.parallel import run_concurrently
from tallyhouse.operators.skew import skew_join, union_by_name
from tallyhouse.sources.tables import Namespace


class NormalisedTables(NamedTuple):
    """The stored normalised tables, which reference types and logins by surrogate key."""

    account_types: DataFrame
    operation_types: DataFrame
    logins: DataFrame
    operations: DataFrame
    trades: DataFrame

    def events(self) -> DataFrame:
        """Return the union of operations and trades, with surrogate keys and lookup values."""
        operations = skew_join(
            self.operations, self.operation_types, "operation_type_key"
        )
        events = union_by_name(
            df.withColumn("entity", lit(entity)).withColumnsRenamed(
                {f"{entity}_key": "row_key", time_col: "event_time"}
            )
            for entity, df, time_col in (
                ("operation", operations, "operation_date"),
                ("trade", self.trades, "order_close_date"),
            )
        )
        logins = self.logins.join(self.account_types, "account_type_key")
        return skew_join(events, logins, "login_key").select(
            "entity",
            "row_key",
            "login_key",
            "login",
            "account_type",
            "operation_type",
            "event_time",
            "amount",
        )


def normalise_tables(
    namespace: Namespace, logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> NormalisedTables:
    """Write the lookup tables and normalised tables, dropping events with unknown logins.

    Surrogate keys are unique but not consecutive. They are generated at write time and always read
    back from the stored table, so a task retry cannot leave keys inconsistent across tables.
    """

    def save_with_key(name: str, key_col: str, df: DataFrame) -> DataFrame:
        return namespace.save(
            name, df.select(monotonically_increasing_id().alias(key_col), "*")
        )

    def replace_with_key(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
        return skew_join(df, lookup_df.select(column, f"{column}_key"), column).drop(
            column
        )

    def save_lookup(df: DataFrame, column: str) -> DataFrame:
        return save_with_key(
            f"{column}s", f"{column}_key", df.select(column).distinct()
        )

    account_types, operation_types = run_concurrently(
        namespace.spark,
        partial(save_lookup, logins, "account_type"),
        partial(save_lookup, operations, "operation_type"),
    )
    logins = save_with_key(
        "logins", "login_key", replace_with_key(logins, "account_type", account_types)
    )
    operations = replace_with_key(operations, "operation_type", operation_types)
    operations, trades = run_concurrently(
        namespace.spark,
        partial(
            save_with_key,
            "operations",
            "operation_key",
            replace_with_key(operations, "login", logins),
        ),
        partial(
            save_with_key,
            "trades",
            "trade_key",
            replace_with_key(trades, "login", logins),
        ),
    )
    return NormalisedTables(account_types, operation_types, logins, operations, trades)
