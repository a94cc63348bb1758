"""Reader for a directory of Parquet inputs, with one ``<table>.parquet`` path per table."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.sources.statements import parse_statement_records

INPUT_SCHEMAS = {
    "broker_users": schemas.USERS,
    "broker_logins": schemas.LOGINS,
    "broker_operations": schemas.OPERATIONS,
    "broker_trades": schemas.TRADES,
    "user_loads": schemas.USER_LOADS,
    "login_loads": schemas.LOGIN_LOADS,
    "operation_loads": schemas.OPERATION_LOADS,
    "trade_loads": schemas.TRADE_LOADS,
    "bank_transactions": schemas.TRANSACTIONS,
    "statement_lines": schemas.STATEMENT_LINES,
    "gateway_messages": schemas.GATEWAY_MESSAGES,
    "totals_responses": schemas.TOTALS_RESPONSES,
}


class BrokerageTables(NamedTuple):
    """The four brokerage tables or their raw loads, with parent tables first."""

    users: DataFrame
    logins: DataFrame
    operations: DataFrame
    trades: DataFrame


def _input_table_property(table: str) -> property:
    return property(
        lambda dataset: dataset.read(table), doc=f"The rows of ``{table}``."
    )


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables under ``location`` with their declared schemas."""

    spark: SparkSession
    location: str

    users = _input_table_property("broker_users")
    logins = _input_table_property("broker_logins")
    operations = _input_table_property("broker_operations")
    trades = _input_table_property("broker_trades")
    user_loads = _input_table_property("user_loads")
    login_loads = _input_table_property("login_loads")
    operation_loads = _input_table_property("operation_loads")
    trade_loads = _input_table_property("trade_loads")
    ledger = _input_table_property("bank_transactions")
    statement_lines = _input_table_property("statement_lines")
    gateway = _input_table_property("gateway_messages")
    responses = _input_table_property("totals_responses")

    @property
    def brokerage(self) -> BrokerageTables:
        """The stored brokerage tables."""
        return BrokerageTables(self.users, self.logins, self.operations, self.trades)

    @property
    def loads(self) -> BrokerageTables:
        """The raw, unvalidated rows to load into the brokerage tables."""
        return BrokerageTables(
            self.user_loads, self.login_loads, self.operation_loads, self.trade_loads
        )

    @property
    def statements(self) -> DataFrame:
        """The valid records parsed from the statement files."""
        return parse_statement_records(self.statement_lines)

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        return f"{self.location}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, **options: str) -> DataFrame:
        """Stream a table's existing and new files, passing ``options`` to the file source."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).options(**options)
        # The streaming file source accepts a single file only if the path is a glob pattern.
        return reader.parquet(self.path(f"{{{table}}}"))
