"""Schemas for the input tables and for tables shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(10, 4)
TOTAL = DecimalType(20, 4)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


USERS = build_schema(uuid=LONG, registration_date=TIMESTAMP, country=TEXT)
LOGINS = build_schema(login=TEXT, user_uid=LONG, account_type=TEXT)
OPERATIONS = build_schema(
    operation_type=TEXT, operation_date=TIMESTAMP, login=TEXT, amount=AMOUNT
)
TRADES = build_schema(login=TEXT, order_close_date=TIMESTAMP)

USER_LOADS = build_schema(load_id=LONG, uuid=LONG, registration_date=TEXT, country=TEXT)
LOGIN_LOADS = build_schema(load_id=LONG, user_uid=LONG, login=TEXT, account_type=TEXT)
OPERATION_LOADS = build_schema(
    load_id=LONG,
    operation_type=TEXT,
    operation_date=TEXT,
    login=TEXT,
    amount=DecimalType(18, 6),
)
TRADE_LOADS = build_schema(load_id=LONG, login=TEXT, order_close_date=TEXT)

TRANSACTIONS = build_schema(
    id=LONG,
    client_id=LONG,
    account_number=TEXT,
    transaction_date=TIMESTAMP,
    amount=AMOUNT,
)
TRANSACTION_COLUMNS = tuple(TRANSACTIONS.names)
STAGED = build_schema(
    id=LONG,
    adapterid=LONG,
    client_id=LONG,
    account_number=TEXT,
    transaction_date=TIMESTAMP,
    amount=AMOUNT,
    hash_val=TEXT,
)
STATEMENT_LINES = build_schema(
    file_name=TEXT, line_no=LONG, delivered_at=TIMESTAMP, line_text=TEXT
)
GATEWAY_MESSAGES = build_schema(
    build_schema(message_id=LONG, message_type=TEXT),
    TRANSACTIONS,
    received_at=TIMESTAMP,
)

TOTALS = build_schema(client_id=LONG, dtd=TEXT, dtm=TEXT, total_amount=TOTAL)
TOTALS_KEY = ("client_id", "dtd", "dtm")
TOTALS_RESPONSES = build_schema(response_id=LONG, fetched_at=TIMESTAMP, body=TEXT)

# Source system IDs, as stored in the ``adapterid`` column.
LEDGER_ADAPTER_ID = 1
STATEMENTS_ADAPTER_ID = 2
GATEWAY_ADAPTER_ID = 3

# Maximum lengths of numeric IDs and account numbers.
ID_DIGITS = 10
ACCOUNT_LENGTH = 20
