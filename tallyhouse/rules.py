"""Constraint definitions for the four brokerage tables."""

from pyspark.sql import Column

from tallyhouse import schemas
from tallyhouse.functions.amounts import round_to_storage_scale
from tallyhouse.operators.activity import DEMO, DEPOSIT, REAL, WITHDRAWAL
from tallyhouse.operators.constraints import ForeignKey, TableRules


def amount_is_positive() -> Column:
    """Check that an operation's amount is positive after rounding to the storage scale."""
    return round_to_storage_scale("amount") > 0


USERS = TableRules(
    name="users",
    load_name="user_loads",
    schema=schemas.USERS,
    widths={"uuid": schemas.ID_DIGITS, "country": 100},
    key="uuid",
)
LOGINS = TableRules(
    name="logins",
    load_name="login_loads",
    schema=schemas.LOGINS,
    widths={"user_uid": schemas.ID_DIGITS, "login": 30, "account_type": 4},
    domains={"account_type": (REAL, DEMO)},
    key="login",
    foreign_key=ForeignKey("user_uid", USERS),
)
OPERATIONS = TableRules(
    name="operations",
    load_name="operation_loads",
    schema=schemas.OPERATIONS,
    widths={"operation_type": 100, "login": 30},
    domains={"operation_type": (DEPOSIT, WITHDRAWAL)},
    checks=(amount_is_positive,),
    foreign_key=ForeignKey("login", LOGINS),
)
TRADES = TableRules(
    name="trades",
    load_name="trade_loads",
    schema=schemas.TRADES,
    widths={"login": 30},
    foreign_key=ForeignKey("login", LOGINS),
)

# In load order: parent tables precede the tables that reference them.
BROKERAGE_RULES = (USERS, LOGINS, OPERATIONS, TRADES)
