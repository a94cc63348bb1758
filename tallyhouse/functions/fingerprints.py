"""Expressions that identify a transaction by its content."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, sha1, translate

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.dates import format_iso_date
from tallyhouse.schemas import AMOUNT


def party(
    client: ColumnOrName = "client_id", account: ColumnOrName = "account_number"
) -> Column:
    """Concatenate the client id and account number, as in the default fingerprint."""
    return concat(as_column(client).cast("string"), as_column(account))


def amount_text(amount: ColumnOrName = "amount") -> Column:
    """Format a stored amount without trailing zeros, keeping at least one decimal: 100.0, -2.5."""
    amount_str = as_column(amount).cast(AMOUNT).cast("string")
    return regexp_replace(amount_str, f"0{{1,{AMOUNT.scale - 1}}}$", "")


def fingerprint(
    client: ColumnOrName = "client_id",
    account: ColumnOrName = "account_number",
    time: ColumnOrName = "transaction_date",
    amount: ColumnOrName = "amount",
    separator: str = "",
) -> Column:
    """Return the hex SHA-1 of client, account, date and amount, or null if any of them is null.

    Id, source and time of day are excluded. Without a ``separator``, client 1 with account ``23``
    collides with client 12 with account ``3``.
    """
    sep = lit(separator)
    client_str = as_column(client).cast("string")
    return sha1(
        concat(
            client_str,
            sep,
            as_column(account),
            sep,
            format_iso_date(time),
            sep,
            amount_text(amount),
        )
    )


def normalise_account_number(account: ColumnOrName) -> Column:
    """Remove spaces and hyphens from an account number and uppercase its ASCII letters."""
    return translate(account, ascii_lowercase + " -", ascii_uppercase)
