"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.plans.storage`."""

from tallyhouse.plans.common_sql import FIELDS, RECORDS
from tallyhouse.plans.reconciliation_sql import RECON_JOB
from tallyhouse.plans.staging_sql import STAGE_SOURCES
from tallyhouse.plans.streams_sql import JUDGED_OPERATIONS
from tallyhouse.plans.totals_sql import CLIENT_TOTALS, client_totals_sql

PUBLISHED_USERS = "SELECT * FROM broker_users"

REBUILT_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM broker_{name}"
    for name in ("users", "logins", "operations", "trades")
)

OPERATIONS_AFTER_INSERT = f"""
    SELECT * FROM broker_operations UNION ALL
    SELECT operation_type, try_cast(operation_date AS TIMESTAMP), login,
        try_cast(amount AS DECIMAL(10, 4))
    FROM {JUDGED_OPERATIONS} WHERE verdict = 'loaded'
"""

GATEWAY_STAGING = f"SELECT * FROM ({STAGE_SOURCES}) WHERE adapterid = 3"

KNOWN_TRANSACTIONS = f"""
    SELECT * FROM bank_transactions UNION ALL
    SELECT {FIELDS} FROM {RECORDS} WHERE id NOT IN (SELECT id FROM bank_transactions)
"""

TOTALS_AFTER_DELIVERY = CLIENT_TOTALS

LEDGER_TOTALS_AS_JSON = client_totals_sql("bank_transactions")

RECONCILED_IN_DATABASE = RECON_JOB
