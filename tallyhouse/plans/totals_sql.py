"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.plans.totals`."""

from tallyhouse.plans.common_sql import (
    DAY_TEXT,
    DELIVERY_BATCH,
    FIELDS,
    ITEMS,
    ALL_TRANSACTIONS,
    RECORDS,
    TOTALS_KEY,
    cast_money,
)
from tallyhouse.plans.reconciliation_sql import FLAGGED


def client_totals_sql(transactions: str) -> str:
    """Build SQL that sums ``transactions`` by client, day and month, ordered by client."""
    return f"""
        SELECT {TOTALS_KEY}, {cast_money("sum(amount)")} AS total_amount
        FROM {transactions} GROUP BY ALL ORDER BY client_id
    """


CLIENT_TOTALS = client_totals_sql(ALL_TRANSACTIONS)

CLIENT_TOTALS_REFRESH = f"""
    SELECT {TOTALS_KEY}, {cast_money("sum(amount)")} AS total_amount, max(batch) AS last_refresh
    FROM (SELECT {FIELDS}, 0 AS batch FROM bank_transactions
          UNION ALL SELECT {FIELDS}, {DELIVERY_BATCH} FROM {RECORDS})
    GROUP BY ALL
"""

CLIENT_TRAILING_TOTALS = f"""
    WITH days AS (
        SELECT client_id, transaction_date::DATE AS transaction_day, count(*) AS n,
            {cast_money("sum(amount)")} AS day_amount
        FROM bank_transactions GROUP BY ALL
    )
    SELECT d.client_id, d.transaction_day, d.day_amount, sum(e.n)::BIGINT AS trailing_rows,
        {cast_money("sum(e.day_amount)")} AS trailing_amount
    FROM days d JOIN days e
        ON d.client_id = e.client_id AND d.transaction_day - e.transaction_day BETWEEN 0 AND 89
    GROUP BY ALL
"""

RECONCILED_TOTALS_ROLLUP = f"""
    WITH confirmed AS (FROM {FLAGGED} WHERE adapterid = 1 AND has_match), grains AS (
        SELECT 'day' AS grain, client_id, {DAY_TEXT} AS period, amount FROM confirmed
        UNION ALL SELECT 'month', client_id, left({DAY_TEXT}, 7), amount FROM confirmed
        UNION ALL SELECT 'client', client_id, NULL, amount FROM confirmed
    )
    SELECT grain, client_id, period, count(*) AS row_count, {cast_money("sum(amount)")} AS total_amount
    FROM grains GROUP BY ALL
    UNION ALL SELECT 'all', NULL, NULL, count(*), {cast_money("coalesce(sum(amount), 0)")} FROM confirmed
"""

LINKED_CLIENTS = f"""
    WITH RECURSIVE holdings AS (SELECT DISTINCT client_id, account_number FROM bank_transactions),
    reach(client_id, other) AS (
        SELECT client_id, client_id FROM holdings
        UNION
        SELECT r.client_id, b.client_id
        FROM reach r JOIN holdings a ON a.client_id = r.other JOIN holdings b USING (account_number)
    )
    SELECT client_id, min(other) AS group_id, count(*) AS group_clients,
        {cast_money("sum(amount)")} AS group_amount
    FROM reach
    JOIN (SELECT client_id AS other, sum(amount) AS amount FROM bank_transactions GROUP BY 1)
        USING (other)
    GROUP BY client_id
"""

TOTALS_JSON_IMPORT = f"SELECT * EXCLUDE (fetched_at) FROM {ITEMS}"

TOTALS_SNAPSHOT_UPSERT = f"""
    SELECT client_id, dtd, dtm, total_amount, response_id, fetched_at,
        count(DISTINCT total_amount) OVER same_key AS distinct_totals
    FROM {ITEMS} WHERE COLUMNS(*) IS NOT NULL
    WINDOW same_key AS (PARTITION BY client_id, dtd, dtm)
    QUALIFY row_number()
        OVER (same_key ORDER BY fetched_at DESC, response_id DESC, total_amount DESC) = 1
"""
