"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.plans.staging`."""

from tallyhouse.plans.common_sql import (
    COMPLETE_MESSAGES,
    DATA_LINES,
    FIELDS,
    FINGERPRINT,
    ALL_TRANSACTIONS,
    RECORDS,
    STAGED_FIELDS,
    cast_money,
)

STAGE_SOURCES = f"""
    SELECT {STAGED_FIELDS} FROM (
        FROM {ALL_TRANSACTIONS} UNION ALL
        SELECT 3, {FIELDS} FROM {COMPLETE_MESSAGES} WHERE length(account_number) BETWEEN 1 AND 20
    )
"""

STAGE_TABLE_CONSTRAINTS = f"""
    SELECT adapterid, {FIELDS},
        CASE WHEN {FINGERPRINT} IS NULL OR id IS NULL OR account_number = '' THEN 'missing'
            WHEN length(account_number) > 20 OR length(ltrim(id::VARCHAR, '-')) > 10
                OR length(ltrim(client_id::VARCHAR, '-')) > 10 THEN 'too_wide'
            ELSE 'staged' END AS verdict,
        CASE verdict WHEN 'staged' THEN {FINGERPRINT} END AS hash_val
    FROM (
        SELECT 1::BIGINT AS adapterid, {FIELDS} FROM bank_transactions
        UNION ALL SELECT 3, {FIELDS} FROM gateway_messages
    )
"""

STAGE_RESUME = f"""
    SELECT adapterid, origin, count(*) AS staged_rows, {cast_money("sum(amount)")} AS staged_amount
    FROM (
        SELECT 1::BIGINT AS adapterid, 'bank_transactions' AS origin, amount FROM bank_transactions
        UNION ALL SELECT 2, file_name, amount FROM {RECORDS}
    )
    GROUP BY ALL
"""

SOURCE_CSV = f"SELECT file_name, {FIELDS} FROM {RECORDS}"

SOURCE_CSV_STRICT = f"""
    SELECT file_name, if(bool_or(NOT ok), 'failed', 'loaded') AS status, count(ok) AS data_lines,
        count(*) FILTER (NOT ok) AS malformed_lines, min(line_no) FILTER (NOT ok) AS first_bad_line,
        if(bool_and(ok), count(ok), 0) AS loaded_rows,
        {cast_money("if(bool_and(ok), sum(amount), 0)")} AS loaded_amount
    FROM (SELECT DISTINCT file_name FROM statement_lines) LEFT JOIN {DATA_LINES} USING (file_name)
    GROUP BY file_name
"""

SINK_DATABASE_APPEND = f"SELECT {STAGED_FIELDS} FROM {ALL_TRANSACTIONS}"

GATEWAY_CORRECTIONS_UPSERT = f"""
    SELECT id, message_id, client_id, account_number, transaction_date, amount, received_at,
        count(*) OVER (PARTITION BY id) AS versions
    FROM (SELECT DISTINCT * FROM {COMPLETE_MESSAGES})
    WHERE message_type IN ('payment', 'correction')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1
"""

GENERATE_SERIES = """
    SELECT n AS id, n AS client_id, '55500000000000000' || (101 + (n - 1) % 100) AS account_number,
        TIMESTAMP '2020-01-01' + to_days(((n - 1) % 100)::INT) AS transaction_date,
        (100 + (n - 1) % 100 * 100)::DECIMAL(10, 4) AS amount
    FROM (SELECT row_number() OVER () AS n FROM bank_transactions)
"""
