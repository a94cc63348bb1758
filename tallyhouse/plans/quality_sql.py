"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.plans.quality`."""

from tallyhouse.plans.common_sql import FINGERPRINT, ALL_TRANSACTIONS, cast_money

_LOAD_COLUMNS = {
    "user_loads": ["uuid", "registration_date", "country"],
    "login_loads": ["user_uid", "login", "account_type"],
    "operation_loads": ["operation_type", "operation_date", "login", "amount"],
    "trade_loads": ["login", "order_close_date"],
}

_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, load_id, '{column}' AS column_name, "
    f"nullif({column}::VARCHAR, '') AS content FROM {table}"
    for table, columns in _LOAD_COLUMNS.items()
    for column in columns
)

# Incoming values unpivoted as strings, each with its validation results.
INCOMING_VALUES = f"""(
    SELECT *,
        CASE WHEN content IS NULL THEN NULL
            WHEN column_name LIKE '%date' THEN if(
                strftime(try_cast(content AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = content
                AND length(content) = 19 AND content >= '0001', NULL, 'format')
            WHEN column_name LIKE '%uid'
                THEN if(length(ltrim(content, '-')) > 10, 'precision', NULL)
            WHEN column_name = 'amount'
                THEN if(abs(try_cast(content AS DECIMAL(18, 6))) >= 999999.99995, 'precision', NULL)
            WHEN length(content) > CASE column_name
                WHEN 'login' THEN 30 WHEN 'account_type' THEN 4 ELSE 100 END THEN 'length'
        END AS problem,
        CASE column_name
            WHEN 'account_type' THEN content NOT IN ('real', 'demo')
            WHEN 'operation_type' THEN content NOT IN ('deposit', 'withdrawal')
            WHEN 'amount' THEN try_cast(content AS DECIMAL(18, 6)) < 0.00005
        END AS is_refused
    FROM ({_VALUES})
)"""

CHECK_NOT_NULL = f"""
    SELECT source_table, load_id, column_name FROM {INCOMING_VALUES} WHERE content IS NULL
"""

CHECK_DOMAIN = f"""
    SELECT source_table, load_id, column_name, content AS bad_value
    FROM {INCOMING_VALUES} WHERE is_refused AND column_name <> 'amount'
"""

CHECK_WIDTH = f"""
    SELECT source_table, load_id, column_name, problem
    FROM {INCOMING_VALUES} WHERE problem IS NOT NULL
"""

CHECK_PREDICATE = "SELECT * FROM operation_loads WHERE amount < 0.00005"

CHECK_PRIMARY_KEY = """
    SELECT entity, key_value, count(*) - count(load_id) AS stored_rows,
        count(load_id) AS load_rows, min(load_id) AS first_load_id
    FROM (
        SELECT 'users' AS entity, uuid::VARCHAR AS key_value, load_id FROM user_loads
        UNION ALL SELECT 'users', uuid::VARCHAR, NULL FROM broker_users
        UNION ALL SELECT 'logins', nullif(login, ''), load_id FROM login_loads
        UNION ALL SELECT 'logins', nullif(login, ''), NULL FROM broker_logins
    )
    GROUP BY 1, 2 HAVING count(*) > 1 OR key_value IS NULL
"""

CHECK_FOREIGN_KEY = f"""
    SELECT source_table, load_id, content AS missing_key
    FROM {INCOMING_VALUES}
    ANTI JOIN (
        SELECT 'user_uid' AS column_name, uuid::VARCHAR AS content FROM broker_users
        UNION ALL SELECT 'user_uid', uuid::VARCHAR FROM user_loads
        UNION ALL SELECT 'login', login FROM broker_logins
        UNION ALL SELECT 'login', login FROM login_loads
    ) USING (column_name, content)
    WHERE content IS NOT NULL
        AND column_name = if(source_table = 'login_loads', 'user_uid', 'login')
"""

CHECK_ACTIVITY_BEFORE_REGISTRATION = """
    SELECT uuid, count(operation_date) AS early_operations, count(order_close_date) AS early_trades,
        min(coalesce(operation_date, order_close_date)) AS earliest_activity,
        date_sub('second', earliest_activity, registration_date) AS seconds_early
    FROM (FROM broker_operations UNION ALL BY NAME FROM broker_trades)
    JOIN broker_logins USING (login) JOIN broker_users ON uuid = user_uid
    WHERE coalesce(operation_date, order_close_date) < registration_date
    GROUP BY uuid, registration_date
"""

CHECK_REPEATED_IDS = f"""
    SELECT adapterid, id, count(*) AS row_count,
        count(DISTINCT (client_id, account_number, transaction_date, amount)) AS variants,
        {cast_money("sum(amount)")} AS total_amount
    FROM {ALL_TRANSACTIONS} GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_DOUBLE_POSTINGS = f"""
    SELECT client_id, account_number, transaction_date::DATE AS transaction_day, amount,
        count(DISTINCT id) AS id_count, min(id) AS first_id, max(id) AS last_id,
        {cast_money("amount * (id_count - 1)")} AS excess_amount
    FROM bank_transactions GROUP BY 1, 2, 3, 4 HAVING id_count > 1
"""

CHECK_FINGERPRINT_COLLISIONS = f"""
    SELECT {FINGERPRINT} AS hash_val, count(DISTINCT (client_id, account_number)) AS parties,
        count(*) AS row_count, min(client_id) AS min_client_id, max(client_id) AS max_client_id
    FROM {ALL_TRANSACTIONS} GROUP BY 1 HAVING parties > 1
"""

CHECK_RESENT_FILES = """
    SELECT file_name,
        first_value(file_name) OVER (PARTITION BY content ORDER BY arrival, file_name)
            AS original_file,
        len(content) AS data_lines
    FROM (SELECT file_name, min(delivered_at) AS arrival,
              list(line_text ORDER BY line_no) FILTER (line_no <> 1) AS content
          FROM statement_lines GROUP BY file_name)
    WHERE len(content) > 0 QUALIFY file_name <> original_file
"""
