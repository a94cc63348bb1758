"""DuckDB SQL ground-truth queries for :mod:`tallyhouse.plans.estimates`."""

from tallyhouse.plans.common_sql import (
    DEPOSITS,
    ALL_TRANSACTIONS,
    TRADES,
    USER_FIRST_EVENTS,
)

APPROX_HEAVY_LOGINS = """
    SELECT login, count(*) AS trade_count FROM broker_trades
    GROUP BY login QUALIFY trade_count * 500 >= sum(count(*)) OVER ()
"""

EXACT_ACTIVE_TRADERS = f"""
    WITH days AS (
        SELECT order_close_date::DATE AS active_day, user_uid, count(*) AS trades
        FROM {TRADES} GROUP BY ALL
    )
    SELECT trade_day, sum(trades) FILTER (active_day = trade_day)::BIGINT AS trade_count,
        count(*) FILTER (active_day = trade_day) AS daily_traders,
        count(DISTINCT user_uid) AS trailing_traders
    FROM (SELECT DISTINCT active_day AS trade_day FROM days)
    JOIN days ON active_day BETWEEN trade_day - 89 AND trade_day GROUP BY trade_day
"""

SORTED_DEPOSIT_AMOUNTS = f"""
    SELECT country, list(amount ORDER BY amount) AS amounts
    FROM {DEPOSITS} JOIN broker_users ON uuid = user_uid GROUP BY country
"""

EXACT_SOURCE_OVERLAP = f"""
    SELECT source_a, source_b, count(id) FILTER (source_a IN sources) AS ids_a,
        count(id) FILTER (source_b IN sources) AS ids_b,
        count(id) FILTER (source_a IN sources AND source_b IN sources) AS ids_shared
    FROM (VALUES (1, 2), (1, 3), (2, 3)) pairs(source_a, source_b)
    LEFT JOIN (
        SELECT id, list(DISTINCT adapterid) AS sources
        FROM (SELECT adapterid, id FROM {ALL_TRANSACTIONS} UNION ALL SELECT 3, id FROM gateway_messages)
        GROUP BY id
    ) ON true
    GROUP BY ALL
"""

FIRST_DEPOSIT_OUTCOMES = f"""
    SELECT uuid, registration_date < '2024-12-01' AS is_training,
        (deposit_at <= registration_date + INTERVAL 30 DAY) IS TRUE AS converted
    FROM {USER_FIRST_EVENTS}
    WHERE (deposit_at <= registration_date + INTERVAL 24 HOUR) IS NOT TRUE
        AND (is_training OR registration_date::DATE BETWEEN '2025-01-01' AND '2025-02-28')
"""

DEPOSIT_VALUE_OUTCOMES = f"""
    SELECT uuid, opened_at < '2024-07-01' AS is_training, sum(amount) AS actual_amount
    FROM (SELECT *, min(operation_date) OVER (PARTITION BY user_uid) AS opened_at
          FROM {DEPOSITS} WHERE amount > 0)
    JOIN broker_users ON uuid = user_uid
    WHERE operation_date < opened_at + INTERVAL 90 DAY
        AND (is_training OR opened_at::DATE BETWEEN '2024-10-01' AND '2024-12-31')
    GROUP BY ALL
"""

DEPOSITOR_MEASURES = f"""
    SELECT user_uid, count(*) AS deposit_count, sum(amount) AS total_amount,
        (SELECT count(*) FROM {TRADES} t WHERE t.user_uid = d.user_uid) AS trade_count
    FROM {DEPOSITS} d WHERE amount > 0 GROUP BY user_uid
"""

PAYMENTS_TO_MATCH = """
    SELECT DISTINCT message_id, id AS stated_id,
        (id IN (SELECT id FROM bank_transactions)) IS TRUE AS is_checkable
    FROM gateway_messages
    WHERE message_type = 'payment' AND received_at >= '2025-01-01'
        AND COLUMNS(* EXCLUDE (id)) IS NOT NULL
"""
