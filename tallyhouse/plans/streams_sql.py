"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.plans.streams`."""

from tallyhouse.plans.common_sql import (
    CUTOFF,
    DEPOSITS,
    FIELDS,
    FINGERPRINT,
    PAYMENTS,
    ALL_TRANSACTIONS,
    RECORDS,
    TOTALS_KEY,
    USER_GAPS,
    match,
    cast_money,
    truncated_mean,
)
from tallyhouse.plans.deposits_sql import FIRST_DEPOSITS
from tallyhouse.plans.loading_sql import with_row_violations

JUDGED_OPERATIONS = f"""(
    SELECT *, coalesce(fault, if(login IN (SELECT login FROM broker_logins), 'loaded', 'orphan'))
        AS verdict
    FROM {with_row_violations("operation_loads")}
)"""

STREAM_STAGE_STATEMENTS = f"""
    SELECT file_name, line_no, 2::BIGINT AS adapterid, {FIELDS}, {FINGERPRINT} AS hash_val
    FROM {RECORDS}
"""

STREAM_VALIDATE_OPERATIONS = f"""
    SELECT load_id, verdict,
        if(verdict = 'loaded', try_cast(operation_date AS TIMESTAMP), NULL) AS operation_date,
        if(verdict = 'loaded', try_cast(amount AS DECIMAL(10, 4)), NULL) AS amount
    FROM {JUDGED_OPERATIONS}
"""

STREAM_CLIENT_TOTALS = f"""
    SELECT {TOTALS_KEY}, count(*) AS row_count, {cast_money("sum(amount)")} AS total_amount
    FROM {ALL_TRANSACTIONS} GROUP BY ALL
"""

STREAM_GATEWAY_DAILY_VOLUME = f"""
    SELECT transaction_date::DATE AS transaction_day,
        count(*) FILTER (NOT late) AS on_time_messages,
        {cast_money("sum(if(late, 0, amount))")} AS on_time_amount,
        count(*) FILTER (late) AS late_messages, {cast_money("sum(if(late, amount, 0))")} AS late_amount
    FROM (SELECT DISTINCT *, received_at > transaction_date + INTERVAL 72 HOUR AS late
          FROM gateway_messages)
    WHERE message_type = 'payment' AND transaction_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1
"""

STREAM_DEPOSIT_SEGMENTS = f"""
    SELECT user_uid, count(*) AS deposit_count, {cast_money("sum(amount)")} AS total_amount,
        max(operation_date) AS last_deposit_at, sum(amount - 1000) >= 0 AS high_average
    FROM {DEPOSITS} GROUP BY user_uid
"""

STREAM_FIRST_DEPOSITS = FIRST_DEPOSITS

STREAM_FUNNEL = f"""
    SELECT country, count(*) AS registered, count(deposit_at) AS deposited,
        count(gap) AS completed, {truncated_mean("gap")} AS avg_diff_seconds
    FROM {USER_GAPS} WHERE registration_date > {CUTOFF} GROUP BY country
"""

STREAM_RECONCILE = (
    f"SELECT a.*, message_id FROM bank_transactions a JOIN {PAYMENTS} b ON {match()}"
)

STREAM_UNCONFIRMED_ALERTS = """
    SELECT * FROM (
        SELECT DISTINCT *, transaction_date + INTERVAL 72 HOUR AS deadline FROM bank_transactions
    ) a
    WHERE deadline < (SELECT max(received_at) FROM gateway_messages)
        AND NOT EXISTS (FROM gateway_messages b WHERE a.id = b.id AND received_at <= deadline)
"""
