"""DuckDB SQL reference queries for :mod:`tallyhouse.plans.loading`."""

from tallyhouse.plans.deposits_sql import DEPOSIT_SEGMENTS, FIRST_DEPOSITS
from tallyhouse.plans.funnel_sql import FUNNEL_FIRST_TOUCH, FUNNEL_SEQUENCE
from tallyhouse.plans.quality_sql import INCOMING_VALUES


def with_row_violations(table: str) -> str:
    """Build a subquery that adds a ``fault`` column of row-level violations to ``table``."""
    return f"""(
        FROM {table} JOIN (
            SELECT load_id, CASE WHEN bool_or(content IS NULL) THEN 'missing'
                WHEN bool_or(problem = 'format') THEN 'bad_date'
                WHEN count(problem) > 0 THEN 'too_wide'
                WHEN bool_or(is_refused) THEN 'bad_value' END AS fault
            FROM {INCOMING_VALUES} WHERE source_table = '{table}' GROUP BY load_id
        ) USING (load_id)
    )"""


_ORPHAN_OR_LOADED = "if(login IN (SELECT login FROM loaded_logins), 'loaded', 'orphan')"

_LOAD = f"""
    judged_users AS MATERIALIZED (
        SELECT *, coalesce(fault, if(
            uuid IN (SELECT uuid FROM broker_users)
            OR row_number() OVER (PARTITION BY uuid, fault ORDER BY load_id) > 1,
            'duplicate_key', 'loaded')) AS verdict
        FROM {with_row_violations("user_loads")}
    ), loaded_users AS MATERIALIZED (
        FROM broker_users UNION ALL SELECT uuid, registration_date::TIMESTAMP, country
        FROM judged_users WHERE verdict = 'loaded'
    ), judged_logins AS MATERIALIZED (
        SELECT *, coalesce(refusal, if(
            login IN (SELECT login FROM broker_logins)
            OR row_number() OVER (PARTITION BY login, refusal ORDER BY load_id) > 1,
            'duplicate_key', 'loaded')) AS verdict
        FROM (SELECT *, coalesce(
                  fault, if(user_uid IN (SELECT uuid FROM loaded_users), NULL, 'orphan')) AS refusal
              FROM {with_row_violations("login_loads")})
    ), loaded_logins AS MATERIALIZED (
        FROM broker_logins UNION ALL SELECT login, user_uid, account_type
        FROM judged_logins WHERE verdict = 'loaded'
    ), judged_operations AS MATERIALIZED (
        SELECT *, coalesce(fault, {_ORPHAN_OR_LOADED}) AS verdict
        FROM {with_row_violations("operation_loads")}
    ), loaded_operations AS MATERIALIZED (
        FROM broker_operations UNION ALL
        SELECT operation_type, operation_date::TIMESTAMP, login, amount::DECIMAL(10, 4)
        FROM judged_operations WHERE verdict = 'loaded'
    ), judged_trades AS MATERIALIZED (
        SELECT *, coalesce(fault, {_ORPHAN_OR_LOADED}) AS verdict FROM {with_row_violations("trade_loads")}
    ), loaded_trades AS MATERIALIZED (
        FROM broker_trades UNION ALL SELECT login, order_close_date::TIMESTAMP
        FROM judged_trades WHERE verdict = 'loaded'
    )
"""


def _on_loaded_tables(report_sql: str) -> str:
    return f"({report_sql.replace('broker_', 'loaded_')})"


BROKERAGE_LOAD = f"""
    WITH {_LOAD}
    SELECT 'user_loads' AS source_table, load_id, verdict FROM judged_users
    UNION ALL SELECT 'login_loads', load_id, verdict FROM judged_logins
    UNION ALL SELECT 'operation_loads', load_id, verdict FROM judged_operations
    UNION ALL SELECT 'trade_loads', load_id, verdict FROM judged_trades
"""

BROKERAGE_REPORT_RUN = f"""
    WITH {_LOAD}
    SELECT segments.*, seq.avg_diff AS sequence_avg_diff, touch.avg_diff AS first_touch_avg_diff,
        coalesce(deposits, 0) AS first_deposit_rows
    FROM {_on_loaded_tables(DEPOSIT_SEGMENTS)} segments
    LEFT JOIN {_on_loaded_tables(FUNNEL_SEQUENCE)} seq USING (country)
    LEFT JOIN {_on_loaded_tables(FUNNEL_FIRST_TOUCH)} touch USING (country)
    LEFT JOIN (SELECT country, count(*) AS deposits
               FROM {_on_loaded_tables(FIRST_DEPOSITS)} JOIN loaded_users ON uuid = user_uid
               GROUP BY country) USING (country)
"""

USERS_UPSERT = f"""
    WITH latest AS (
        SELECT uuid, try_cast(registration_date AS TIMESTAMP) AS registration_date, country
        FROM {with_row_violations("user_loads")} WHERE fault IS NULL
        QUALIFY load_id = max(load_id) OVER (PARTITION BY uuid)
    ), merged AS (FROM latest UNION ALL FROM broker_users ANTI JOIN latest USING (uuid))
    SELECT m.*, CASE WHEN u.uuid IS NULL THEN 'inserted'
        WHEN m.registration_date = u.registration_date AND m.country = u.country THEN 'unchanged'
        ELSE 'updated' END AS outcome
    FROM merged m LEFT JOIN broker_users u ON u.uuid = m.uuid
"""
