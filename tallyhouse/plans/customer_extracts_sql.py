"""DuckDB SQL reference queries for :mod:`tallyhouse.plans.customer_extracts`."""

from tallyhouse.plans.common_sql import (
    CUTOFF,
    DEPOSITS,
    TRADES,
    USER_FIRST_EVENTS,
    USER_GAPS,
    duration_text,
    cast_money,
    truncated_mean,
)
from tallyhouse.plans.deposits_sql import FIRST_DEPOSITS, RANKED
from tallyhouse.plans.funnel_sql import SEQUENCE_GAP
from tallyhouse.plans.quality_sql import INCOMING_VALUES

_MILESTONES = f"""(
    FROM (SELECT uuid, unnest([1, 2, 3]) AS stage,
              unnest([registration_date, deposit_at, trade_at]) AS reached_at
          FROM {USER_FIRST_EVENTS})
    WHERE reached_at IS NOT NULL
)"""

REGISTRATIONS = (
    "SELECT uuid, 1 AS stage, registration_date AS reached_at FROM broker_users"
)

RECENT_USERS = f"SELECT * FROM broker_users WHERE registration_date > {CUTOFF}"

USERS_WITH_REAL_ACCOUNT = """
    SELECT * FROM broker_users
    WHERE EXISTS (FROM broker_logins WHERE user_uid = uuid AND account_type <> 'demo')
"""

COUNTRIES_BY_SIZE = """
    SELECT country FROM broker_users GROUP BY country ORDER BY count(*) DESC, country
"""

OWNED_OPERATIONS = """
    SELECT login, operation_type, operation_date, amount, user_uid, account_type
    FROM broker_operations JOIN broker_logins USING (login)
"""

REAL_DEPOSITS = f"SELECT * FROM {DEPOSITS}"

EARLIEST_DEPOSIT = f"{REAL_DEPOSITS} ORDER BY operation_date, login, amount LIMIT 1"

RANKED_DEPOSIT_TIMES = f"""
    SELECT login, operation_date, count(*) AS copies, {cast_money("sum(amount)")} AS amount, rn, user_uid
    FROM {RANKED} GROUP BY ALL
"""

SECOND_DEPOSITS = f"{FIRST_DEPOSITS} WHERE rn = 2"

HIGH_AVERAGE_DEPOSITORS = f"""
    SELECT user_uid FROM {DEPOSITS} GROUP BY user_uid HAVING sum(amount - 1000) >= 0
"""

USERS_AND_FIRST_DEPOSITS = f"SELECT * EXCLUDE (trade_at) FROM {USER_FIRST_EVENTS}"

FUNDED_BY_COUNTRY = f"""
    SELECT country, count(*) AS users, count(deposit_at) AS funded FROM {USER_FIRST_EVENTS} GROUP BY 1
"""

USER_DEPOSIT_TOTALS = f"""
    SELECT uuid, count(amount) AS deposit_count, {cast_money("coalesce(sum(amount), 0)")} AS total_amount
    FROM broker_users LEFT JOIN {DEPOSITS} ON user_uid = uuid GROUP BY uuid
"""

IDLE_FUNDED_ACCOUNTS = f"""
    SELECT user_uid, login, {cast_money("sum(amount)")} AS deposited FROM {DEPOSITS}
    WHERE login NOT IN (SELECT login FROM broker_trades) GROUP BY ALL
"""

FIRST_TRADES = f"""
    SELECT DISTINCT ON (user_uid) user_uid, login, order_close_date AS trade_at
    FROM {TRADES} ORDER BY user_uid, order_close_date, login
"""

DAILY_TRADE_COUNTS = """
    SELECT order_close_date::DATE::TIMESTAMP AS day_start, count(*) AS trade_count
    FROM broker_trades GROUP BY 1
"""

STAGES_REACHED = f"""
    SELECT uuid, stage, list_count([registration_date, deposit_at, trade_at]) AS stages_reached
    FROM {_MILESTONES} JOIN {USER_FIRST_EVENTS} USING (uuid)
"""

NEXT_MILESTONES = f"""
    WITH milestones AS MATERIALIZED {_MILESTONES}
    SELECT *, (SELECT min(n.reached_at) FROM milestones n WHERE n.uuid = m.uuid
               AND (n.reached_at, n.stage) > (m.reached_at, m.stage)) AS next_at
    FROM milestones m
"""

COMPLETED_USERS = f"SELECT * EXCLUDE (gap) FROM {USER_GAPS} WHERE gap IS NOT NULL"

ALL_TIME_SEQUENCE_GAPS = f"""
    SELECT country, count(*) AS number_of_customers, {truncated_mean("gap")} AS avg_diff_seconds
    FROM (SELECT country, {SEQUENCE_GAP} AS gap FROM ({COMPLETED_USERS})) GROUP BY country
"""

USER_GAP_TEXTS = f"""
    SELECT uuid, {duration_text("g.gap")} AS gap FROM {USER_GAPS} g WHERE g.gap IS NOT NULL
"""

USER_GAP_DAYS = f"""
    SELECT uuid, gap // 86400 AS whole_days, gap % 86400 AS seconds_over,
        floor(gap / 86400)::BIGINT AS day_bucket
    FROM {USER_GAPS} WHERE gap IS NOT NULL
"""

OFFERED_TRADE_TIMES = f"""
    SELECT load_id, order_close_date,
        if(problem IS NULL, try_cast(content AS TIMESTAMP), NULL) AS closed_at
    FROM trade_loads JOIN {INCOMING_VALUES} USING (load_id) WHERE column_name = 'order_close_date'
"""
