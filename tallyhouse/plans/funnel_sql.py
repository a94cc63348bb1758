"""DuckDB SQL reference queries for :mod:`tallyhouse.plans.funnel`."""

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

SEQUENCE_GAP = """date_sub('second', deposit_at, (
    SELECT min(moment) FROM (VALUES (registration_date, 1), (trade_at, 3)) stages(moment, stage)
    WHERE (moment, stage) > (deposit_at, 2)
))"""

_SEQUENCE_GAPS = f"""(
    SELECT uuid, country, {SEQUENCE_GAP} AS gap
    FROM broker_users
    JOIN (SELECT user_uid AS uuid, min(operation_date) AS deposit_at
          FROM {DEPOSITS} WHERE operation_date > {CUTOFF} GROUP BY 1) USING (uuid)
    JOIN (SELECT user_uid AS uuid, min(order_close_date) AS trade_at
          FROM {TRADES} WHERE order_close_date > {CUTOFF} GROUP BY 1) USING (uuid)
    WHERE registration_date > {CUTOFF}
)"""

_FIRST_TOUCH_GAPS = f"""(
    SELECT uuid, country, gap FROM {USER_GAPS}
    WHERE registration_date > {CUTOFF} AND gap IS NOT NULL
)"""


def _duration_report(gaps_sql: str) -> str:
    return f"""
        SELECT country, {duration_text(truncated_mean("gap"))} AS avg_diff
        FROM {gaps_sql} GROUP BY country ORDER BY count(*) DESC, country
    """


FUNNEL_SEQUENCE = _duration_report(_SEQUENCE_GAPS)

FUNNEL_FIRST_TOUCH = _duration_report(_FIRST_TOUCH_GAPS)

FUNNEL_TWO_TRANSITIONS = f"""
    SELECT country, count(*) AS depositors, count(trade_at) AS traders,
        {truncated_mean("date_sub('second', registration_date, deposit_at)")} AS avg_to_deposit_seconds,
        {truncated_mean("gap")} AS avg_to_trade_seconds
    FROM {USER_GAPS} WHERE registration_date > {CUTOFF} AND deposit_at IS NOT NULL
    GROUP BY country ORDER BY depositors DESC, country
"""

FUNNEL_VARIANT_DIFFERENCES = f"""
    SELECT touch.uuid, touch.country, seq.uuid IS NOT NULL AS in_sequence,
        seq.gap AS sequence_gap, touch.gap AS first_touch_gap
    FROM {_FIRST_TOUCH_GAPS} touch LEFT JOIN {_SEQUENCE_GAPS} seq ON seq.uuid = touch.uuid
    WHERE seq.gap IS DISTINCT FROM touch.gap
"""

FUNNEL_GAP_PERCENTILES = f"""
    SELECT country, n AS number_of_customers, gaps[(50 * n + 99) // 100] AS p50_seconds,
        gaps[(90 * n + 99) // 100] AS p90_seconds, gaps[(99 * n + 99) // 100] AS p99_seconds
    FROM (SELECT country, count(*) AS n, list(gap ORDER BY gap) AS gaps
          FROM {_FIRST_TOUCH_GAPS} GROUP BY country)
"""

FUNNEL_DAILY_BACKFILL = f"""
    SELECT moment::DATE AS as_of, country, count(*) AS number_of_customers,
        {truncated_mean("gap")} AS avg_diff_seconds
    FROM generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) s(moment)
    JOIN {USER_GAPS} ON registration_date > moment - INTERVAL 90 DAY
        AND registration_date < moment AND deposit_at < moment AND trade_at < moment
    GROUP BY ALL
"""

USER_MILESTONES = f"""
    SELECT uuid, country, registration_date, deposit_at AS first_deposit_at,
        (SELECT {cast_money("sum(amount)")} FROM {DEPOSITS}
         WHERE user_uid = uuid AND operation_date = deposit_at) AS first_deposit_amount,
        trade_at AS first_trade_at,
        CASE WHEN deposit_at IS NOT NULL THEN if(trade_at IS NULL, 'funded', 'traded')
            WHEN uuid IN (SELECT user_uid FROM broker_logins WHERE account_type <> 'demo')
                THEN 'real_account'
            WHEN uuid IN (SELECT user_uid FROM broker_logins) THEN 'demo_only'
            ELSE 'registered' END AS stage
    FROM {USER_FIRST_EVENTS}
"""

FUNNEL_COHORT_CONVERSION = f"""
    WITH funded AS (
        SELECT *, (SELECT min(operation_date) FROM {DEPOSITS}
                   WHERE user_uid = uuid AND operation_date >= registration_date) AS deposit_at
        FROM broker_users
    ), stages AS (
        SELECT *,
            uuid IN (SELECT user_uid FROM broker_logins WHERE account_type <> 'demo') AS has_real,
            EXISTS (FROM {TRADES} WHERE user_uid = uuid AND order_close_date >= deposit_at) AS done
        FROM funded
    )
    SELECT country, date_trunc('month', registration_date)::DATE AS cohort_month,
        count(*) AS registered, count(*) FILTER (has_real) AS with_real_account,
        count(deposit_at) AS deposited, count(*) FILTER (done) AS traded,
        avg(done::INT) AS conversion_rate
    FROM stages GROUP BY 1, 2
"""

DEMO_TO_REAL_CONVERSION = f"""
    SELECT country, count(*) AS demo_starters, count(deposit_at) AS converted,
        {truncated_mean("date_sub('second', demo_at, deposit_at)")} AS avg_seconds_to_deposit
    FROM {USER_FIRST_EVENTS}
    JOIN (SELECT user_uid AS uuid, min(order_close_date) AS demo_at
          FROM broker_trades JOIN broker_logins USING (login)
          WHERE account_type = 'demo' GROUP BY 1) USING (uuid)
    WHERE (deposit_at <= demo_at) IS NOT TRUE
    GROUP BY country
"""

TIME_TO_DEPOSIT_CURVE = f"""
    WITH waits AS (
        SELECT country, (deposit_at < '2025-04-01') IS TRUE AS paid,
            greatest(0, date_sub('day', registration_date, least(deposit_at, '2025-04-01'))) AS days
        FROM {USER_FIRST_EVENTS} WHERE registration_date < '2025-04-01'
    ), steps AS (
        SELECT country, days::INT AS day_no,
            (SELECT count(*) FROM waits w
             WHERE w.country = s.country AND w.days >= s.days) AS at_risk,
            deposited
        FROM (SELECT country, days, count(*) AS deposited FROM waits WHERE paid GROUP BY ALL) s
    )
    SELECT *, product(1 - deposited / at_risk) OVER (PARTITION BY country ORDER BY day_no)
        AS share_waiting
    FROM steps
"""

TRADING_RETENTION = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
        FROM (SELECT user_uid, date_trunc('month', min(operation_date))::DATE AS cohort_month
              FROM {DEPOSITS} GROUP BY user_uid)
    )
    SELECT cohort_month, date_diff('month', cohort_month, order_close_date)::INT AS month_no,
        cohort_users, count(DISTINCT user_uid) AS active_users,
        count(DISTINCT user_uid) / cohort_users AS retention
    FROM members JOIN {TRADES} USING (user_uid)
    WHERE order_close_date >= cohort_month GROUP BY 1, 2, 3
"""

DEPOSIT_TO_NEXT_TRADE = f"""
    SELECT d.*, order_close_date AS next_trade_at,
        date_sub('second', operation_date, order_close_date) AS wait_seconds
    FROM {DEPOSITS} d ASOF LEFT JOIN {TRADES} t
        ON d.user_uid = t.user_uid AND operation_date <= order_close_date
"""

TRADING_SESSIONS = """
    WITH marked AS (
        SELECT *, (order_close_date > lag(order_close_date)
            OVER (PARTITION BY login ORDER BY order_close_date) + INTERVAL 30 MINUTE) AS opens
        FROM broker_trades
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY login ORDER BY order_close_date) AS run
        FROM marked
    )
    SELECT login, min(order_close_date) AS session_start, max(order_close_date) AS session_end,
        count(*) AS trade_count
    FROM numbered GROUP BY login, run
"""
