"""DuckDB SQL reference queries for :mod:`tallyhouse.plans.deposits`."""

from tallyhouse.plans.common_sql import (
    CUTOFF,
    DEPOSITS,
    USER_FIRST_EVENTS,
    cast_money,
    truncated_mean,
)

RANKED = f"""(
    SELECT *, dense_rank() OVER (PARTITION BY user_uid ORDER BY operation_date)::INT AS rn
    FROM {DEPOSITS} QUALIFY rn <= 3
)"""

_MOVEMENTS = """(
    SELECT *, if(operation_type = 'deposit', amount, -amount) AS signed
    FROM broker_operations JOIN broker_logins USING (login)
    WHERE account_type <> 'demo' AND operation_type IN ('deposit', 'withdrawal')
)"""

DEPOSIT_SEGMENTS = f"""
    SELECT country, count(*) AS number_of_customers,
        count(*) FILTER (surplus >= 0) AS number_of_customers_with_1000
    FROM (SELECT *, (SELECT sum(amount - 1000) FROM {DEPOSITS} WHERE user_uid = uuid) AS surplus
          FROM broker_users)
    GROUP BY country
"""

DEPOSIT_SEGMENT_CHANGES = f"""
    WITH states AS (
        SELECT user_uid, month_start, count(*) AS deposits_so_far, sum(amount) AS paid,
            sum(amount - 1000) >= 0 AS is_in,
            (sum(amount - 1000) FILTER (operation_date < month_start) >= 0) IS TRUE AS was_in
        FROM (SELECT DISTINCT user_uid, date_trunc('month', operation_date)::DATE AS month_start
              FROM {DEPOSITS})
        JOIN {DEPOSITS} USING (user_uid)
        WHERE operation_date < month_start + INTERVAL 1 MONTH GROUP BY 1, 2
    )
    SELECT user_uid, month_start, if(is_in, 'entered', 'left') AS movement, deposits_so_far,
        {cast_money("paid")} AS amount_so_far
    FROM states WHERE is_in <> was_in
"""

FIRST_DEPOSITS = f"SELECT user_uid, login, operation_date, rn FROM {RANKED}"

REDEPOSIT_LADDER = f"""
    WITH steps AS (
        SELECT user_uid, rn, operation_date, sum(amount) AS paid FROM {RANKED} GROUP BY ALL
    )
    SELECT country, s.rn, count(*) AS customers, {cast_money("sum(s.paid)")} AS total_amount,
        {truncated_mean("date_sub('second', p.operation_date, s.operation_date)")} AS avg_gap_seconds
    FROM steps s JOIN broker_users ON uuid = s.user_uid
    LEFT JOIN steps p ON p.user_uid = s.user_uid AND p.rn = s.rn - 1
    GROUP BY 1, 2
"""

TOP_DEPOSITORS = f"""
    SELECT country, uuid, count(*) AS deposit_count, {cast_money("sum(amount)")} AS total_amount,
        rank() OVER (PARTITION BY country ORDER BY sum(amount) DESC)::INT AS country_rank,
        sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY country) AS share
    FROM {DEPOSITS} JOIN broker_users ON uuid = user_uid
    WHERE amount > 0 AND operation_date > {CUTOFF}
    GROUP BY country, uuid QUALIFY country_rank <= 10
"""

NET_DEPOSITS_BY_COUNTRY = f"""
    SELECT country, date_trunc('month', operation_date)::DATE AS month_start,
        {cast_money("sum(if(operation_type = 'deposit', amount, 0))")} AS deposited,
        {cast_money("sum(if(operation_type = 'withdrawal', amount, 0))")} AS withdrawn,
        {cast_money("sum(signed)")} AS net_amount,
        count(DISTINCT uuid) FILTER (operation_type = 'deposit') AS depositors,
        count(DISTINCT uuid) FILTER (operation_date = deposit_at) AS new_depositors
    FROM {_MOVEMENTS} JOIN {USER_FIRST_EVENTS} ON uuid = user_uid GROUP BY 1, 2
"""

ACCOUNT_RUNNING_NET = f"""
    SELECT login, operation_date, {cast_money("sum(signed)")} AS net_change,
        {cast_money("sum(sum(signed)) OVER (PARTITION BY login ORDER BY operation_date)")} AS running_net
    FROM {_MOVEMENTS} GROUP BY login, operation_date
"""
