"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.plans.reconciliation`."""

from string import ascii_lowercase, ascii_uppercase

from tallyhouse.plans.common_sql import (
    COMPLETE_MESSAGES,
    DELIVERY_BATCH,
    FIELDS,
    PAYMENTS,
    ALL_TRANSACTIONS,
    RECORDS,
    SAME_CONTENT,
    amounts_within_tolerance,
    match,
    cast_money,
    tolerance_pairs_sql,
)
from tallyhouse.plans.staging_sql import STAGE_TABLE_CONSTRAINTS

# Ledger and statement rows, flagged by whether they have a match in the other source.
FLAGGED = f"""(
    WITH pooled AS MATERIALIZED {ALL_TRANSACTIONS}
    SELECT *, EXISTS (FROM pooled b WHERE a.adapterid <> b.adapterid AND {match()}) AS has_match
    FROM pooled a
)"""

RECON_JOB = f"SELECT a.* FROM bank_transactions a JOIN {RECORDS} b ON {match()}"

RECON_JOB_MANY_SOURCES = f"""
    WITH staged AS MATERIALIZED (
        SELECT adapterid, {FIELDS} FROM ({STAGE_TABLE_CONSTRAINTS}) WHERE verdict = 'staged'
        UNION ALL SELECT 2, {FIELDS} FROM {RECORDS}
    )
    SELECT a.* EXCLUDE (adapterid), b.adapterid AS confirmed_by, (b.adapterid - 1)::INT AS run_no
    FROM staged a JOIN staged b ON a.adapterid = 1 AND b.adapterid > 1 AND {match()}
    QUALIFY run_no = min(run_no) OVER (PARTITION BY a.id)
"""

RECON_CLEAN_RESTART = f"""
    SELECT a.*, count(*) AS rows_before, count(*) FILTER ({SAME_CONTENT}) AS rows_after
    FROM bank_transactions a JOIN {RECORDS} b ON {match()} GROUP BY ALL
"""

RECON_STATUS_HISTORY = f"""
    WITH versions AS (
        FROM {COMPLETE_MESSAGES} WHERE message_type IN ('payment', 'correction')
        QUALIFY row_number() OVER (PARTITION BY id, received_at ORDER BY message_id DESC) = 1
    ), changes AS (
        SELECT a.*, received_at, message_id, if({match()}, 'confirmed', 'disputed') AS status
        FROM (SELECT DISTINCT * FROM bank_transactions) a JOIN versions b ON a.id = b.id
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY a ORDER BY received_at)
    )
    SELECT {FIELDS}, received_at AS valid_from,
        lead(received_at) OVER (PARTITION BY {FIELDS} ORDER BY received_at) AS valid_to,
        status, message_id
    FROM changes
"""

BANK_REPORT_RUN = f"""
    SELECT client_id, count(*) AS staged_rows, coalesce(min(pairs), 0) AS reconciled_rows,
        {cast_money("coalesce(min(paired), 0)")} AS reconciled_amount,
        count(*) FILTER (adapterid = 1 AND NOT has_match) AS bank_breaks,
        count(*) FILTER (adapterid = 2 AND NOT has_match) AS statement_breaks,
        count(DISTINCT strftime(transaction_date, '%d %m')) AS published_items,
        {cast_money("sum(amount)")} AS published_amount
    FROM {FLAGGED} LEFT JOIN (
        SELECT client_id, count(*) AS pairs, sum(amount) AS paired FROM ({RECON_JOB}) GROUP BY ALL
    ) USING (client_id)
    GROUP BY client_id
"""

RECON_RERUN = f"""
    SELECT a.*, if({SAME_CONTENT}, 1, 2) AS run_no
    FROM bank_transactions a JOIN {RECORDS} b ON {match()}
    QUALIFY run_no = min(run_no) OVER (PARTITION BY a.id)
"""

RECON_INCREMENTAL = f"""
    SELECT {FIELDS}, {DELIVERY_BATCH} AS closed_in, delivered_at AS confirmed_at
    FROM (SELECT *, (SELECT min(b.delivered_at) FROM {RECORDS} b WHERE {match()}) AS delivered_at
          FROM bank_transactions a)
"""

RECONCILE_MANY_SOURCES = f"""
    SELECT a.*, confirmed_by FROM bank_transactions a JOIN (
        SELECT 2::BIGINT AS confirmed_by, {FIELDS} FROM {RECORDS}
        UNION ALL SELECT 3, {FIELDS} FROM {COMPLETE_MESSAGES}
    ) b ON {match()}
"""

RECON_TOLERANCE_PAIRS = tolerance_pairs_sql(RECORDS, "statement_amount")

_NORMALIZED_ACCOUNT = (
    f"translate({{}}.account_number, '{ascii_lowercase} -', '{ascii_uppercase}')"
)

RECON_FIELD_TOLERANCES = f"""
    WITH pairs AS (
        SELECT a.*, message_id,
            date_sub('second', a.transaction_date, b.transaction_date) AS seconds_apart,
            {_NORMALIZED_ACCOUNT.format("a")} AS x, {_NORMALIZED_ACCOUNT.format("b")} AS y,
            {cast_money("b.amount - a.amount")} AS amount_diff
        FROM (SELECT DISTINCT * FROM bank_transactions) a JOIN {PAYMENTS} b USING (id, client_id)
        WHERE abs(seconds_apart) <= 86400 AND {amounts_within_tolerance("a.amount", "b.amount")}
    )
    SELECT {FIELDS}, message_id, seconds_apart, (x <> y)::INT AS account_edits, amount_diff
    FROM pairs
    WHERE x = y OR list_bool_or([
        left(x, i) = left(y, i) AND (
            substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2))
            OR substr(x, i + 1) = substr(y, i + 2))
        FOR i IN range(length(x) + 1)
    ])
"""

RECON_BREAKS = f"""
    WITH flagged AS MATERIALIZED {FLAGGED}
    SELECT adapterid, {FIELDS}, ['missing', 'party', 'date', 'amount'][coalesce((
        SELECT max(CASE WHEN a.client_id <> b.client_id OR a.account_number <> b.account_number
            THEN 2 WHEN a.transaction_date::DATE <> b.transaction_date::DATE THEN 3 ELSE 4 END)
        FROM flagged b WHERE a.id = b.id AND a.adapterid <> b.adapterid
    ), 1)] AS reason
    FROM flagged a WHERE NOT has_match
"""

RECON_DAILY_CONTROL = f"""
    SELECT adapterid, transaction_date::DATE AS transaction_day,
        count(*) AS total_rows, {cast_money("sum(amount)")} AS total_amount,
        count(*) FILTER (has_match) AS matched_rows,
        {cast_money("sum(if(has_match, amount, 0))")} AS matched_amount,
        count(*) FILTER (NOT has_match) AS open_rows,
        {cast_money("sum(if(has_match, 0, amount))")} AS open_amount
    FROM {FLAGGED} GROUP BY 1, 2
"""

RECON_BREAK_AGING = f"""
    SELECT client_id,
        CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' ELSE '0-30' END AS age_bucket,
        count(*) AS open_rows, {cast_money("sum(amount)")} AS open_amount, max(age)::INT AS oldest_days
    FROM (SELECT *, greatest(0, DATE '2025-04-01' - transaction_date::DATE) AS age FROM {FLAGGED})
    WHERE adapterid = 1 AND NOT has_match GROUP BY 1, 2
"""

RECON_TOLERANCE_SWEEP = f"""
    SELECT tolerance_pct, count(id) FILTER (has_match) AS matched_rows,
        {cast_money("sum(if(has_match, amount, 0))")} AS matched_amount,
        count(id) FILTER (NOT has_match) AS open_rows
    FROM (
        SELECT *, EXISTS (FROM {RECORDS} b WHERE {match("tolerance_pct")}) AS has_match
        FROM (SELECT unnest([0, 1, 2, 5, 10, 20, 50]) AS tolerance_pct)
        LEFT JOIN bank_transactions a ON true
    )
    GROUP BY tolerance_pct
"""

RECON_ONE_TO_ONE = f"""
    SELECT id, client_id, account_number, transaction_date::DATE AS transaction_day, amount,
        count(*) FILTER (adapterid = 1) AS bank_rows,
        count(*) FILTER (adapterid = 2) AS statement_rows, bank_rows - statement_rows AS surplus
    FROM {ALL_TRANSACTIONS} GROUP BY 1, 2, 3, 4, 5 HAVING surplus <> 0
"""

RECON_ACCOUNT_TOTALS = f"""
    SELECT account_number, date_trunc('month', transaction_date)::DATE AS month_start,
        {cast_money("sum(amount) FILTER (adapterid = 1)")} AS bank_total,
        {cast_money("sum(amount) FILTER (adapterid = 2)")} AS statement_total,
        {cast_money("sum(if(adapterid = 1, amount, -amount))")} AS difference,
        CASE WHEN count(DISTINCT adapterid) = 1 THEN 'one_sided' WHEN difference = 0 THEN 'exact'
            WHEN {amounts_within_tolerance("bank_total", "statement_total")} THEN 'tolerant'
            ELSE 'open' END AS status
    FROM {ALL_TRANSACTIONS} GROUP BY 1, 2
"""

RECON_THREE_WAY = f"""
    SELECT id, x AS bank_amount, y AS statement_amount, z AS gateway_amount,
        list_count([x, y, z])::INT AS sources,
        CASE WHEN x IS NOT DISTINCT FROM y THEN 3 WHEN x IS NOT DISTINCT FROM z THEN 2
            WHEN y IS NOT DISTINCT FROM z THEN 1 END AS odd_source
    FROM (SELECT id, max(amount) AS x FROM bank_transactions GROUP BY id)
    FULL JOIN (SELECT id, max(amount) AS y FROM {RECORDS} GROUP BY id) USING (id)
    FULL JOIN (SELECT id, max(amount) AS z FROM gateway_messages
               WHERE message_type = 'payment' AND id IS NOT NULL GROUP BY id) USING (id)
    WHERE x IS DISTINCT FROM y OR y IS DISTINCT FROM z
"""

RECON_INSTALMENTS = f"""
    SELECT *, CASE WHEN amount = paid_amount THEN 'exact'
        WHEN {amounts_within_tolerance("amount", "paid_amount")} THEN 'tolerant' ELSE 'open' END AS status
    FROM (SELECT DISTINCT * FROM bank_transactions) JOIN (
        SELECT id, count(*) AS instalments, {cast_money("sum(amount)")} AS paid_amount
        FROM (SELECT DISTINCT * FROM gateway_messages)
        WHERE message_type = 'instalment' AND amount IS NOT NULL GROUP BY id
    ) USING (id)
"""

RECON_AUDIT_SAMPLE = f"""
    SELECT month_start, id,
        row_number() OVER (PARTITION BY month_start ORDER BY sha1('audit:' || id))::INT AS draw_no,
        total_amount, count(*) OVER (PARTITION BY month_start) AS population
    FROM (SELECT date_trunc('month', transaction_date)::DATE AS month_start, id,
              {cast_money("sum(amount)")} AS total_amount
          FROM bank_transactions GROUP BY 1, 2)
    QUALIFY draw_no <= 50
"""

RECON_REKEYED_ROWS = f"""
    WITH leftovers AS (
        SELECT DISTINCT adapterid, id, client_id, account_number,
            transaction_date::DATE AS transaction_day, amount
        FROM {ALL_TRANSACTIONS} QUALIFY count(DISTINCT adapterid) OVER (PARTITION BY id) = 1
    ), zipped AS (
        SELECT client_id, account_number, transaction_day, amount,
            unnest(list(id ORDER BY id) FILTER (adapterid = 1)) AS bank_id,
            unnest(list(id ORDER BY id) FILTER (adapterid = 2)) AS statement_id
        FROM leftovers GROUP BY 1, 2, 3, 4
    )
    SELECT * FROM zipped WHERE bank_id IS NOT NULL AND statement_id IS NOT NULL
"""
