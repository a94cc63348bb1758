"""DuckDB subqueries and expressions shared by the ``*_sql`` modules."""

CUTOFF = "TIMESTAMP '2025-01-01'"
FIELDS = "id, client_id, account_number, transaction_date, amount"

DEPOSITS = """(
    SELECT user_uid, login, operation_date, amount
    FROM broker_operations JOIN broker_logins USING (login)
    WHERE operation_type = 'deposit' AND account_type <> 'demo'
)"""

TRADES = """(
    SELECT user_uid, login, order_close_date
    FROM broker_trades JOIN broker_logins USING (login)
    WHERE account_type <> 'demo'
)"""

USER_FIRST_EVENTS = f"""(
    SELECT *,
        (SELECT min(operation_date) FROM {DEPOSITS} WHERE user_uid = uuid) AS deposit_at,
        (SELECT min(order_close_date) FROM {TRADES} WHERE user_uid = uuid) AS trade_at
    FROM broker_users
)"""

USER_GAPS = f"""(
    SELECT *, date_sub('second', deposit_at, trade_at) AS gap FROM {USER_FIRST_EVENTS}
)"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

# All non-header lines parsed into typed fields, with an ``ok`` flag marking valid records.
DATA_LINES = rf"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',{_FIELD}', 1)
        ] END AS fields
        FROM statement_lines WHERE line_no <> 1
    ), typed AS (
        SELECT file_name, line_no, delivered_at,
            CASE WHEN regexp_full_match(fields[1], ' *[+-]?\d{{1,10}} *')
                THEN try_cast(fields[1] AS BIGINT) END AS id,
            CASE WHEN regexp_full_match(fields[2], ' *[+-]?\d{{1,10}} *')
                THEN try_cast(fields[2] AS BIGINT) END AS client_id,
            CASE WHEN length(fields[3]) BETWEEN 1 AND 20 THEN fields[3] END AS account_number,
            CASE WHEN regexp_full_match(fields[4], '\d{{4}}-\d\d?-\d\d?') AND fields[4] >= '0001'
                THEN try_cast(fields[4] AS DATE)::TIMESTAMP END AS transaction_date,
            CASE WHEN regexp_full_match(fields[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(try_cast(trim(fields[5]) AS DECIMAL(38, 4)) AS DECIMAL(10, 4))
            END AS amount
        FROM split
    )
    SELECT *, (id || account_number || client_id || transaction_date || amount) IS NOT NULL AS ok
    FROM typed
)"""

RECORDS = f"(SELECT * EXCLUDE (ok) FROM {DATA_LINES} WHERE ok)"

ALL_TRANSACTIONS = f"""(
    SELECT 1::BIGINT AS adapterid, {FIELDS} FROM bank_transactions
    UNION ALL SELECT 2, {FIELDS} FROM {RECORDS}
)"""

COMPLETE_MESSAGES = "(SELECT * FROM gateway_messages WHERE COLUMNS(*) IS NOT NULL)"

PAYMENTS = (
    f"(SELECT DISTINCT * FROM {COMPLETE_MESSAGES} WHERE message_type = 'payment')"
)

ITEMS = """(
    WITH items AS (
        SELECT response_id, fetched_at,
            unnest(json_extract(CASE WHEN json_valid(body) THEN regexp_replace(
                body, '("total_amount"\\s*:\\s*)([-+.0-9eE]+)', '\\1"\\2"', 'g'
            ) END, '$.items[*]')) AS item
        FROM totals_responses
    )
    SELECT response_id, fetched_at,
        (item ->> 'client_id')::BIGINT AS client_id,
        item ->> 'dtd' AS dtd,
        item ->> 'dtm' AS dtm,
        (item ->> 'total_amount')::DECIMAL(20, 4) AS total_amount
    FROM items WHERE json_type(item) = 'OBJECT'
)"""

AMOUNT_TEXT = "regexp_replace(amount::VARCHAR, '0{1,3}$', '')"
DAY_TEXT = "strftime(transaction_date, '%Y-%m-%d')"
FINGERPRINT = f"sha1(client_id || account_number || {DAY_TEXT} || {AMOUNT_TEXT})"
STAGED_FIELDS = f"id, adapterid, client_id, account_number, transaction_date, amount, {FINGERPRINT} AS hash_val"
TOTALS_KEY = "client_id, strftime(transaction_date, '%d') AS dtd, strftime(transaction_date, '%m') AS dtm"
DELIVERY_BATCH = (
    "CASE WHEN delivered_at < '2025-01-01' THEN 1 WHEN delivered_at < '2025-03-01' THEN 2 "
    "WHEN delivered_at IS NOT NULL THEN 3 END"
)


def cast_money(expression: str) -> str:
    """Return SQL that casts an expression to the decimal type used for totals."""
    return f"({expression})::DECIMAL(20, 4)"


def truncated_mean(expression: str) -> str:
    """Return SQL for the mean of an integer expression, truncated toward zero."""
    return f"(sum({expression}) // nullif(count({expression}), 0))::BIGINT"


def duration_text(seconds: str) -> str:
    """Return SQL that formats ``seconds`` as days, hours, minutes and seconds."""
    time_part = (
        f"strftime(TIMESTAMP '2000-01-01' + to_seconds(abs({seconds})), '%Hh %Mm %Ss')"
    )
    return f"if({seconds} < 0, '-', '') || (abs({seconds}) // 86400) || 'd ' || {time_part}"


def amounts_within_tolerance(left: str, right: str) -> str:
    """Return a predicate for two amounts differing by at most 10% of the larger absolute value."""
    return f"abs({left} - {right}) * 10 <= greatest(abs({left}), abs({right}))"


def tolerance_match_condition(percent: str = "10") -> str:
    """Return a predicate for rows ``a`` and ``b`` matching within tolerance, assuming equal ids."""
    return f"""(
        a.client_id = b.client_id AND a.account_number = b.account_number
        AND a.transaction_date = b.transaction_date
        AND CASE sign(greatest(a.amount, b.amount))
            WHEN 1 THEN abs(a.amount - b.amount) * 100 <= {percent} * greatest(a.amount, b.amount)
            WHEN 0 THEN false ELSE true END
    )"""


SAME_CONTENT = """(
    a.client_id || a.account_number = b.client_id || b.account_number
    AND a.transaction_date::DATE = b.transaction_date::DATE AND a.amount = b.amount
)"""


def match(percent: str = "10") -> str:
    """Return a predicate for rows ``a`` and ``b`` matching on id and by content or tolerance."""
    return f"(a.id = b.id AND ({SAME_CONTENT} OR {tolerance_match_condition(percent)}))"


def tolerance_pairs_sql(other_table: str, amount_alias: str) -> str:
    """Return SQL for inexact ledger matches in ``other_table``, whose amount is ``amount_alias``."""
    return f"""
        SELECT a.id, a.client_id, a.account_number, a.transaction_date, a.amount AS bank_amount,
            b.amount AS {amount_alias}, {cast_money("a.amount - b.amount")} AS difference,
            abs(a.amount - b.amount)::DOUBLE / greatest(a.amount, b.amount) * 100 AS diff_pct
        FROM bank_transactions a JOIN {other_table} b ON a.id = b.id
        WHERE a.amount <> b.amount AND {tolerance_match_condition()}
    """
