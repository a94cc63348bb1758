"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.plans.transaction_extracts`."""

from tallyhouse.plans.common_sql import (
    AMOUNT_TEXT,
    DAY_TEXT,
    FINGERPRINT,
    ITEMS,
    PAYMENTS,
    ALL_TRANSACTIONS,
    RECORDS,
    SAME_CONTENT,
    match,
    tolerance_pairs_sql,
)
from tallyhouse.plans.reconciliation_sql import RECON_JOB
from tallyhouse.plans.totals_sql import client_totals_sql

POOLED_TRANSACTIONS = f"SELECT * FROM {ALL_TRANSACTIONS}"

STATEMENT_NUMBERS = f"SELECT file_name, line_no, id, client_id, amount FROM {RECORDS}"

LEDGER_FINGERPRINTS = f"""
    SELECT id, {FINGERPRINT} AS hash_val,
        sha1(concat_ws('|', client_id, account_number, {DAY_TEXT}, {AMOUNT_TEXT})) AS separated_hash
    FROM bank_transactions
"""

FINGERPRINT_INPUTS = f"""
    SELECT id, client_id || account_number AS party, {AMOUNT_TEXT} AS amount_text
    FROM bank_transactions
"""

LEDGER_CALENDAR = f"""
    SELECT day_text, day_text[9:10] AS dtd, day_text[6:7] AS dtm, count(*) AS row_count
    FROM (SELECT {DAY_TEXT} AS day_text FROM bank_transactions) GROUP BY day_text
"""

MATCHED_ROWS = RECON_JOB

EXACTLY_MATCHED_ROWS = f"""
    SELECT a.* FROM bank_transactions a JOIN {RECORDS} b ON a.id = b.id AND {SAME_CONTENT}
"""

MATCH_COUNTS = f"""
    WITH records AS MATERIALIZED {RECORDS}
    SELECT client_id,
        count(*) FILTER (EXISTS (FROM records b WHERE a.id = b.id AND {SAME_CONTENT}))
            AS strict_rows,
        count(*) FILTER (EXISTS (FROM records b WHERE {match()})) AS tolerant_rows
    FROM bank_transactions a GROUP BY client_id
"""

GATEWAY_FEES = tolerance_pairs_sql(PAYMENTS, "gateway_amount")

AMOUNT_DIFFERENCES = f"""
    SELECT id, max(amount) FILTER (adapterid = 1) AS bank_amount,
        max(amount) FILTER (adapterid = 2) AS statement_amount,
        abs(bank_amount - statement_amount)::DOUBLE * 100 / nullif(max(amount), 0) AS diff_pct
    FROM {ALL_TRANSACTIONS} GROUP BY id HAVING bank_amount <> statement_amount
"""

UNCONFIRMED_ROWS = (
    "SELECT DISTINCT * FROM bank_transactions ANTI JOIN gateway_messages USING (id)"
)

REPORTING_DEADLINES = """
    SELECT id, transaction_date, transaction_date + INTERVAL 72 HOUR AS deadline
    FROM bank_transactions
"""

GATEWAY_DELAYS = """
    SELECT DISTINCT message_id, date_sub('second', transaction_date, received_at) AS delay_seconds
    FROM gateway_messages
"""

LEDGER_TOTALS = client_totals_sql("bank_transactions")

STATEMENT_TOTALS = client_totals_sql(RECORDS)

FETCHED_TOTALS = f"SELECT * FROM {ITEMS}"
