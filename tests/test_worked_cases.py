"""Hand-computed test cases for validation, break reasons, sessions, upserts and status history."""

from datetime import datetime

from tallyhouse.plans import find_queries
from tests.support import to_multiset, collect_rows, write_inputs

QUERIES = find_queries()
DAY, STAMP = "2024-05-01", "2024-05-01 10:00:00"


def run(spark, input_dir, query_name, columns, **tables):
    result_df = QUERIES[query_name](spark, write_inputs(input_dir, tables))
    return to_multiset(collect_rows(result_df.select(columns.split())))


def test_verdict_reports_first_failed_validation_rule(spark, tmp_path):
    # Each input operation fixes one validation error from the previous case.
    cases = {
        "missing": ("gift", "2024-02-30 00:00:00", "x" * 31, None),
        "bad_date": ("gift", "2024-02-30 00:00:00", "x" * 31, 5),
        "too_wide": ("gift", STAMP, "x" * 31, 5),
        "bad_value": ("gift", STAMP, "refused", 5),
        "orphan": ("deposit", STAMP, "refused", 5),
        "loaded": ("deposit", STAMP, "new", "0.00005"),
    }
    actual = run(
        *(spark, tmp_path, "brokerage_load", "source_table load_id verdict"),
        broker_users=[(1, DAY, "Avaria")],
        login_loads=[
            (1, 1, "new", "real"),
            (2, 1, "new", "demo"),
            (3, 2, "refused", "real"),
        ],
        operation_loads=[(n, *fields) for n, fields in enumerate(cases.values())],
    )
    expected_logins = [
        ("login_loads", n, v)
        for n, v in enumerate(["loaded", "duplicate_key", "orphan"], 1)
    ]
    assert actual == to_multiset(
        [*expected_logins, *(("operation_loads", n, v) for n, v in enumerate(cases))]
    )


def test_break_reason_reports_first_mismatched_field(spark, tmp_path):
    lines = [
        "header",
        "2,1,24,2024-05-02,1",
        "3,1,23,2024-05-02,1",
        "4,1,23,2024-05-01,89.9999",
    ]
    lines.append("5,1,23,2024-05-01,90")
    actual = run(
        *(spark, tmp_path, "recon_breaks", "adapterid id reason"),
        bank_transactions=[(n, 1, "23", DAY, 100) for n in range(1, 6)],
        statement_lines=[("f.csv", n, DAY, line) for n, line in enumerate(lines, 1)],
    )
    two_sided_breaks = [(2, "party"), (3, "date"), (4, "amount")]
    assert actual == to_multiset(
        [
            (1, 1, "missing"),
            *((side, *case) for side in (1, 2) for case in two_sided_breaks),
        ]
    )


def test_inactivity_gap_over_30_minutes_ends_session(spark, tmp_path):
    trade_times = ["01T23:20", "01T23:50", "01T23:50", "02T00:20", "02T00:50:01"]
    actual = run(
        *(spark, tmp_path, "trading_sessions", "login session_end trade_count"),
        broker_trades=[
            *(("a", f"2024-05-{time}") for time in trade_times),
            ("A", "2024-05-02T00:35"),
        ],
    )
    session_ends = [
        datetime(2024, 5, 2, 0, *minute_second)
        for minute_second in [(20, 0), (50, 1), (35, 0)]
    ]
    assert actual == to_multiset(zip("aaA", session_ends, [4, 1, 1]))


def test_upsert_keeps_latest_valid_row_per_user(spark, tmp_path):
    incoming_rows = [
        (1, STAMP, "Borduna"),
        (1, STAMP, "Avaria"),
        (2, STAMP, "Borduna"),
        (2, DAY, "Cyre"),
    ]
    incoming_rows += [(4, STAMP, "Cyre"), (5, STAMP, "")]
    actual = run(
        *(spark, tmp_path, "users_upsert", "uuid country outcome"),
        broker_users=[(uuid, STAMP, "Avaria") for uuid in (1, 2, 3)],
        user_loads=[(n, *fields) for n, fields in enumerate(incoming_rows)],
    )
    countries = ["Avaria", "Borduna", "Avaria", "Cyre"]
    outcomes = ["unchanged", "updated", "unchanged", "inserted"]
    assert actual == to_multiset(zip(range(1, 5), countries, outcomes))


def test_correction_changes_confirmed_status_to_disputed(spark, tmp_path):
    corrections = [
        (1, 2, 100),
        (2, 3, 95),
        (3, 4, 100),
        (4, 4, 50),
        (5, 5, 60),
        (6, 6, 110),
    ]
    actual = run(
        *(spark, tmp_path, "recon_status_history", "status message_id valid_to"),
        bank_transactions=[(7, 1, "23", DAY, 100)] * 2 + [(8, 1, "23", DAY, 100)],
        gateway_messages=[
            (message_id, "correction", 7, 1, "23", DAY, amount, datetime(2024, 5, day))
            for message_id, day, amount in corrections * 2
        ],
    )
    valid_to_dates = [datetime(2024, 5, 4), datetime(2024, 5, 6), None]
    assert actual == to_multiset(
        zip(["confirmed", "disputed", "confirmed"], [1, 4, 6], valid_to_dates)
    )
