"""Test the matching rule against a brute-force pairwise comparison."""

from decimal import Decimal
from fractions import Fraction

import pytest

from tallyhouse.operators import comparison, controls, matching, running
from tallyhouse.schemas import LEDGER_ADAPTER_ID, TRANSACTION_COLUMNS, TRANSACTIONS
from tallyhouse.sources.workspace import materialize
from tests.support import to_multiset, create_df, collect_rows, cast_rows


def is_match(left, right, tolerance):
    def exact_match_key(client_id, account_number, timestamp, amount):
        return f"{client_id}{account_number}", timestamp.date(), amount

    if left[0] != right[0]:
        return False
    if exact_match_key(*left[1:]) == exact_match_key(*right[1:]):
        return True
    smaller, larger = sorted(map(Fraction, (left[4], right[4])))
    if tolerance is None or larger == 0 or left[:4] != right[:4]:
        return False
    return (larger - smaller) / larger * 100 <= tolerance


def stage_sources(spark, separator="", **sources):
    source_dfs = [create_df(spark, TRANSACTIONS, rows) for rows in sources.values()]
    return matching.stage(dict(enumerate(source_dfs, start=1)), separator)


@pytest.fixture
def both_sources(awkward):
    return collect_rows(awkward.ledger), collect_rows(
        awkward.statements.select(*TRANSACTION_COLUMNS)
    )


@pytest.mark.parametrize("tolerance", [None, 0, Decimal("1.5"), 10, 99, 100, 250])
def test_reconcile_matches_brute_force_at_each_tolerance(
    awkward, both_sources, tolerance, monkeypatch
):
    # IDs with ten rows are treated as skewed keys; the rest are joined directly.
    monkeypatch.setattr(running, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(running, "CROWDED_ROWS", 100)
    ledger_rows, statement_rows = both_sources
    staged_df = materialize(matching.stage({1: awkward.ledger, 2: awkward.statements}))
    expected = [
        (*row, 2)
        for row in ledger_rows
        for statement in statement_rows
        if is_match(row, statement, tolerance)
    ]
    assert to_multiset(matching.reconcile(staged_df, tolerance)) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("crowded")
def test_nearest_amounts_determine_match_at_each_tolerance(awkward, both_sources):
    ledger_rows, statement_rows = both_sources
    tolerances = [None, 0, 1, 10, 50, 100]
    compared_df = comparison.compare_sources(
        comparison.count_versions_by_source(awkward.ledger, awkward.statements),
        [LEDGER_ADAPTER_ID],
    )
    match_flags_df = compared_df.select(
        *TRANSACTION_COLUMNS, *map(comparison.is_matched, tolerances)
    )
    assert to_multiset(match_flags_df) == to_multiset(
        (
            *row,
            *(
                any(is_match(row, statement, tolerance) for statement in statement_rows)
                for tolerance in tolerances
            ),
        )
        for row in set(ledger_rows)
    )


def test_pruning_records_preserves_earliest_confirmations(spark):
    def make_transaction(amount):
        return 1, 1, "23", "2024-01-01", amount

    ledger_df = create_df(spark, TRANSACTIONS, map(make_transaction, range(-3, 260)))
    amounts = [-9, -8, *range(60, 90), *range(150, 200, 3)]
    statements_df = create_df(spark, TRANSACTIONS, map(make_transaction, amounts))
    statements_df = statements_df.selectExpr(
        "*", "pmod(amount div 7, 3) AS delivered_at"
    )
    statement_rows = collect_rows(statements_df)
    expected = [
        (*row, min(delivery_times))
        for row in collect_rows(ledger_df)
        if (
            delivery_times := [
                statement[5]
                for statement in statement_rows
                if is_match(row, statement[:5], 10)
            ]
        )
    ]
    assert to_multiset(
        matching.find_earliest_confirmations(ledger_df, statements_df)
    ) == to_multiset(expected)


def test_duplicates_produce_one_match_per_pair(spark):
    row = (1, 1, "23", "2024-01-01", 100)
    assert (
        matching.reconcile(
            stage_sources(spark, bank=[row] * 2, files=[row] * 3), 10
        ).count()
        == 6
    )


def test_separator_prevents_fingerprint_collisions(spark):
    sources = {
        "bank": [(1, 1, "23", "2024-01-01", 5)],
        "files": [(1, 12, "3", "2024-01-01", 5)],
    }
    assert matching.reconcile(stage_sources(spark, **sources), 10).count() == 1
    assert matching.reconcile(stage_sources(spark, "|", **sources), 10).count() == 0


def test_any_source_can_be_primary(spark):
    bank_rows, file_rows, gateway_rows = (
        [(1, 1, "23", "2024-01-01", amount)] for amount in (100, 95, 86)
    )
    matches_df = matching.reconcile(
        stage_sources(spark, bank=bank_rows, files=file_rows, gateway=gateway_rows),
        10,
        primary=2,
    )
    assert sorted(collect_rows(matches_df.select("amount", "confirmed_by"))) == [
        (95, 1),
        (95, 3),
    ]


def test_break_reasons_with_nulls_and_duplicate_ids(spark):
    monday, tuesday = "2024-01-01", "2024-01-02"
    matched_row = (5, 1, "23", monday, 100)
    expected = [
        (1, 1, 1, "23", monday, 100, "missing"),
        (1, 1, 1, "23", monday, 100, "missing"),
        (1, 2, None, "23", monday, 100, "party"),
        (2, 2, 1, "23", monday, 100, "party"),
        (1, 3, 1, None, monday, 100, "date"),
        (2, 3, 1, None, tuesday, 100, "date"),
        (1, 4, 1, "23", None, 100, "amount"),
        (2, 4, 1, "23", None, 500, "amount"),
        (1, None, 1, "", monday, None, "amount"),
        (2, None, 1, "", monday, 100, "amount"),
        (1, 5, 1, "23", monday, 900, "amount"),
        (1, 5, 1, "23", tuesday, 100, "date"),
        (2, 5, 2, "23", tuesday, 100, "party"),
        (2, 6, 1, "23", monday, 100, "missing"),
    ]
    source_dfs = (
        create_df(
            spark,
            TRANSACTIONS,
            [matched_row, *(row[1:-1] for row in expected if row[0] == source_id)],
        )
        for source_id in (1, 2)
    )
    breaks_df = controls.find_breaks(*source_dfs)
    assert to_multiset(breaks_df) == to_multiset(cast_rows(breaks_df.schema, expected))
