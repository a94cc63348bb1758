"""Test batch job outputs, idempotency and recovery from partial failures."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.cli import main
from tallyhouse.jobs import brokerage, totals, upserts
from tallyhouse.jobs.bank import run_bank_report
from tallyhouse.plans import reconciliation_sql, staging_sql, totals_sql
from tallyhouse.plans.loading import brokerage_surrogate_keys
from tallyhouse.plans.periods import DELIVERY_CUTOFFS, split_into_batches
from tallyhouse.sources.dataset import Dataset
from tests.support import (
    assert_matches_sql,
    to_multiset,
    inject_write_failure,
    collect_rows,
)


def stored(namespace, table_name):
    return namespace.spark.table(namespace.qualified(table_name))


def test_brokerage_load_is_idempotent(spark, namespace, awkward):
    first_load = brokerage.load_brokerage(namespace, awkward.brokerage, awkward.loads)
    snapshots = [to_multiset(table) for table in first_load.tables]
    second_load = brokerage.load_brokerage(namespace, awkward.brokerage, awkward.loads)
    table_names = [
        "accounts.users",
        "accounts.logins",
        "billing.operations",
        "trading.trades",
    ]
    assert [
        to_multiset(spark.table(f"{namespace.name}_{name}")) for name in table_names
    ] == snapshots

    load_statuses = collect_rows(second_load.verdicts)
    quarantined_rows = collect_rows(second_load.quarantine)
    assert to_multiset(row[:3] for row in quarantined_rows) == to_multiset(
        row for row in load_statuses if row[2] != "loaded"
    )
    assert all(isinstance(json.loads(row[3]), dict) for row in quarantined_rows)
    inserted_count = sum(
        rows.total() - original_df.count()
        for rows, original_df in zip(snapshots, awkward.brokerage)
    )
    assert inserted_count == len(load_statuses) - len(quarantined_rows)


def test_backfill_overwrites_only_requested_day(namespace, awkward):
    days = date(2025, 2, 1), date(2025, 2, 2), date(2025, 2, 3)
    initial_rows = collect_rows(
        brokerage.backfill_funnel(namespace, awkward.brokerage, days[0], days[2])
    )
    tables_without_trades = awkward.brokerage._replace(trades=awkward.trades.limit(0))
    backfilled_df = brokerage.backfill_funnel(
        namespace, tables_without_trades, days[1], days[1]
    )
    assert {row[0] for row in initial_rows} == set(days)
    assert to_multiset(backfilled_df) == to_multiset(
        row for row in initial_rows if row[0] != days[1]
    )


def test_surrogate_keys_decode_to_original_rows(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    account_types = {
        login: account_type for login, _, account_type in collect_rows(dataset.logins)
    }
    events = [
        ("operation", row[2], row[0], row[1], row[3])
        for row in collect_rows(dataset.operations)
    ]
    events += [
        ("trade", login, None, time, None)
        for login, time in collect_rows(dataset.trades)
    ]
    rows = collect_rows(brokerage_surrogate_keys(spark, data_dir))
    assert to_multiset((row[0], *row[3:]) for row in rows) == to_multiset(
        (entity, login, account_types[login], *rest)
        for entity, login, *rest in events
        if login in account_types
    )
    assert len({row[:2] for row in rows}) == len(rows)
    key_login_pairs = {row[2:4] for row in rows}
    assert (
        len(key_login_pairs)
        == len({key for key, _ in key_login_pairs})
        == len({login for _, login in key_login_pairs})
    )


def test_upsert_users_is_idempotent(namespace, awkward):
    users_table = namespace.table("users", schemas.USERS)
    users_table.replace(awkward.users)
    upserts.upsert_users(namespace, users_table, awkward.user_loads)
    merged_rows = to_multiset(users_table.read())
    rerun_df = upserts.upsert_users(namespace, users_table, awkward.user_loads)
    assert {row[-1] for row in collect_rows(rerun_df)} == {"unchanged"}
    assert to_multiset(users_table.read()) == merged_rows != to_multiset(awkward.users)
    rejection_reasons = {
        row[-1] for row in collect_rows(stored(namespace, "users_quarantine"))
    }
    assert rejection_reasons == {"missing", "bad_date", "too_wide"}


def test_incremental_refresh_is_idempotent_and_order_independent(namespace, awkward):
    batches = [
        awkward.ledger,
        *split_into_batches(awkward.statements, "delivered_at", DELIVERY_CUTOFFS),
    ]
    job = totals.IncrementalTotals(namespace)
    job.table.compact_after = 2
    for batch_id in (3, 0, 2, 3, 1, 0):
        job.refresh(batches[batch_id], batch_id)
    assert_matches_sql(
        job.table.read(), awkward.location, totals_sql.CLIENT_TOTALS_REFRESH
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            upserts.GatewayTransactions,
            "gateway_messages",
            staging_sql.GATEWAY_CORRECTIONS_UPSERT,
        ),
        (upserts.TotalsSnapshot, "totals_responses", totals_sql.TOTALS_SNAPSHOT_UPSERT),
    ],
    ids=["gateway", "totals"],
)
def test_upsert_keeps_latest_versions_regardless_of_batching(
    namespace, awkward, job, table, sql
):
    source_df = awkward.read(table)
    first_batch_df, second_batch_df = source_df.randomSplit([0.5, 0.5], seed=1)
    with inject_write_failure("latest_changes"):
        job(namespace, "latest").apply(second_batch_df)
    for batch_df in (first_batch_df, second_batch_df):
        job(namespace, "latest").apply(batch_df)
    assert_matches_sql(stored(namespace, "latest"), awkward.location, sql)


def test_bank_report_is_idempotent(namespace, awkward):
    run_bank_report(awkward, namespace)
    rerun_df = run_bank_report(awkward, namespace)
    assert_matches_sql(rerun_df, awkward.location, reconciliation_sql.BANK_REPORT_RUN)


def test_export_overwrites_previous_export(namespace, awkward):
    totals.export_totals(namespace, awkward.ledger)
    export = totals.export_totals(
        namespace, awkward.ledger.filter(col("client_id") == 12)
    )
    assert [row[0] for row in collect_rows(totals.describe_export(export))] == [12]


def test_command_line(spark, awkward, tmp_path, capsys):
    bank_output_args = ["--output", str(tmp_path / "bank")]
    source_args = ["--ledger", awkward.path("bank_transactions")]
    source_args += [
        "--statements",
        awkward.path("statement_lines"),
        "--statements-format",
        "parquet",
    ]
    input_args = ["--input", awkward.location]
    for command, expected_output in [
        (["list"], "funnel_sequence"),
        (
            [
                "query",
                "deposit_segments",
                *input_args,
                "--output",
                str(tmp_path / "out"),
            ],
            "Avaria",
        ),
        (
            [
                "brokerage",
                *input_args,
                "--output",
                str(tmp_path / "b"),
                "--as-of",
                "2025-04-01",
            ],
            "h ",
        ),
        (
            ["reconcile", *source_args, *bank_output_args, "--tolerance", "2.5"],
            "account_number",
        ),
        (
            [
                "reconcile",
                *source_args,
                *bank_output_args,
                "--reset",
                "--also",
                source_args[1],
            ],
            "account_number",
        ),
        (["totals", *bank_output_args], "totals_export"),
        (
            [
                "stream",
                "deposit_segments",
                *input_args,
                "--output",
                str(tmp_path / "live"),
            ],
            "true",
        ),
    ]:
        main(command)
        assert expected_output in capsys.readouterr().out
