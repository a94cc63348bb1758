"""Tests that streams match batch results despite out-of-order input and post-write failures."""

import random
import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import streams_sql
from tallyhouse.plans.periods import REPORTING_DAY
from tallyhouse.sources.dataset import INPUT_SCHEMAS, Dataset
from tallyhouse.streaming.registry import STREAM_JOBS
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    to_multiset,
    inject_write_failure,
    create_df,
    get_records_read,
    cast_rows,
)

# Output tables of each job, in write order.
OUTPUT_TABLES_BY_JOB = {
    "stage_statements": ["staged_statements", "staged_statements_quarantine"],
    "validate_operations": ["operations", "operations_quarantine"],
    "client_totals": ["live_totals_changes"],
    "gateway_daily_volume": ["daily_volume_changes", "late_messages"],
    "deposit_segments": ["depositors_changes"],
    "first_deposits": ["live_first_deposits_changes"],
    "funnel": ["live_funnel", "live_milestones_changes"],
    "reconcile": ["confirmed_pairs", "seen_ledger", "seen_payments"],
    "unconfirmed_alerts": [
        "gateway_clock",
        "withdrawals",
        "raised_alerts",
        "waiting_rows",
    ],
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_batch_despite_out_of_order_input_and_failures(
    spark, namespace, awkward, tmp_path, name
):
    tables = generate_edge_case_tables()
    rng = random.Random(5)
    for rows in tables.values():
        rng.shuffle(rows)

    def create_job():
        return STREAM_JOBS[name](namespace, awkward, REPORTING_DAY)

    def write_input_batch(batch_index):
        for table in create_job().inputs:
            table_dir = tmp_path / "inbox" / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = create_arrow_table(
                INPUT_SCHEMAS[table], tables[table][batch_index::3]
            )
            pq.write_table(arrow_table, table_dir / f"part-{batch_index}.parquet")

    source = Dataset(spark, str(tmp_path / "inbox"))
    write_input_batch(0)
    create_job().follow(source)
    write_input_batch(1)
    for table in OUTPUT_TABLES_BY_JOB[name]:
        with inject_write_failure(table, after=True):
            create_job().follow(source)
    write_input_batch(2)
    sql = getattr(streams_sql, f"STREAM_{name.upper()}")
    assert_matches_sql(create_job().follow(source), awkward.location, sql)


@pytest.mark.parametrize(
    "name",
    [
        "deposit_segments",
        "first_deposits",
        "funnel",
        "gateway_daily_volume",
        "unconfirmed_alerts",
    ],
)
def test_small_batch_does_not_scan_history(spark, namespace, tmp_path, name):
    history_size = 600
    row_factories = {
        "broker_users": lambda n: (n, "2025-02-01", "Avaria"),
        "broker_operations": lambda n: ("deposit", "2025-02-02", f"login{n}", 10),
        "broker_trades": lambda n: (f"login{n}", "2025-02-03"),
        "bank_transactions": lambda n: (n, 1, "23", "2025-02-01", 10),
        "gateway_messages": lambda n: (
            n,
            "payment",
            n,
            1,
            "23",
            "2025-02-01",
            10,
            "2025-03-01",
        ),
    }
    accounts = [(f"login{n}", n, "real") for n in range(-1, history_size + 1)]
    reference_data = SimpleNamespace(
        logins=create_df(spark, INPUT_SCHEMAS["broker_logins"], accounts)
    )
    job = STREAM_JOBS[name](namespace, reference_data, REPORTING_DAY)
    for batch_index, ids in enumerate([range(history_size), [-1, history_size]]):
        for table in job.inputs:
            (table_dir := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            arrow_table = create_arrow_table(
                INPUT_SCHEMAS[table], map(row_factories[table], ids)
            )
            pq.write_table(arrow_table, table_dir / f"part-{batch_index}.parquet")
        records_read_before = get_records_read(spark)
        job.follow(Dataset(spark, str(tmp_path)))
    assert 0 < get_records_read(spark) - records_read_before < history_size / 10


@pytest.fixture(params=["listed", "joined"])
def either_lookup(request, monkeypatch):
    """Run with both lookup strategies: a key-list filter (few keys) and a join (many keys)."""
    if request.param == "joined":
        monkeypatch.setattr("tallyhouse.sources.tables._FEW_KEYS", 0)


def create_job_with_logins(spark, namespace, job_name):
    # Synthetic accounts: two for the same user, a duplicate, one with a null user, and a demo.
    accounts = [
        ("a", 1, "real"),
        ("b", 1, "real"),
        ("twice", 2, "real"),
        ("twice", 2, "real"),
    ]
    accounts += [("unowned", None, "real"), (None, 3, "real"), ("demo", 3, "demo")]
    reference_data = SimpleNamespace(
        logins=create_df(spark, INPUT_SCHEMAS["broker_logins"], accounts)
    )
    return STREAM_JOBS[job_name](namespace, reference_data, REPORTING_DAY)


def deliver_and_run(job, input_dir, **tables):
    for table in job.inputs:
        (table_dir := input_dir / f"{table}.parquet").mkdir(exist_ok=True)
        arrow_table = create_arrow_table(INPUT_SCHEMAS[table], tables.get(table, []))
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return job.follow(Dataset(job.namespace.spark, str(input_dir)))


def march_timestamp(day):
    """Return a March 2025 timestamp; on the 9th it falls in the session time zone's DST gap."""
    return day and f"2025-03-{day:02d} 02:30:00.5"


def make_deposit_rows(*deposits):
    return [("deposit", march_timestamp(day), login, 10) for login, day in deposits]


@pytest.mark.parametrize("name", ["first_deposits", "funnel"])
def test_plan_has_no_grouped_map_udf(namespace, awkward, capsys, name):
    job = STREAM_JOBS[name](namespace, awkward, REPORTING_DAY)
    job.prepare(*map(awkward.stream, job.inputs)).explain()
    assert "FlatMapGroups" not in capsys.readouterr().out


def test_first_deposits_with_nulls_ties_and_late_duplicates(
    spark, namespace, tmp_path, either_lookup
):
    job = create_job_with_logins(spark, namespace, "first_deposits")

    def run_and_verify(deposits, expected):
        result_df = deliver_and_run(
            job, tmp_path, broker_operations=make_deposit_rows(*deposits)
        )
        expected_rows = [
            (user, login, march_timestamp(day), rn) for user, login, day, rn in expected
        ]
        assert to_multiset(result_df) == to_multiset(
            cast_rows(result_df.schema, expected_rows)
        )
        return spark.table(namespace.qualified("live_first_deposits_changes")).count()

    assert run_and_verify([], []) == 0
    invalid_deposits = [("a", None), (None, 1), ("demo", 1), ("unknown", 1)]
    duplicate_rows = [(2, "twice", 5, 1)] * 2
    run_and_verify(
        [
            ("a", 7),
            ("a", 9),
            ("b", 9),
            ("b", 11),
            ("twice", 5),
            ("unowned", 5),
            *invalid_deposits,
        ],
        [
            (1, "a", 7, 1),
            (1, "a", 9, 2),
            (1, "b", 9, 2),
            (1, "b", 11, 3),
            (None, "unowned", 5, 1),
        ]
        + duplicate_rows,
    )
    final_rows = [
        (1, "b", 2, 1),
        (1, "a", 7, 2),
        (1, "a", 9, 3),
        (1, "a", 9, 3),
        (1, "b", 9, 3),
    ]
    final_rows += [
        (None, "unowned", 4, 1),
        (None, "unowned", 5, 2),
        *duplicate_rows,
        *duplicate_rows,
    ]
    change_count = run_and_verify(
        [("b", 2), ("a", 9), ("b", 11), ("twice", 5), ("unowned", 4)], final_rows
    )
    assert run_and_verify([("b", 11), ("a", 20)], final_rows) == change_count


def test_funnel_with_nulls_duplicates_and_late_events(
    spark, namespace, tmp_path, either_lookup
):
    job = create_job_with_logins(spark, namespace, "funnel")
    seconds_per_day = 24 * 60 * 60

    def run_and_verify(users, deposits, trades, expected):
        result_df = deliver_and_run(
            job,
            tmp_path,
            broker_users=[
                (user, march_timestamp(day), country) for user, day, country in users
            ],
            broker_operations=make_deposit_rows(*deposits),
            broker_trades=[(login, march_timestamp(day)) for login, day in trades],
        )
        assert to_multiset(result_df) == to_multiset(expected)

    run_and_verify(
        [
            (1, 1, "Borland"),
            (1, 1, "Borland"),
            (3, 1, ""),
            (4, 1, None),
            (5, None, "Avaria"),
        ],
        [("a", 9), ("a", None), ("twice", 5), ("unowned", 5), (None, 1), ("demo", 1)],
        [("b", 12), ("twice", 4), ("unowned", None)],
        [("Borland", 1, 1, 1, 3 * seconds_per_day), ("", 1, 0, 0, None)],
    )
    run_and_verify(
        [(2, 1, "Avaria"), (None, 1, "")],
        [("b", 7)],
        [("a", 20), ("unowned", 6)],
        [
            ("Avaria", 1, 1, 1, -seconds_per_day),
            ("Borland", 1, 1, 1, 5 * seconds_per_day),
            ("", 2, 1, 1, seconds_per_day),
        ],
    )
    run_and_verify(
        [(1, 2, "Avaria")],
        [],
        [],
        [
            ("Avaria", 2, 2, 2, 2 * seconds_per_day),
            ("Borland", 0, 0, 0, None),
            ("", 2, 1, 1, seconds_per_day),
        ],
    )
