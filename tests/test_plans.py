"""Tests that built-in queries match their reference SQL, where one is defined."""

import importlib

import pytest

from tallyhouse.plans import find_queries
from tests.support import (
    assert_declared_schema,
    assert_matches_sql,
    collect_rows,
    run_sql,
)

QUERIES = find_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
MAIN_JOBS = [
    "funnel_sequence",
    "funnel_first_touch",
    "deposit_segments",
    "first_deposits",
    "brokerage_report_run",
    "recon_job",
    "recon_breaks",
    "recon_status_history",
    "client_totals",
    "totals_json_import",
]


@pytest.mark.parametrize("name", SQL)
def test_query_on_edge_case_tables(spark, awkward_dir, name):
    assert run_sql(awkward_dir, SQL[name])[
        1
    ], "the awkward rows should give this query a result"
    result_df = QUERIES[name](spark, awkward_dir)
    assert_declared_schema(name, result_df)
    assert_matches_sql(result_df, awkward_dir, SQL[name])


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_query_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, SQL[name])


@pytest.mark.parametrize(
    "name",
    [*MAIN_JOBS, "recon_tolerance_sweep", "reconciled_totals_rollup", "linked_clients"],
)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, SQL[name])


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize(
    "name",
    [
        "account_running_net",
        "deposit_to_next_trade",
        "funnel_gap_percentiles",
        "recon_breaks",
    ],
)
def test_query_with_hot_key_splitting(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, SQL[name])


@pytest.mark.parametrize(
    "name",
    [
        "funnel_sequence",
        "funnel_first_touch",
        "funnel_two_transitions",
        "countries_by_size",
        "client_totals",
        "statement_totals",
    ],
)
def test_row_order_matches_reference_sql(spark, sample_dir, name):
    first_column = [row[0] for row in collect_rows(QUERIES[name](spark, sample_dir))]
    assert first_column == [row[0] for row in run_sql(sample_dir, SQL[name])[1]]
