"""Tests for statement file, database, JSON document and synthetic data sources."""

import gzip
import json
import os
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import schemas
from tallyhouse.plans.totals import totals_json_export
from tallyhouse.plans.totals_sql import CLIENT_TOTALS
from tallyhouse.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from tallyhouse.sources.database import DatabaseTable, embedded_table
from tallyhouse.sources.documents import flatten_items_with_errors
from tallyhouse.sources.statements import (
    malformed_lines,
    read_statement_files,
    parse_statement_records,
)
from tallyhouse.sources.synthetic import generate_random_transactions
from tests.awkward_data import MALFORMED_LINES
from tests.support import (
    to_multiset,
    override_conf,
    create_df,
    collect_rows,
    run_sql,
    cast_rows,
)


def create_statement_lines_df(spark, lines):
    numbered_lines = enumerate(["1,1,header,2024-01-01,1", *lines], start=1)
    return create_df(
        spark,
        schemas.STATEMENT_LINES,
        [("f", n, "2024-01-01", line) for n, line in numbered_lines],
    )


def test_parses_all_supported_record_formats(spark):
    # Synthetic statement lines.
    cases = {
        " -1 ,+002, 007 ,2024-1-5, .5 ": (-1, 2, " 007 ", "2024-01-05", "0.5"),
        '" 1","2","a,""b""","0001-01-01","5."': (1, 2, 'a,"b"', "0001-01-01", "5"),
        '1,2,"""",2024-02-29,-0.00005': (1, 2, '"', "2024-02-29", "-0.0001"),
        f"1,2,{'𝔘' * 20},2024-01-01,999999.99994": (
            1,
            2,
            "𝔘" * 20,
            "2024-01-01",
            "999999.9999",
        ),
        "1,2,$1\\,2024-01-01,1e-999999999,": (1, 2, "$1\\", "2024-01-01", "0"),
        "1,2,x,2024-01-01,0e99,"
        + '"'
        + 'a,""' * 50_000
        + '"': (1, 2, "x", "2024-01-01", "0"),
        "1,2,x,2024-01-01,10991400E-4"
        + "," * 50_000: (1, 2, "x", "2024-01-01", "1099.14"),
    }
    records_df = parse_statement_records(
        create_statement_lines_df(spark, cases)
    ).select(*TRANSACTION_COLUMNS)
    assert collect_rows(records_df) == cast_rows(TRANSACTIONS, cases.values())


def test_malformed_lines_are_quarantined_unchanged(spark):
    lines = [
        *MALFORMED_LINES,
        "1,2,x,2024-01-01,1e999999999999",
        "1,2,x,2024-01-01,5\n",
    ]
    lines_df = create_statement_lines_df(spark, lines)
    assert collect_rows(parse_statement_records(lines_df)) == []
    assert [row[-1] for row in collect_rows(malformed_lines(lines_df))] == lines


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" * (number % 4) for number in range(3000)]
    (tmp_path / "large.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "small.csv.gz").write_bytes(gzip.compress(b"head\nonly\n"))
    for file in tmp_path.rglob("*.csv*"):
        os.utime(file, (1_700_000_000, 1_700_000_000))
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rows = collect_rows(read_statement_files(spark, str(tmp_path)))
    expected = [
        ("large.csv", number, text) for number, text in enumerate(lines, start=1)
    ]
    expected += [("small.csv.gz", 1, "head"), ("small.csv.gz", 2, "only")]
    assert (
        sorted((Path(name).name, number, text) for name, number, _, text in rows)
        == expected
    )
    assert {row[2] for row in rows} == {datetime(2023, 11, 14, 22, 13, 20)}


def test_database_round_trip_preserves_rows(spark, awkward):
    boundary_rows = [(None, 1, " 00a ", "2024-03-10T02:30", "-999999.9999")]
    boundary_rows += [
        (-5, 1, "", "1900-01-01", 0),
        (7, 1, "𝔘" * 20, "0001-01-01", "0.0001"),
    ]
    df = awkward.ledger.union(create_df(spark, TRANSACTIONS, boundary_rows))
    with embedded_table(spark, "ledger") as table:
        table.recreate(TRANSACTIONS)
        table.append(df)
        assert table.read(TRANSACTIONS).rdd.getNumPartitions() == table.connections
        assert to_multiset(table.read(TRANSACTIONS)) == to_multiset(df)
        table.recreate(TRANSACTIONS)
        assert collect_rows(table.read(TRANSACTIONS)) == []


def test_database_read_partitions_are_balanced_despite_outlier_ids(spark):
    ids = [*range(4000), -(10**9), 9 * 10**9]
    with embedded_table(spark, "ledger") as table:
        df = create_df(
            spark, TRANSACTIONS, [(n, 1, "23", "2024-01-01", 5) for n in ids]
        )
        table.reload(TRANSACTIONS, [df])
        assert not any("MOD" in predicate for predicate in table.key_ranges("id"))
        partition_sizes = collect_rows(
            table.read(TRANSACTIONS).groupBy(spark_partition_id()).count()
        )
    assert [count for _, count in partition_sizes] == pytest.approx(
        [len(ids) / 8] * 8, rel=0.05
    )


def test_reload_retries_after_duplicate_inserts(spark, awkward, monkeypatch):
    original_append = DatabaseTable.append

    def append_with_duplicates_once(table, df):
        monkeypatch.undo()
        original_append(table, df.union(df.limit(3)))

    monkeypatch.setattr(DatabaseTable, "append", append_with_duplicates_once)
    with embedded_table(spark, "ledger") as table:
        table.reload(TRANSACTIONS, [awkward.ledger])
        assert to_multiset(table.read(TRANSACTIONS)) == to_multiset(awkward.ledger)


def test_json_body_must_be_single_complete_object_with_items(spark):
    # Synthetic response bodies, most of them deliberately malformed.
    valid_bodies = ['{"items":[]}', ' {"a":{"items":1},\n"items":[{}]} ']
    invalid_bodies = [None, "", "{}", '{"items":null}', '{"items":[]']
    invalid_bodies += ['{"items":[]}]', '{"items":[]},{}']
    invalid_bodies += [
        f'{{"items":[{{}}]}},{{"end_of_text":{end}}}] junk' for end in ("true", '"x"')
    ]
    bodies_df = create_df(
        spark,
        schemas.build_schema(body=schemas.TEXT),
        zip(valid_bodies + invalid_bodies),
    )
    invalid_df = (
        flatten_items_with_errors(bodies_df).filter("is_unreadable").select("body")
    )
    assert collect_rows(invalid_df) == list(zip(invalid_bodies))


def test_json_export_contains_all_client_totals(spark, data_dir):
    expected = defaultdict(list)
    for row in run_sql(data_dir, CLIENT_TOTALS)[1]:
        expected[row[0]].append(row)
    for client_id, count, amount, document in collect_rows(
        totals_json_export(spark, data_dir)
    ):
        items = json.loads(document, parse_float=Decimal)["items"]
        totals = expected.pop(client_id)
        assert to_multiset(
            tuple(map(item.get, schemas.TOTALS.names)) for item in items
        ) == to_multiset(totals)
        assert (count, amount) == (len(totals), sum(row[3] for row in totals))
    assert not expected


def test_random_transactions_are_deterministic_per_seed(spark):
    baseline, same_seed, other_seed = (
        to_multiset(generate_random_transactions(spark, 50, seed=seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
