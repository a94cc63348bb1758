"""Scalability tests covering physical plan shape and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tallyhouse.operators import controls, deposits, matching, running
from tallyhouse.operators.skew import expand_duplicates, skew_join, join_aggregated
from tallyhouse.plans import find_queries
from tests.support import override_conf, collect_rows, get_records_read

# Make Spark plan small test inputs the same way it plans large ones.
CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(autouse=True)
def cluster_settings(spark):
    with override_conf(spark, CLUSTER_CONF):
        yield


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_share(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("funnel_sequence", 6),
        ("funnel_first_touch", 6),
        ("deposit_segments", 5),
        ("first_deposits", 4),
        ("trading_sessions", 2),
        ("matched_rows", 2),
        ("recon_field_tolerances", 4),
        ("recon_three_way", 1),
        ("ledger_totals", 1),
        ("check_width", 0),
    ],
)
def test_plans_use_equi_joins_bounded_shuffles_and_no_python_udfs(
    spark, sample_dir, capsys, name, most_shuffles
):
    result_df = find_queries()[name](spark, sample_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Pandas",
        get_query_plan(result_df, capsys),
    )
    result_df.collect()
    final_plan = get_query_plan(result_df, capsys).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange \(", final_plan)) <= most_shuffles


def test_funnel_pushes_down_filters_and_prunes_columns(spark, sample_dir, capsys):
    plan = get_query_plan(find_queries()["funnel_sequence"](spark, sample_dir), capsys)
    for column in ("registration_date", "operation_date", "order_close_date"):
        assert f"GreaterThan({column},2025-01-01T00:00)" in plan
    assert "amount" not in plan


def test_text_is_parsed_once(spark, sample_dir, capsys):
    queries = find_queries()
    assert (
        get_query_plan(queries["statement_totals"](spark, sample_dir), capsys).count(
            "regexp_"
        )
        == 1
    )
    assert (
        get_query_plan(queries["fetched_totals"](spark, sample_dir), capsys).count(
            "from_json"
        )
        == 1
    )


def test_break_reasons_are_computed_in_one_scan(spark):
    def create_transactions(account):
        return spark.range(100).selectExpr(
            "id",
            "1L AS client_id",
            f"'{account}' AS account_number",
            "timestamp_ntz'2024-01-01' AS transaction_date",
            "cast(100 AS decimal(10, 4)) AS amount",
        )

    breaks_df = controls.find_breaks(
        create_transactions("23"), create_transactions("45")
    )
    records_read_before = get_records_read(spark)
    assert [row[-1] for row in collect_rows(breaks_df)] == ["party"] * 200
    # Each row is read twice: once as a break and once as a break's counterpart.
    assert get_records_read(spark) - records_read_before == 2 * 200


def test_rank_limit_is_applied_before_shuffle(awkward, capsys):
    plan = get_query_plan(
        deposits.ranked_deposits(awkward.logins, awkward.operations), capsys
    )
    assert plan.count(", 3, Partial") == 2


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id AS place", "xxhash64(id) AS value"
    )
    assert (
        get_max_partition_share(
            running.with_row_number(df.toDF("key", "n", "value"), ["key"], "n")
        )
        < 0.3
    )
    joined_df = join_aggregated(
        df, df.groupBy("key").agg(F.min("value").alias("least")), ["key"]
    )
    assert get_max_partition_share(joined_df.where("value >= least")) < 0.3
    assert (
        get_max_partition_share(
            expand_duplicates(spark.sql("SELECT 1 AS key, 300000L AS copies"))
        )
        < 0.3
    )


def test_hot_id_avoids_pairwise_comparison(spark):
    """A pairwise comparison of these rows would take over twenty billion steps."""

    def create_transactions(amount_expr):
        return spark.range(150_000).selectExpr(
            "1L AS id",
            "1L AS client_id",
            "'23' AS account_number",
            "timestamp_ntz'2024-01-01' AS transaction_date",
            f"cast({amount_expr} AS decimal(10, 4)) AS amount",
        )

    ledger_df = create_transactions("1000 + id * 0.0002")
    statements_df = create_transactions("1000.0001 + id * 0.0002")
    sweep_df = controls.tolerance_sweep(ledger_df, statements_df, [0, 1])
    assert [row[:2] for row in collect_rows(sweep_df)] == [(0, 0), (1, 150_000)]
    records_df = statements_df.withColumn("delivered_at", col("transaction_date"))
    assert (
        matching.find_earliest_confirmations(ledger_df, records_df).count() == 150_000
    )


def test_skew_join_keeps_hot_key_rows_distributed(spark):
    trades_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 1, id) AS login"
    )
    logins_df = spark.range(300_000).selectExpr("id AS login", "-id AS user_uid")
    with override_conf(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = skew_join(trades_df, logins_df, "login").where("user_uid = -login")
        assert get_max_partition_share(joined_df) < 0.1
        assert joined_df.count() == 300_000


def test_left_skew_join_distributes_unmatched_hot_keys(spark):
    skewed_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN 2 ELSE id END AS login"
    )
    logins_df = spark.range(300_000).selectExpr(
        "nullif(id, 0) AS login", "-id AS user_uid"
    )
    with override_conf(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = skew_join(skewed_df, logins_df, "login", "left")
        assert get_max_partition_share(joined_df) < 0.1
        match_counts_df = joined_df.groupBy(expr("user_uid = -login")).count()
        assert dict(match_counts_df.collect()) == {None: 150_000, True: 150_000}


@pytest.mark.parametrize("tolerance", [None, 10])
def test_reconcile_distributes_hot_id_pairs_across_partitions(spark, tolerance):
    skewed_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id",
        "1L AS client_id",
        "'23' AS account_number",
        "timestamp_ntz'2024-01-01' AS transaction_date",
        "100 AS amount",
    )
    pairs_df = matching.reconcile(
        matching.stage({1: skewed_df, 2: skewed_df}), tolerance
    )
    assert pairs_df.count() == 3_000**2 + 6_000
    assert get_max_partition_share(pairs_df) < 0.2
