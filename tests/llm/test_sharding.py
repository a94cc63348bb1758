"""Tests that shards have balanced byte sizes and contiguous slot numbers, even with skewed data."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import shard_by_bytes
from tests.llm.support import corpus, create_df, sort_nulls_first, listed, generate_text


def assert_balanced(assignments, num_shards: int, tolerance: float) -> None:
    target_bytes = assignments["size"].sum() / num_shards
    max_deviation = max(tolerance * target_bytes, assignments["size"].max() / 2)
    for shard in range(1, num_shards):
        assert (
            abs(
                assignments["size"][assignments.shard < shard].sum()
                - shard * target_bytes
            )
            <= max_deviation
        )
    assert assignments.shard.between(0, num_shards - 1).all()
    for _, rows in assignments.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_shards_stay_balanced_with_one_third_duplicates(spark, shards):
    rows = [
        (n, generate_text(n if n % 3 else 0, 5 + n % 3 * (n % 11))) for n in range(3000)
    ]
    sharded_df = shard_by_bytes(create_df(spark, rows), shards, tolerance=0.01)
    assert_balanced(sharded_df.select("size", "shard", "slot").toPandas(), shards, 0.01)


def test_sharding_preserves_edge_case_rows_and_extra_columns(spark):
    rows = corpus(40)
    sharded_df = shard_by_bytes(create_df(spark, rows), 4)
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "extra", "extra")
        for doc_id, text in rows
    ]
    assert listed(
        sharded_df, "doc_id", "text", "size", "hash", "`with.dot`"
    ) == sort_nulls_first(expected)
    assert_balanced(sharded_df.select("size", "shard", "slot").toPandas(), 4, 0.001)


def test_sharding_shuffles_once_and_is_independent_of_partitioning(spark):
    docs = create_df(spark, corpus(300)[:300])
    plan = shard_by_bytes(docs, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    result_a, result_b = (
        listed(
            shard_by_bytes(docs.repartition(num_partitions), 5),
            "doc_id",
            "shard",
            "slot",
        )
        for num_partitions in (2, 7)
    )
    assert result_a == result_b


def test_fewer_rows_than_shards(spark):
    assert shard_by_bytes(create_df(spark, []), 16).count() == 0
    assert listed(
        shard_by_bytes(create_df(spark, [(1, "a"), (2, "b")]), 16), "slot"
    ) == [(0,), (0,)]


def test_query_balances_bytes_without_splitting_small_groups(spark, sample_dir):
    assignments = queries.balanced_shards(spark, sample_dir).toPandas()
    assert_balanced(assignments, 16, 0.001)
    groups = assignments.groupby("text_crc32").agg(
        size=("size", "sum"), shards=("shard", "nunique")
    )
    assert (groups.shards[groups["size"] <= assignments["size"].max()] == 1).all()
