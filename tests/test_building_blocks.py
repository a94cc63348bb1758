"""Test the generic operators against pure Python reference results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, floor

from tallyhouse.operators import running
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import (
    collapse_duplicates,
    expand_duplicates,
    join_aggregated,
)
from tallyhouse.schemas import LONG, build_schema
from tests.support import to_multiset, create_df, collect_rows


def test_collapse_and_expand_duplicates_round_trip(spark):
    rows = [
        (size,)
        for size in (1, 2, 15, 16, 17, 32, 33, 256, 257, 1000)
        for _ in range(size)
    ]
    rows += [(None,)] * 3
    assert to_multiset(
        expand_duplicates(
            collapse_duplicates(create_df(spark, build_schema(x=LONG), rows))
        )
    ) == to_multiset(rows)


def test_join_aggregated_matches_null_keys(spark):
    df = create_df(spark, build_schema(key=LONG), [(1,), (1,), (None,)])
    assert to_multiset(join_aggregated(df, df.groupBy("key").count(), ["key"])) == {
        (1, 2): 2,
        (None, 1): 1,
    }


@pytest.mark.usefixtures("crowded")
def test_running_aggregates_accumulate_across_buckets(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 1, 1, 100 + n]),
            rng.randrange(-60, 60),
            rng.choice([None, None, n]),
        )
        for n in range(200)
    ]
    result_df = running.with_running_aggregates(
        create_df(spark, build_schema(key=LONG, place=LONG, value=LONG), rows),
        ["key"],
        "place",
        floor(col("place") / 4),
        total=running.running_sum("value"),
        rest=running.reverse_running_sum("value"),
        greatest=running.running_max("value"),
        least=running.reverse_running_min("value"),
    )

    def compute_expected_row(key, position, value):
        partition_rows = [(p, v) for k, p, v in rows if k == key and v is not None]
        preceding = [v for p, v in partition_rows if p <= position]
        following = [v for p, v in partition_rows if p >= position]
        aggregations = (
            (sum, preceding),
            (sum, following),
            (max, preceding),
            (min, following),
        )
        return (
            key,
            position,
            value,
            *(
                agg_func(values) if values else None
                for agg_func, values in aggregations
            ),
        )

    assert to_multiset(result_df) == to_multiset(
        compute_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize("finish_below", [0, 10**6])
def test_connected_components_of_chains_stars_and_cycles(spark, finish_below):
    chain = random.Random(2).sample(range(1000), 60)
    expected_components = [chain, list(range(2000, 2030)), [-1, -2, 2**62 + 1]]
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in expected_components[1])]
    edges += [(-1, -2), (-2, -1), (-2, 2**62 + 1), (2**62 + 1, -1)]
    nodes_by_component = defaultdict(list)
    labels_df = connected_components(
        create_df(spark, build_schema(a=LONG, b=LONG), edges), finish_below
    )
    for node, component in collect_rows(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected_components)
    )
