"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.sources.workspace import materialize, release, replace_materialized


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    This shrinks even a long chain by a constant factor, so the number of iterations is logarithmic.
    Once at most ``max_local_edges`` edges remain, a single task resolves them with union-find.
    """
    merge_history = []
    edges = materialize(_normalise_edges(edges))
    while edges.count() > max_local_edges:
        merge_targets = materialize(_find_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merge_targets)
        edges = replace_materialized(
            edges,
            _normalise_edges(
                _relabel(_relabel(edges, "a", merge_targets), "b", merge_targets)
            ),
        )
    labels = replace_materialized(edges, _run_local_union_find(edges))
    for merge_targets in reversed(merge_history):
        labels = replace_materialized(
            labels, _relabel(merge_targets, "component", labels)
        )
        release(merge_targets)
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(a, b).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labels = labels.select(col("node").alias(column), col("component").alias("_label"))
    return (
        df.join(labels, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(df.columns)
    )


def _run_local_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        labels = [(node, find_root(node)) for node in parent]
        yield pd.DataFrame(labels, columns=["node", "component"], dtype="int64")

    return edges.coalesce(1).mapInPandas(union_find, "node bigint, component bigint")
