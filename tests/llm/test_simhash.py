"""Tests that SimHash fingerprints, the range join and connected components match brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.hamming_join import find_pairs_within_distance
from tallyhouse.sources.workspace import materialize
from tests.llm.support import (
    corpus,
    create_df,
    sort_nulls_first,
    listed,
    generate_text,
    load_sample_texts,
    split_words,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], "u8"
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return to_signed_int64(
        sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))
    )


def reference_components(rows: list) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(set(fingerprints), 2):
        if distance(a, b) <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return sort_nulls_first(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    )


@pytest.fixture(scope="module")
def rows():
    original = generate_text(5000, 1500)
    near_duplicates = [
        (2000 + n, f"{original} {generate_text(n, n % 6)}") for n in range(60)
    ]
    return [
        *corpus(20),
        *near_duplicates,
        *((3000 + n, generate_text(7, 309).upper()) for n in range(40)),
    ]


@pytest.mark.parametrize(
    "radius, segment_bits", [(0, 2), (1, 4), (2, 2), (2, 8), (3, 4)]
)
def test_range_join_matches_brute_force(spark, radius, segment_bits):
    rng = random.Random(radius)
    values = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))}
    for _ in range(500):
        bits_to_flip = rng.sample(
            [0, 1, 2, 3, 31, 32, 62, 63, rng.randrange(4, 31)], rng.randint(1, 3)
        )
        values.add(rng.choice(sorted(values)) ^ sum(1 << bit for bit in bits_to_flip))
    values = sorted(map(to_signed_int64, values))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    expected = [pair for pair in combinations(values, 2) if distance(*pair) <= radius]
    assert (
        listed(find_pairs_within_distance(fingerprints_df, radius, segment_bits))
        == expected
    )


def test_range_join_avoids_broadcast_for_small_materialized_input(spark, capsys):
    fingerprints_df = materialize(
        spark.range(1000).selectExpr("xxhash64(id DIV 2) ^ id % 2 AS fingerprint")
    )
    pairs = find_pairs_within_distance(fingerprints_df, 2)
    assert len(pairs.collect()) == 500
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_match_brute_force(spark, rows):
    expected = reference_components(rows)
    assert listed(simhash.find_near_duplicates(create_df(spark, rows))) == expected
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_skewed_fingerprints_and_components_match_brute_force(spark, rows, crowded):
    assert listed(
        simhash.find_near_duplicates(create_df(spark, rows))
    ) == reference_components(rows)


def test_full_fingerprint_table_is_not_broadcast(spark, rows, capsys):
    components_df = simhash.find_near_duplicates(create_df(spark, rows))
    assert len(components_df.collect()) == len(rows)
    components_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_deduplication_retains_one_full_row_per_component(spark, rows):
    docs = create_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        (doc_id, fp)
        for doc_id, fp, canonical_id in reference_components(rows)
        if doc_id == canonical_id
    }
    actual = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in listed(deduplicated_df, "doc_id", "text")
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(create_df(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(create_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = load_sample_texts(spark, sample_dir)
    expected = [
        (doc_id, f"{fp % 2**64:016x}", canonical_id)
        for doc_id, fp, canonical_id in reference_components(rows)
    ]
    assert listed(queries.simhash_components(spark, sample_dir)) == expected
