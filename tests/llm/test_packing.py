"""Tests that sequence packing uses bounded best-fit and preserves every token."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import packing, queries
from tallyhouse.llm.tokens import get_tokenizer_path
from tests.llm.support import corpus, create_df, sort_nulls_first, listed
from tests.llm.test_tokens import reference_token_ids

NAME = "byte_bpe_50k.json"


def reference_best_fit(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[tuple[int, int]]:
    bin_loads, placements, num_bins = {}, [], 0
    for length in lengths:
        candidates = [
            bin_id for bin_id in bin_loads if bin_loads[bin_id] + length <= capacity
        ]
        if not candidates and len(bin_loads) == max_open_bins and length < capacity:
            del bin_loads[max(bin_loads, key=bin_loads.get)]
        bin_id = max(candidates, key=bin_loads.get, default=num_bins)
        num_bins += not candidates
        placements.append((bin_id, offset := bin_loads.pop(bin_id, 0)))
        if offset + length < capacity:
            bin_loads[bin_id] = offset + length
    return placements


@pytest.mark.parametrize("limit", [1, 2, 7, 1000])
def test_bitset_placement_matches_linear_scan(limit):
    lengths = random.Random(limit).choices(range(1, 41), k=2000)
    bins = packing.OpenBins(40, limit)
    assert list(map(bins.place, lengths)) == reference_best_fit(lengths, 40, limit)


def test_fullest_bin_closes_first():
    bins = packing.OpenBins(10, 2)
    assert list(map(bins.place, [6, 8, 5, 2])) == [(0, 0), (1, 0), (2, 0), (0, 6)]


def test_pieces_and_sequences_contain_each_token_exactly_once(spark):
    rows = [*corpus(120), (500, " a" * 127), (501, " a" * 128), (502, " a" * 255)]
    capacity = 128
    packed_df = packing.pack_documents(
        create_df(spark, rows), get_tokenizer_path(NAME), 2, capacity, 8, 40
    )
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(NAME, text, 2)
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected.append((doc_id, piece, start, end - start, token_bytes))
    assert listed(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_nulls_first(expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in listed(packed_df, "sequence_id", "offset", "ids"):
        assert len(sequences[sequence_id]) == 4 * offset
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * capacity
    assert (
        dict(listed(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(spark):
    docs = create_df(spark, corpus(80))
    path = get_tokenizer_path(NAME)
    result_a, result_b = (
        listed(
            packing.pack_documents(
                docs.repartition(num_partitions), path, 2, lane_documents=30
            )
        )
        for num_partitions in (2, 7)
    )
    assert result_a == result_b
    assert packing.pack_documents(create_df(spark, []), path, 2).count() == 0


def test_query_has_low_padding_overhead(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    assert pieces.sequence_id.nunique() * 1024 < 1.03 * pieces.length.sum()
