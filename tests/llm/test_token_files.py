"""Tests for token file round trips, compression efficiency and corruption detection."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, token_files, token_format
from tallyhouse.llm.rans import CorruptBlockError, FrequencyTable
from tallyhouse.llm.tokens import get_tokenizer_path
from tests.llm.support import (
    corpus,
    create_df,
    sort_nulls_first,
    listed,
    load_sample_texts,
)
from tests.llm.test_tokens import reference_token_ids

NAME = "word_bpe_49k.json"


def expected_token_bytes(text: str | None) -> bytes:
    return np.array(reference_token_ids(NAME, text, 1), "<u4").tobytes()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "the files"
    docs = create_df(spark, corpus(150)).repartition(5)
    token_files.write_token_files(
        docs, str(path), get_tokenizer_path(NAME), 1, 60_000, 5_000
    )
    return path


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 4000), st.integers(1, 70_000), st.floats(1.05, 6))
def test_block_encoding_round_trips(length, num_symbols, zipf_exponent):
    block = np.random.default_rng(length).zipf(zipf_exponent, length) % num_symbols
    table = FrequencyTable.from_counts(np.bincount(block, minlength=num_symbols))
    decoded = FrequencyTable.from_bytes(table.to_bytes()).decode(
        table.encode(block), length
    )
    assert decoded.tolist() == block.tolist()


def test_encoded_size_is_close_to_entropy():
    block = np.random.default_rng(0).zipf(1.2, 500_000) % 50_000
    counts = np.bincount(block)
    entropy = -np.log2(counts[block] / len(block)).sum() / 8
    assert (
        entropy < len(FrequencyTable.from_counts(counts).encode(block)) < 1.03 * entropy
    )


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="no frequency"):
        FrequencyTable.from_counts(np.array([5, 0])).encode(np.array([0, 1]))


def test_documents_round_trip_in_order_across_files_and_blocks(spark, folder):
    blocks = token_files.read_checkpoints(spark, str(folder))
    assert 3 < blocks.select("path").distinct().count() < blocks.count() / 3
    actual = (
        token_files.read_token_files(spark, str(folder), 20_000)
        .orderBy("start")
        .collect()
    )
    expected = sort_nulls_first(
        (doc_id, expected_token_bytes(text)) for doc_id, text in corpus(150)
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert sort_nulls_first((row.doc_id, row.ids) for row in actual) == expected
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


@pytest.mark.parametrize("place", [20, 5000, -60, -3])
def test_detects_corrupted_byte(folder, place):
    # Deliberately flip one bit in the frequency table, a block, the checkpoints or the trailer.
    corrupted = bytearray(min(folder.glob("*.rans")).read_bytes())
    corrupted[place] ^= 1
    file = pa.BufferReader(bytes(corrupted))
    with pytest.raises(CorruptBlockError):
        for checkpoint in token_format.read_checkpoints(file):
            token_format.read_block(
                file, token_format.read_frequency_table(file), checkpoint
            )


def test_distinguishes_empty_corpus_from_incomplete_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        token_files.read_token_files(spark, str(tmp_path))
    token_files.write_token_files(
        create_df(spark, []), str(tmp_path), get_tokenizer_path(NAME), 1
    )
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in load_sample_texts(spark, sample_dir):
        token_bytes = expected_token_bytes(text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert listed(queries.token_file_round_trip(spark, sample_dir)) == expected
