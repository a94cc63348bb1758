"""Tests that word-level caching produces the same token IDs as the reference tokenizer."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhouse.llm import tokens
from tests.llm.support import corpus

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [*" \n\t\r\x0b\x1c\x85   　aZsé×Σ1'.=≮́日🙂", "'s", "'ll", "  "]


@cache
def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [
        *load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def encode_texts(encoder: tokens.CachingEncoder, texts: list[str]) -> list[list[int]]:
    encoded = encoder.encode(pa.array(texts, pa.string()), 2).to_pylist()
    return [np.frombuffer(token_bytes, "<u4").tolist() for token_bytes in encoded]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_for_mixed_whitespace_and_unicode(name):
    encoder = tokens.CachingEncoder(
        tokens.read_tokenizer_definition(tokens.get_tokenizer_path(name))
    )

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=8
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(name, text, 2) for text in texts
        ]

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 200)
    monkeypatch.setattr(tokens, "PIECE_BYTES", 3000)
    encoder = tokens.CachingEncoder(
        tokens.read_tokenizer_definition(tokens.get_tokenizer_path(TOKENIZER_FILES[0]))
    )
    texts = [text or "" for _, text in corpus(40)]
    assert encode_texts(encoder, texts) == [
        reference_token_ids(TOKENIZER_FILES[0], text, 2) for text in texts
    ]


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 3}, [("e", " ")]))
    assert encode_texts(tokens.CachingEncoder(tokenizer.to_str()), ["e e"]) == [
        [3, 0, 2]
    ]
