"""Tests that lattice likelihoods match a brute-force sum over all segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.lattice import Lattice, Vocabulary
from tests.llm.support import (
    SYLLABLES,
    corpus,
    create_df,
    sort_nulls_first,
    listed,
    split_words,
)

PIECES = [
    *SYLLABLES,
    *(f" {syllable}" for syllable in SYLLABLES),
    "bade",
    "ad",
    " b",
    "xx",
]
VOCABULARY = Vocabulary(
    {piece.encode(): 1 + index % 5 for index, piece in enumerate(PIECES)}
)
PIECE_IDS = {piece: index for index, piece in enumerate(VOCABULARY.pieces)}
WORDS = [b"bade", b"badebade", "yézö🙂".encode(), b"q", b"xxxxx"]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    prefixes = (
        data[:end] for end in range(1, len(data) + 1) if data[:end] in PIECE_IDS
    )
    paths = [
        [PIECE_IDS[prefix], *tail]
        for prefix in prefixes
        for tail in enumerate_segmentations(data[len(prefix) :])
    ]
    return paths if data else [[]]


def log10_marginal(word: str) -> float:
    encoded, log_alpha = f" {word}".encode(), [0.0]
    for end in range(1, len(encoded) + 1):
        starts = (
            start
            for start in range(max(0, end - 5), end)
            if encoded[start:end] in PIECE_IDS
        )
        log_probs = [
            log_alpha[i] + math.log(VOCABULARY.prior[PIECE_IDS[encoded[i:end]]])
            for i in starts
        ]
        log_alpha.append(np.logaddexp.reduce(log_probs))
    return log_alpha[-1] / math.log(10)


def test_forward_backward_matches_brute_force():
    lattice = Lattice(VOCABULARY, pa.array(WORDS))
    log_probs = np.log(VOCABULARY.prior)
    counts = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    expected_counts = np.zeros(len(log_probs))
    for word, count in zip(WORDS, counts):
        path_probs = {
            tuple(path): VOCABULARY.prior[path].prod()
            for path in enumerate_segmentations(b" " + word)
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            np.add.at(expected_counts, list(path), count * prob / likelihoods[-1])
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(log_probs, counts) == pytest.approx(expected_counts)


@pytest.mark.parametrize("common_words", [0, 300, 1_000_000])
def test_scores_match_reference(spark, common_words):
    rows = corpus(30)
    held_out_ids = {
        doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 3 == 0
    }
    tokens = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        word for doc_id, words in tokens if doc_id not in held_out_ids for word in words
    )
    total = counts.total()
    marginals = {
        word: log10_marginal(word) for word in {w for _, ws in tokens for w in ws[:-1]}
    }
    marginals[None] = math.log10(VOCABULARY.prior[-1])
    expected = sort_nulls_first(
        (
            *(
                doc_id,
                doc_id in held_out_ids,
                len(words),
                sum(word in counts for word in words),
                total,
            ),
            sum(
                math.log10((counts[word] + 1) / (total + len(counts) + 1))
                for word in words
            ),
            sum(marginals[word] for word in words),
        )
        for doc_id, words in tokens
    )
    scored_df = score_documents(
        create_df(spark, rows),
        VOCABULARY,
        col("doc_id") % 3 == 0,
        0,
        common_words=common_words,
    )
    actual = listed(scored_df.drop("perplexity"))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


def test_refitting_lowers_held_out_perplexity_and_keeps_noise_perplexity_high(spark):
    docs = create_df(spark, [*corpus(60)[:60], (99, "qzj wxk vvq jjx " * 20)])
    before, after = (
        dict(
            listed(
                score_documents(docs, VOCABULARY, docs.doc_id > 49, n),
                "doc_id",
                "perplexity",
            )
        )
        for n in (0, 2)
    )
    assert all(
        after[doc_id] < min(before[doc_id], after[99] / 100) for doc_id in range(50, 60)
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(create_df(spark, []), VOCABULARY, lit(False)).count() == 0
    row = score_documents(
        create_df(spark, [(1, "bade")]), VOCABULARY, lit(True)
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(
        log10_marginal("bade") + math.log10(VOCABULARY.prior[-1])
    )


def test_query_scores_every_document(spark, sample_dir):
    scores = queries.lattice_likelihoods(spark, sample_dir).toPandas()
    assert len(scores) == queries.read_table(spark, sample_dir, "documents").count()
    assert np.isfinite(scores.score).all() and (scores.score < 0).all()
    assert 0.1 < scores.held_out.mean() < 0.2
