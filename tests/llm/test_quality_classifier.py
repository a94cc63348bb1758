"""Tests that the quality classifier minimizes its objective and generalizes to held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import ngrams, queries
from tallyhouse.llm.calibration import Calibration, sigmoid
from tallyhouse.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_classifier,
    log_count_ratios,
)
from tests.llm.support import create_df, listed, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id: int) -> str:
    """Generate synthetic prose, or deliberately low-quality text for every fourth ID."""
    words = generate_text(doc_id, 30 + doc_id % 200).split()
    repeated_words = words[:1] * 40 + words[1:2] * 40
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(repeated_words),
    ]
    return " ".join(words) if doc_id % 4 else low_quality_texts[doc_id % 3]


def test_ngram_feature_ids_are_position_independent():
    texts = pa.array(["ba de fi", "", "go ba de fi", "ba de fi", "fi de ba"])
    base, empty, prefixed, duplicate, reordered = map(
        set, ngrams.extract_ngram_features(texts).to_pylist()
    )
    assert base == duplicate < prefixed
    assert not empty
    assert len(base - reordered) == 2


def test_log_count_ratios_match_known_values():
    examples = pa.array([[1, 2], [1], [1, 3], [2], [2]], pa.list_(pa.int32()))
    ratios = log_count_ratios(examples, np.array([True, True, True, False, False]))
    assert ratios[:4] == pytest.approx(
        [0, np.log(4 / 6 / (1 / 4)), np.log(2 / 6 / (3 / 4)), 0]
    )


def test_coordinate_descent_approximately_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 2))
    labels = features @ [2, -1] + rng.normal(size=200) > 0.5

    def objective(models):
        margins = np.where(labels, 1, -1) * (models[:, :2] @ features.T + models[:, 2:])
        return (models**2).sum(axis=1) / 2 + 0.1 * np.maximum(0, 1 - margins).sum(
            axis=1
        )

    weights, bias = dual_coordinate_descent(
        [(np.arange(2), row) for row in features], labels, 0.1, 2
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1).reshape(-1, 3)
    assert objective(np.array([[*weights, bias]]))[0] <= 1.01 * objective(grid).min()


def test_calibration_recovers_logistic_curve():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    calibration = Calibration.fit(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)


def test_scores_held_out_and_edge_case_docs_independently_of_partitioning(spark):
    docs = create_df(
        spark, [(n, make_document_text(n)) for n in range(400)] + make_edge_case_rows()
    )
    edge_case_labels = [
        (None, 1),
        (1003, None),
        (1001, 1),
        (1009, 1),
        (1009, 1),
        (5, 0),
        (77_777, 0),
    ]
    labels = create_df(
        spark,
        [(n, int(n % 4 > 0)) for n in range(200)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    result_a, result_b = (
        listed(docs.select("doc_id", model.score(col("text"))))
        for model in (
            fit_classifier(docs.repartition(n), labels, sample_rows=150) for n in (2, 7)
        )
    )
    assert result_a == result_b
    assert len(result_a) == docs.count() and all(0 < score < 1 for _, score in result_a)
    assert all(
        (score >= 0.7) == (n % 4 > 0) for n, score in result_a if n in range(200, 400)
    )


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(n, 1) for n in range(8)], 0.9)]
)
def test_score_is_constant_with_empty_or_single_class_labels(spark, labels, expected):
    docs = create_df(
        spark, [(n, make_document_text(n)) for n in range(8)] + [(9, None)]
    )
    score = fit_classifier(docs, create_df(spark, labels, LABEL_SCHEMA)).score(
        col("text")
    )
    assert [row[0] for row in docs.select(score).collect()] == pytest.approx(
        [expected] * 9, 1e-3
    )
    assert create_df(spark, []).select(score).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rate = held_out_df.toPandas().groupby("quality").predicted.mean()
    assert positive_rate[1] >= 0.98 and positive_rate[0] <= 0.1
