"""Document quality classifier using a support vector machine with naive Bayes features (NBSVM).

N-gram indicators are scaled by their log-count ratios between the classes (Wang and Manning, ACL
2012), and a linear hinge-loss model is fitted to them by dual coordinate descent (Hsieh et al.,
ICML 2008). Scoring takes a single pass over the texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from tallyhouse.llm import ngrams
from tallyhouse.llm.batches import fit_in_task, map_texts
from tallyhouse.llm.calibration import Calibration

_NUM_FOLDS = 3
_SMOOTHING = 1.0
# Minimum document frequency and L2 norm for each feature family (word n-grams, shape n-grams).
# Word n-grams are numerous and sparse, so their ratios tend to overfit the labels.
_MIN_DOC_FREQUENCIES = np.array([3, 1])
_FAMILY_NORMS = np.array([0.3, 1.0])
_TOLERANCE = 0.1
_MAX_EPOCHS = 50
_EXAMPLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class LinearModel:
    """A linear SVM with per-n-gram log-count ``ratios`` and ``weights``, and a ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, examples: pa.ListArray, labels: np.ndarray, cost: float
    ) -> "LinearModel":
        """Minimise half the squared L2 norm of the weights plus ``cost`` times the total hinge loss."""
        ratios = log_count_ratios(examples, labels)
        rows = []
        for batch in _iter_example_batches(examples):
            _, features, values = _scale_features(batch, ratios)
            offsets = np.cumsum(batch.value_lengths().to_numpy())[:-1]
            rows += zip(
                np.split(features, offsets),
                np.split(values.astype(np.float32), offsets),
            )
        weights, bias = dual_coordinate_descent(rows, labels, cost, ngrams.NUM_FEATURES)
        return cls(ratios, weights.astype(np.float32), bias)

    def margins(self, examples: pa.ListArray) -> np.ndarray:
        """Return each example's signed margin from the decision boundary."""
        dot_products = [np.zeros(0)]
        for batch in _iter_example_batches(examples):
            row_indices, features, values = _scale_features(batch, self.ratios)
            dot_products.append(
                np.bincount(row_indices, self.weights[features] * values, len(batch))
            )
        return np.concatenate(dot_products) + self.bias


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model. Its size is fixed by the number of hashed n-grams, at about 9 MB."""

    model: LinearModel
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Empty and null texts use only the bias."""

        def score_batch(texts):
            return pa.array(
                self.calibration(
                    self.model.margins(ngrams.extract_ngram_features(texts))
                )
            )

        return map_texts(score_batch, "double", text)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 6000,
    sample_ngrams: int = 8_000_000,
    cost: float = 1.0,
) -> QualityClassifier:
    """Train on the texts in ``docs`` whose ``doc_id`` has a ``label_col`` of 0 or 1 in ``labels``.

    Examples are sampled in order of id hash, up to ``sample_rows`` untruncated texts with at most
    ``sample_ngrams`` n-gram indicators in total. Probabilities are calibrated on cross-validated
    margins.

    Null ids and null labels are ignored. Duplicate ids produce one example per distinct label. If
    only one class is present, every text is scored with the smoothed class prior; with no examples,
    every score is 0.5. Other columns are ignored.
    """
    sample = _sample_training_examples(
        docs, labels, label_col, sample_rows, sample_ngrams
    )
    return fit_in_task(sample, lambda examples: _fit(examples, cost))


def _fit(sample: pa.Table, cost: float) -> QualityClassifier:
    examples = sample["ngrams"].combine_chunks()
    labels = sample["good"].to_numpy().astype(bool)
    # Stratify with round-robin assignment so the minority class is spread evenly across folds.
    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    margins = np.zeros(len(labels))
    for is_holdout in (folds == fold for fold in range(_NUM_FOLDS)):
        model = LinearModel.fit(examples.filter(~is_holdout), labels[~is_holdout], cost)
        margins[is_holdout] = model.margins(examples.filter(is_holdout))
    return QualityClassifier(
        LinearModel.fit(examples, labels, cost), Calibration.fit(margins, labels)
    )


def log_count_ratios(examples: pa.ListArray, labels: np.ndarray) -> np.ndarray:
    """Return each n-gram's log ratio of smoothed frequencies in the positive and negative classes."""
    pos_counts, neg_counts = (
        np.bincount(
            examples.filter(class_mask).flatten().to_numpy(),
            minlength=ngrams.NUM_FEATURES,
        )
        for class_mask in (labels, ~labels)
    )
    ratios = np.zeros(ngrams.NUM_FEATURES, np.float32)
    is_frequent = (
        pos_counts + neg_counts
        >= _MIN_DOC_FREQUENCIES[
            ngrams.get_feature_family(np.arange(ngrams.NUM_FEATURES))
        ]
    )
    pos_counts = pos_counts[is_frequent] + _SMOOTHING
    neg_counts = neg_counts[is_frequent] + _SMOOTHING
    ratios[is_frequent] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    cost: float,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit hinge-loss weights and a bias on sparse ``rows`` of feature indices and values."""
    weights, bias = np.zeros(num_features), 0.0
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diagonal = [float(values @ values) + 1 for _, values in rows]
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(rows)).tolist():
            features, values = rows[row]
            gradient = signs[row] * (float(weights[features] @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diagonal[row], 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                weights[features] += step * values
                bias, duals[row] = bias + step, dual
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _iter_example_batches(examples: pa.ListArray) -> Iterator[pa.ListArray]:
    starts = range(0, len(examples), _EXAMPLE_BATCH_SIZE)
    return (examples.slice(start, _EXAMPLE_BATCH_SIZE) for start in starts)


def _scale_features(
    examples: pa.ListArray, ratios: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Scale indicators by ``ratios`` and give each family a fixed L2 norm, regardless of text length."""
    features = examples.flatten().to_numpy().astype(np.intp)
    row_indices = np.repeat(
        np.arange(len(examples)), examples.value_lengths().to_numpy()
    )
    values = ratios[features]
    groups = 2 * row_indices + ngrams.get_feature_family(features)
    norms = np.sqrt(np.bincount(groups, values * values, 2 * len(examples))).reshape(
        -1, 2
    )
    return (
        row_indices,
        features,
        values * (_FAMILY_NORMS / np.maximum(norms, 1e-9)).ravel()[groups],
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_ngrams: int
) -> DataFrame:
    sort_keys = [xxhash64("doc_id"), "doc_id", "good"]
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .select("doc_id", (col(label_col) == 1).alias("good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    ngram_features = map_texts(ngrams.extract_ngram_features, "array<int>", col("text"))
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "good", ngram_features.alias("ngrams"))
        .withColumn("so_far", F.sum(size("ngrams")).over(Window.orderBy(*sort_keys)))
        .filter(col("so_far") <= max_ngrams)
    )
