"""Detect and redact PII using boosted trees over candidate spans.

Strict patterns match unambiguous emails, IP addresses, card numbers and phone numbers. Loose
patterns then generate overlapping candidates, which the trees score on format and context. A
candidate is added if its calibrated probability meets the threshold for its PII type. Detection
takes a single pass over the texts, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when, xxhash64

from tallyhouse.llm import pii_candidates
from tallyhouse.llm.batches import fit_in_task, map_batches, map_texts, null_to_empty
from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.pii_candidates import PII_TYPES, Span
from tallyhouse.sources.workspace import materialize, release

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "certain": pa.bool_(),
        }
    )
)
_CANDIDATE_BATCH_SIZE = 20_000
_NUM_FOLDS = 4


@dataclass(frozen=True)
class PiiDetector:
    """A fitted detector: boosted trees, their calibration and a probability threshold per PII type."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in the full text (:data:`SPANS_TYPE`), ordered by start, then type.

        Strict matches are marked ``certain``, are always kept, and may overlap across types.
        Overlapping candidates are resolved by highest score, then longest span, then earliest
        start. Candidates fully covered by strict matches are dropped. An empty or null text has
        no spans.
        """

        def detect_batch(texts):
            spans_by_row = self._detect(texts)
            return pa.array(
                [spans_by_row.get(row, []) for row in range(len(texts))],
                _SPANS_ARROW_TYPE,
            )

        return map_texts(detect_batch, SPANS_TYPE, text)

    def redact(self, text: Column) -> Column:
        """Replace each PII span with a tag such as ``[EMAIL]``, preserving nulls.

        Overlapping spans are merged and use the first span's tag.
        """

        def redact_batch(texts):
            spans_by_row = self._detect(texts)
            mask = np.zeros(len(texts), bool)
            mask[list(spans_by_row)] = True
            redacted = [
                _redact_spans(texts[row].as_py(), spans)
                for row, spans in spans_by_row.items()
            ]
            return pc.replace_with_mask(texts, mask, pa.array(redacted, texts.type))

        return when(text.isNotNull(), map_texts(redact_batch, "string", text))

    def _detect(self, texts: pa.Array) -> dict[int, list[tuple]]:
        rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, pii_candidates.PREFILTER_PATTERN)
        )
        prefiltered_texts = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist()))
        accepted = defaultdict(dict)
        for row, span, margin in self._accepted(prefiltered_texts):
            accepted[row][span] = margin
        return {
            row: _select_spans(text, accepted[row])
            for row, text in prefiltered_texts.items()
        }

    def _accepted(self, texts: dict[int, str]) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (row, span)
            for row in texts
            for span in pii_candidates.find_candidate_spans(texts[row])
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            features = [
                pii_candidates.features(texts[row], span) for row, span in batch
            ]
            margins = self.trees.margins(np.array(features, float))
            for (row, span), margin, probability in zip(
                batch, margins, self.calibration(margins)
            ):
                if probability >= self.thresholds[span.kind]:
                    yield row, span, margin


def fit_detector(
    examples: DataFrame, precision: float = 0.98, sample_candidates: int = 100_000
) -> PiiDetector:
    """Train on ``examples``, each with a ``text`` and ground-truth ``spans`` (kind, start, end).

    Up to ``sample_candidates`` candidates are sampled by hash. Candidates from three quarters of
    the texts train the trees. The rest are held out to calibrate the model and to set each PII
    type's threshold: the lowest probability, from 0.5 up, that achieves ``precision``. If a type
    never achieves it, as when there are no examples, none of its candidates are accepted.
    """

    def featurize_candidates(batches):
        for batch in batches:
            rows = [
                {
                    "draw": example["draw"],
                    "kind": span.kind,
                    "true": span
                    in {Span(**true_span) for true_span in example["spans"] or ()},
                    "features": list(
                        map(float, pii_candidates.features(example["text"], span))
                    ),
                }
                for example in batch.to_pylist()
                for span in pii_candidates.find_candidate_spans(example["text"])
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    text = null_to_empty("text")
    texts = examples.select(xxhash64(text).alias("draw"), text.alias("text"), "spans")
    # Materialize first: generating examples in Python within the same task would permanently leave
    # a second Python worker on each core.
    texts = materialize(texts)
    schema = "draw bigint, kind string, true boolean, features array<double>"
    featurized = map_batches(texts, featurize_candidates, schema)
    sample = featurized.orderBy("draw", "features").limit(sample_candidates)
    detector = fit_in_task(sample, lambda candidates: _fit(candidates, precision))
    release(texts)
    return detector


def _fit(sample: pa.Table, precision: float) -> PiiDetector:
    if not len(sample):
        return PiiDetector(
            BoostedTrees([]), Calibration(0, 0), dict.fromkeys(PII_TYPES, np.inf)
        )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    text_hashes, kinds, labels = (
        sample[name].to_numpy() for name in ("draw", "kind", "true")
    )

    is_holdout = text_hashes % _NUM_FOLDS == 0
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = Calibration.fit(margins, labels)
    thresholds = {
        kind: _find_precision_threshold(
            calibration(margins[kinds == kind]), labels[kinds == kind], precision
        )
        for kind in PII_TYPES
    }
    return PiiDetector(trees, calibration, thresholds)


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.995, 100):
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return np.inf


def _select_spans(text: str, margins: dict[Span, float]) -> list[tuple]:
    selected = [(*span, True) for span in pii_candidates.find_strict_spans(text)]
    strict_mask, candidate_mask = np.zeros((2, len(text)), bool)
    for _, start, end, _ in selected:
        strict_mask[start:end] = True
    for span in sorted(margins, key=lambda s: (-margins[s], s.start - s.end, s.start)):
        span_slice = slice(span.start, span.end)
        if not strict_mask[span_slice].all() and not candidate_mask[span_slice].any():
            candidate_mask[span_slice] = True
            selected.append((*span, False))
    return sorted(
        selected, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2])
    )


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
