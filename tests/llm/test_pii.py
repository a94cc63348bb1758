"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import pii, pii_candidates, queries
from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from tests.llm.support import (
    corpus,
    create_df,
    sort_nulls_first,
    listed,
    load_sample_texts,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "🙂 write to ada.l@mail.example.org.": "🙂 write to [EMAIL].",
    "or to ada [at] example [dot] org today": "or to [EMAIL] today",
    "from 192.0.2.17 and 2001:db8::8a2e:370 alike": "from [IP] and [IP] alike",
    "paid with 4111 1111 1111 1111, twice": "paid with [CARD], twice",
    "seen at 198.51.100.7 4111111111111111 once": "seen at [IP] [CARD] once",
    "ring +1 (202) 555-0143 or (202) 555-0178 now": "ring [PHONE] or [PHONE] now",
    "my phone: 2025550143 at home": "my phone: [PHONE] at home",
    "the SSN is 219-45-6782 it says": "the SSN is [SSN] it says",
    "send it to DE89 3704 0044 0532 0130 00 please": "send it to [IBAN] please",
    "with password=k3Jx9Qm2Lp7w set": "with password=[SECRET] set",
}
NON_PII_TEXTS = [
    "order 2025550143 was shipped on 2024-03-15",
    "the number 4111111111111112 fails its check",
    "version 10.4.2.981 of Licence 4.0, in 1999-2004",
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8 fixed it",
    "about 12 345 678 people, or 3.14159265 each",
]


def is_valid_pii(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid_pii(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(generate_synthetic_examples(create_df(spark, corpus(30))))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- ()0é", "b.c", "1.2", "256", "+1 ", "4111", "11111111"]
        )
    )
)
def test_strict_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert list(pii_candidates.find_strict_spans(text)) == reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "7", "a.", "a@", "-", "+1 ", "AB12", "f:", "=x", "AKIA"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * (100_000 // len(unit)) + " @"
    start_time = time.process_time()
    list(pii_candidates.find_strict_spans(text))
    pii_candidates.find_candidate_spans(text)
    assert time.process_time() - start_time < 3


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.2)
    model = BoostedTrees.fit(features[:3000], labels[:3000], trees=20, depth=3)
    assert ((model.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.97


def test_redacts_pii_and_preserves_non_pii_and_edge_case_rows(spark, detector):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *(text for _, text in corpus(5))]
    docs = create_df(spark, list(enumerate(texts)))
    actual = listed(docs.select("doc_id", detector.redact(col("text"))))
    assert [text for _, text in actual] == [
        REDACTION_CASES.get(text, text) for text in texts
    ]


def test_boosted_trees_improve_recall_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(
        create_df(spark, corpus(3)), examples=7500
    ).offset(6000)
    expected, detected, strict = set(), set(), set()
    for n, row in enumerate(
        held_out_df.withColumn("found", detector.spans(col("text"))).collect()
    ):
        expected |= {(n, *span) for span in row.spans}
        detected |= {(n, *span[:3]) for span in row.found}
        strict |= {(n, *span[:3]) for span in row.found if span.certain}
    assert (
        len(strict & expected)
        < 0.4 * len(expected)
        < 0.95 * len(expected)
        < len(detected & expected)
    )
    assert len((detected - strict) & expected) > 0.95 * len(detected - strict)


def test_detects_only_strict_spans_without_training_examples(spark):
    assert generate_synthetic_examples(create_df(spark, []), examples=10).count() == 10
    strict_detector = pii.fit_detector(
        spark.createDataFrame([(None, None)], EXAMPLE_SCHEMA)
    )
    docs = create_df(spark, [(1, "ba " * 200_000 + "a@b.example (202) 555-0178")])
    spans = docs.select(strict_detector.spans(col("text"))).first()[0]
    assert spans == [("email", 600_000, 600_011, True)]
    assert (
        create_df(spark, []).select(strict_detector.redact(col("text"))).collect() == []
    )


def test_query_matches_reference_regexes(spark, sample_dir):
    expected = []
    for doc_id, text in load_sample_texts(spark, sample_dir):
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert listed(
        queries.pii_detections(spark, sample_dir).drop("spans")
    ) == sort_nulls_first(expected)
