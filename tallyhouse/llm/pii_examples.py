"""Generate synthetic training examples for the PII detector when a corpus has no labels.

Synthetic PII and similar-looking non-PII values are inserted into text sampled from the corpus,
with and without context keywords, so the ground-truth spans are known.
"""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, substring, xxhash64

from tallyhouse.llm.batches import map_batches, null_to_empty
from tallyhouse.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_TYPES,
    iban_remainder,
    luhn_sum,
)

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# In a template, "{d4}" is four characters from alphabet d, and "{a3-9}" is three to nine from a.
_ALPHABETS = {
    "d": string.digits,
    "n": "2345678",
    "a": string.ascii_lowercase,
    "u": string.ascii_lowercase + "éöñç",
    "A": string.ascii_uppercase + "234567",
    "h": "0123456789abcdef",
    "m": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits * 2 + "!#$%&*",
    "b": "12",
    "q": "01234",
}
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w)(\d+)(?:-(\d+))?\}")
# Formats that are recognisable as PII without context.
_STANDALONE_TEMPLATES = {
    "email": [
        "{a3-9}.{d2}@{a4-8}.example.com",
        "{u3-9}@{u4-9}.example",
        "{a3-9} [at] {a4-9} [dot] {a2-3}",
        "{a3-9}.{a3-9}(at){a4-9}.{a2-3}",
        "{a3-9} @ {a4-9}.{a2-3}",
    ],
    "ip": [
        "{n1}{d1}.{b1}{q2}.{d1-2}.{b1}{q2}",
        "{b1}{q2}[.]{d2}[.]{b1}{q2}[.]{d1-2}",
        "2001:db8:{h1-4}::{h1-4}",
        "2{h3}" + ":{h1-4}" * 7,
    ],
    "card": [
        *(
            sep.join([f"{prefix}{{d3}}", *["{d4}"] * 3])
            for prefix in "456"
            for sep in ["", *" -."]
        ),
        "37{d2} {d6} {d5}",
    ],
    "phone": [
        "+1 ({n3}) 555-{d4}",
        "({n1}{d2}) {n1}{d2}-{d4}",
        "{n1}{d2}-{n1}{d2}-{d4}",
        "{n1}{d2}.{n1}{d2}.{d4}",
        "+{n2} {d2-3} {d3-4} {d4}",
        "+{n2}{d9}",
        "0{n1} {d2} {d2} {d2} {d2}",
    ],
    "ssn": ["{b1}{d2}-{n1}{d1}-{d3}{n1}", "{n1}{q2}-{d1}{n1}-{n1}{d3}"],
    "iban": [
        "DE00{d18}",
        "DE00" + " {d4}" * 4 + " {d2}",
        "GB00 {A4} {d4} {d4} {d4} {d2}",
        "FR00{d23}",
        "ES00" + " {d4}" * 5,
    ],
    "secret": ["AKIA{A16}", "AKIA{A16}", "ghp_{m36}", "sk_live_{m24}"],
}
# Formats that count as PII only when preceded by a context keyword for their type.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "phone": ["{n1}{d9}", "{n1}{d2}-{d4}", "0{d2-4} {d6-7}", "{n1}{d2} {d3} {d3-4}"],
    "ssn": ["{b1}{d2}{n2}{d3}{n1}", "{b1}{d2} {n2} {d3}{n1}"],
    "secret": ["{h16-40}", "{h40}", "{m20-44}", "{p8-18}"],
}
_NON_PII_TEMPLATES = [
    *(
        template
        for templates in _CONTEXT_DEPENDENT_TEMPLATES.values()
        for template in templates
    ),
    "20{q2}-0{n1}-{b1}{d1}",
    "{b1}{d1}.0{n1}.19{d2}",
    "20{q2}/0{n1}/{b1}{d1} 1{d1}:{q1}{d1}:{q1}{d1}",
    "19{d2}-20{q2}",
    "{n1-3} {d3} {d3}",
    "{n1-3}.{d3}.{d3}",
    "{d1-5}.{d4-9}",
    "978-{d1}-{d3}-{d5}-{d1}",
    "{n1}{d4}-{d4}",
    "{d1-2}.{d1-2}.{d1-2}.{n1}9{d1}",
    "9{d2}.{d1-3}.{d1-3}.{d1-3}",
    " ".join(["{d1-4}"] * 6),
    "{d7-11}",
    "{d20-24}",
    "{h8}-{h4}-{h4}-{h4}-{h12}",
    "{a4-9}={a8-14}",
    "{a4-9}: {a8-14}",
    "https://{a4-9}.example/{a4-12}/{a3-9}-{a3-9}-{d2-6}",
    "{a3-9}@{d1}.{d1-2}",
    "{d1-2} @ {d1-2}.{d2}",
    "{A2}{d14-20}",
]
_PREFIX_TEMPLATES = ["{} ", "{}: ", "{} is ", "{}=", '{} = "', "{} number "]
_PASSAGE_LENGTH = 400


def generate_synthetic_examples(
    docs: DataFrame, examples: int = 6000, max_passages: int = 500
) -> DataFrame:
    """Generate short examples (:data:`EXAMPLE_SCHEMA`) using words from up to ``max_passages`` documents."""
    text = null_to_empty("text")
    start = greatest((F.length(text) - _PASSAGE_LENGTH) / 2, lit(1)).cast("int")
    passage = substring(text, start, _PASSAGE_LENGTH)
    passages = docs.select(
        xxhash64("doc_id", text).alias("draw"), passage.alias("passage")
    )
    sample = passages.orderBy("draw", "passage").limit(max_passages).collect()
    words = re.findall(
        r"\b[^\W\d_]{1,19}\b[.,]?", " ".join(row.passage for row in sample)
    ) or [""]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})

    def generate_batches(batches):
        for batch in batches:
            rows = [
                _generate_example(Random(seed), words)
                for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        docs.sparkSession.range(examples), generate_batches, EXAMPLE_SCHEMA
    )


def _generate_example(rng: Random, words: list[str]) -> dict:
    def sample_filler_text(word_counts):
        start = rng.randrange(len(words))
        return "".join(
            f"{word} " for word in words[start : start + rng.choice(word_counts)]
        )

    text, spans = sample_filler_text([0, 2, 5, 5]), []
    for _ in range(2):
        kind, prefix, value = _generate_value(rng)
        text += prefix
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        closing_quote = '"' if prefix.endswith('"') else ""
        text += value + closing_quote + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        text += sample_filler_text([0, 3, 6])
    return {"text": text, "spans": spans}


def _generate_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, prefix, value)`` tuple, where ``kind`` is None for non-PII."""

    def sample_prefix(category, probability):
        keyword = rng.choice([str.lower, str.title, str.upper])(
            rng.choice(CONTEXT_KEYWORDS[category])
        )
        return (
            rng.choice(_PREFIX_TEMPLATES).format(keyword)
            if rng.random() < probability
            else ""
        )

    kind, draw = rng.choice(PII_TYPES), rng.random()
    if draw < 0.4:
        return (
            None,
            sample_prefix("harmless", 0.4),
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
        )
    if draw < 0.65 and kind in _CONTEXT_DEPENDENT_TEMPLATES:
        return (
            kind,
            sample_prefix(kind, 1),
            _fill_template(rng.choice(_CONTEXT_DEPENDENT_TEMPLATES[kind]), rng),
        )
    value = _fill_template(rng.choice(_STANDALONE_TEMPLATES[kind]), rng)
    checksum_error = (
        rng.randint(1, 9) if draw < 0.55 and kind in ("card", "iban") else 0
    )
    if kind == "card":
        value = value[:-1] + str(
            (checksum_error - luhn_sum(re.sub(r"\D", "", value[:-1]) + "0")) % 10
        )
    if kind == "iban":
        check_digits = (
            98 - iban_remainder(value.replace(" ", "")) + checksum_error
        ) % 100
        value = f"{value[:2]}{check_digits:02d}{value[4:]}"
    return (
        (None, sample_prefix("harmless", 0.3), value)
        if checksum_error
        else (kind, sample_prefix(kind, 0.3), value)
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match):
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
