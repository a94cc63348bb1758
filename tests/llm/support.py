"""Small synthetic corpora and helpers for the tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu yé zö".split()
# Names that operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row hash id size Shard slot range place key member first fingerprint lane ids count word "
    "words group pool score found spans held_out carried kept good payload digest record_id"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        is_sentence_start = not parts or "." in parts[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.title() if is_sentence_start else word) + separator)
    return "".join(parts).strip()


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing A-Z if ``lower`` is true."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, unusual or very long text, and null or duplicate IDs."""
    return [
        (-7, None),
        (1001, ""),
        (1002, " \t\n\r\x0b\x0c "),
        (1003, "One"),
        (1004, "two  WORDS\n"),
        (1005, "ÉCOLE école ΟΔΟΣ 日本語 🙂🙂 no break      x \x00 nul\x1f a"),
        (1006, "It's <|endoftext|> they'll ''s x ≠ a≠ 1,5 ▁ \n\n  end  "),
        (1007, generate_text(1007, 60_000)),
        (1008, "x" * 20_000),
        (1009, generate_text(1009, 70)),
        (1009, generate_text(1009, 70)),
        (1009, generate_text(1010, 80)),
        (None, generate_text(1011, 90)),
        (None, None),
        (2**62, generate_text(1009, 70)),
    ]


def corpus(num_docs: int) -> list[tuple[int | None, str | None]]:
    """Return ``num_docs`` regular documents followed by the edge-case rows."""
    return [
        (n, generate_text(n, 50 + n * 37 % 400)) for n in range(num_docs)
    ] + make_edge_case_rows()


def create_df(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = spark.createDataFrame(rows, schema)
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by :func:`sort_nulls_first`."""
    return sort_nulls_first(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def load_sample_texts(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Load the documents in ``data_dir`` as ``(doc_id, text)`` tuples, sorted by ID."""
    return listed(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
