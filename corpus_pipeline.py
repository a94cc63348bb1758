"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the document
schema, so a stage's output can be persisted, inspected and used to resume the pipeline.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse.llm import decontamination, pii, quality_classifier, simhash
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.queries import (
    QUALITY_SCORE_THRESHOLD,
    pack_for_training,
    read_table,
)
from tallyhouse.session import get_session
from tallyhouse.sources.workspace import (
    materialize,
    replace_materialized,
    workspace_scope,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the ``labels`` table and drop documents below the threshold."""
    classifier = quality_classifier.fit_classifier(
        docs, read_table(spark, sf_dir, "labels")
    )
    return docs.filter(classifier.score(col("text")) >= QUALITY_SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_leaks(docs, leaks)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are kept; null text stays null."""
    detector = pii.fit_detector(generate_synthetic_examples(docs))
    redacted = docs.withColumn("text", detector.redact(col("text")))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a packed sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("pii_redaction", redact_pii),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    docs = materialize(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    with workspace_scope():
        run(get_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
