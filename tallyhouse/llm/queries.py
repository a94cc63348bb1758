"""Predefined corpus queries. Each runs one operator on a full table and summarizes the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from tallyhouse.llm import (
    decontamination,
    language_model,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_files,
    warc,
)
from tallyhouse.llm.batches import null_to_empty
from tallyhouse.llm.lattice import Vocabulary
from tallyhouse.llm.pii_candidates import STRICT_PII_TYPES
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.tokens import get_tokenizer_path
from tallyhouse.operators.skew import join_aggregated
from tallyhouse.sources.workspace import new_scratch_path

QUALITY_SCORE_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC, read them back and summarize each record."""
    path = new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), path, min_revisit_bytes=100)
    records_df = warc.summarize(warc.read_chunks(spark, path))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def lattice_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities under subword and word models, holding out 1 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(get_tokenizer_path("piece_bpe_32k.model"))
    return language_model.score_documents(docs, vocabulary, held_out=in_fold(7, 2))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    docs = read_table(spark, data_dir, "documents")
    components_df = simhash.find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the default tokenizer and sequence length, adding a checksum per chunk."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    packed_df = packing.pack_documents(docs, tokenizer_path, end_id=2, capacity=1024)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents, with their benchmark match count and closest item by edit distance."""
    docs = read_table(spark, data_dir, "documents")
    leaks_df = decontamination.find_leaks(
        docs, read_table(spark, data_dir, "benchmark")
    )
    summary_df = (
        leaks_df.distinct()
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.min(struct("edits", "item_id")).alias("closest"),
        )
    )
    return join_aggregated(docs.select("doc_id"), summary_df, ["doc_id"]).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.edits",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 3 of 4 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    score = quality_classifier.fit_classifier(docs, train_labels_df).score(col("text"))
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    )


def pii_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of those marked ``certain``."""

    def format_spans(spans):
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_certain_spans(pii_type):
        return size(F.filter(certain_spans, lambda span: span.kind == pii_type)).cast(
            "long"
        )

    docs = read_table(spark, data_dir, "documents")
    spans = pii.fit_detector(generate_synthetic_examples(docs)).spans(col("text"))
    certain_spans = F.filter("found", lambda span: span.certain)
    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            count_certain_spans(pii_type).alias(f"n_{pii_type}")
            for pii_type in STRICT_PII_TYPES
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files, read them back and summarize each document."""
    path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    decoded_df = token_files.read_token_files(spark, path)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    results_df = quality_rules.evaluate_quality_rules(
        read_table(spark, data_dir, "documents")
    )
    return results_df.drop("n_capitals")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    return sharding.shard_by_bytes(
        read_table(spark, data_dir, "documents"), shards=16
    ).select(
        "doc_id",
        "size",
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
