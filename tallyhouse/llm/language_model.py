"""Score documents by their marginal likelihood under a subword unigram model.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word
lattices, and each distinct word in the corpus is scored only once. Scores for the most frequent
words are broadcast to avoid skew from hot join keys. All other words are looked up with a join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    signum,
)

from tallyhouse.llm.batches import (
    Batches,
    map_batches,
    null_to_empty,
    pieces,
    slice_by_weight,
)
from tallyhouse.llm.lattice import Lattice, Vocabulary
from tallyhouse.llm.vectors import sum_vectors
from tallyhouse.llm.words import Words
from tallyhouse.sources.workspace import materialize, replace_materialized

_TEXT_BATCH_BYTES = 6 << 20
_LATTICE_BATCH_BYTES = 1 << 17
_MAX_COMMON_WORD_LENGTH = 64
# Terms that each word occurrence contributes to its document's totals.
_SCORE_TERMS = ("known", "log_count", "log_likelihood")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    em_iterations: int = 2,
    prior_weight: float = 1000.0,
    common_words: int = 300_000,
) -> DataFrame:
    """Score each document's full text, training on the rows where ``held_out`` is not true.

    A text's tokens are its words, with A-Z lower-cased, plus an end-of-document token. ``score`` is
    the log10 of its probability summed over all segmentations into pieces. The set of pieces is
    fixed. Their weights are initialised from the vocabulary and fitted to all training words with
    ``em_iterations`` steps of expectation maximisation, in which the vocabulary's prior counts as
    ``prior_weight`` observations.

    ``base_score`` is a baseline: the log10 probability under a word model with add-one smoothing.
    The other columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` and per-token ``perplexity``. At most ``common_words`` short words
    are broadcast; this does not affect the results.

    An empty or null text has only the end-of-document token. Every row is scored and counted,
    including duplicates and rows with a null id. With no training data, the vocabulary's weights
    are used unchanged. Other input columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        null_to_empty("text").alias("text"),
    )
    partial_counts = map_batches(
        texts.drop("doc_id"), _count_words, "word binary, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    train_counts = word_counts.filter("count > 0")
    num_train_docs = texts.filter(~col("held_out")).count()
    num_words, num_distinct = train_counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    train_tokens = num_words + num_train_docs
    train_types = num_distinct + (num_train_docs > 0)

    log_probs = np.log(vocabulary.prior)
    for _ in range(em_iterations):
        expected_counts = _compute_expected_counts(train_counts, vocabulary, log_probs)
        expected_counts[-1] = num_train_docs
        smoothed_counts = expected_counts + prior_weight * vocabulary.prior
        log_probs = np.log(smoothed_counts / smoothed_counts.sum())

    lexicon = replace_materialized(
        word_counts, _build_lexicon(word_counts, vocabulary, log_probs)
    )
    n_tokens = col("n_words") + 1
    log_denominator = math.log10(train_tokens + train_types + 1)
    score = (col("log_likelihood") + float(log_probs[-1])) / math.log(10)
    return _sum_terms(texts, lexicon, common_words).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(num_train_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_count")
            + math.log10(num_train_docs + 1)
            - n_tokens * log_denominator
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _count_words(batches: Batches) -> Batches:
    """Yield each chunk's distinct words with their training counts, which may be zero."""
    for chunk, words in _iter_word_batches(batches):
        encoded = words.binaries().dictionary_encode()
        is_training = ~np.repeat(
            chunk["held_out"].to_numpy(zero_copy_only=False), words.counts
        )
        counts = np.bincount(
            encoded.indices.to_numpy()[is_training], minlength=len(encoded.dictionary)
        )
        yield pa.record_batch({"word": encoded.dictionary, "count": counts})


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    def run_e_step(batches):
        for chunk, lattice in _iter_lattices(batches, vocabulary):
            yield lattice.expected_counts(log_probs, chunk["count"].to_numpy())

    return sum_vectors(word_counts, run_e_step, len(log_probs))


def _build_lexicon(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> DataFrame:
    def score_words(batches):
        for chunk, lattice in _iter_lattices(batches, vocabulary):
            yield chunk.append_column(
                "log_likelihood", pa.array(lattice.log_likelihoods(log_probs))
            )

    scored_words = map_batches(
        word_counts, score_words, "word binary, count bigint, log_likelihood double"
    )
    count = col("count")
    return scored_words.withColumns(
        {"known": signum(count), "log_count": log10(count + 1)}
    )


def _collect_common_words(lexicon: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect up to ``limit`` frequent short words, using the lowest power-of-two count cutoff."""
    short_words = lexicon.filter(length("word") <= _MAX_COMMON_WORD_LENGTH)
    frequency_bucket = floor(log2(col("count") + 1))
    min_bucket, total_words = 64, 0
    for bucket, num_words in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        total_words += num_words
        min_bucket = bucket if total_words <= limit else min_bucket
    table = (
        short_words.filter(frequency_bucket >= min_bucket)
        .select("word", *_SCORE_TERMS)
        .toArrow()
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _sum_terms(texts: DataFrame, lexicon: DataFrame, common_words: int) -> DataFrame:
    common_lexicon = _collect_common_words(lexicon, common_words)

    def sum_common_terms(batches):
        for chunk, words in _iter_word_batches(batches):
            word_bytes = words.binaries()
            indices = (
                pc.index_in(word_bytes, common_lexicon["word"]).fill_null(-1).to_numpy()
            )
            rare_positions = np.flatnonzero(indices < 0)
            common_indices, row_indices = (
                indices[indices >= 0],
                words.owners[indices >= 0],
            )
            sums = {
                term: np.bincount(
                    row_indices,
                    common_lexicon[term].to_numpy()[common_indices],
                    len(chunk),
                ).astype(float)
                for term in _SCORE_TERMS
            }
            offsets = np.searchsorted(rare_positions, words.bounds).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_words": words.counts,
                }
                | sums
                | {
                    "rare": pa.ListArray.from_arrays(
                        offsets, word_bytes.take(rare_positions)
                    )
                }
            )

    term_fields = ", ".join(f"{term} double" for term in _SCORE_TERMS)
    schema = f"doc_id bigint, held_out boolean, n_words bigint, {term_fields}, rare array<binary>"
    common_sums = map_batches(texts, sum_common_terms, schema)
    common_sums = materialize(
        common_sums.withColumn("row_no", monotonically_increasing_id())
    )
    rare_sums = (
        common_sums.select("row_no", explode("rare").alias("word"))
        .join(lexicon, "word")
        .groupBy("row_no")
        .agg(*(F.sum(term).alias(f"rare_{term}") for term in _SCORE_TERMS))
    )
    return common_sums.join(rare_sums, "row_no", "left").withColumns(
        {term: col(term) + coalesce(f"rare_{term}", lit(0.0)) for term in _SCORE_TERMS}
    )


def _iter_word_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk_slice in pieces(batch["text"], _TEXT_BATCH_BYTES):
            yield batch[chunk_slice], Words.of(batch["text"][chunk_slice])


def _iter_lattices(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in batches:
        for chunk_slice in slice_by_weight(
            pc.binary_length(batch["word"]).to_numpy(), _LATTICE_BATCH_BYTES
        ):
            yield batch[chunk_slice], Lattice(vocabulary, batch["word"][chunk_slice])
