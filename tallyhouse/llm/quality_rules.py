"""Quality filtering that flags statistical outliers within each language and source.

Uses only built-in Spark functions. The text is scanned once and never shuffled; the robust
estimates are fitted on a narrow table of per-document counts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm import mcd
from tallyhouse.llm.batches import null_to_empty
from tallyhouse.operators.skew import join_aggregated
from tallyhouse.sources.workspace import materialize, release

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)
# Minimum scale for each feature, used when a group has near-zero variance.
FEATURE_SCALE_FLOORS = {
    "word_length": 0.01,
    "symbol_share": 0.02,
    "capital_share": 0.01,
    "dup_line_share": 0.02,
    "repeat_share": 0.02,
}

# A normal document may repeat one line of about ten words, even if most of its group repeats nothing.
_DUP_LINE_ALLOWANCE = 1
_REPEAT_WORD_ALLOWANCE = 20
_REPEAT_SHARE_ALLOWANCE = 0.25

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3
_POSITION_BITS = 31
_GLOBAL_POOL_KEY = ""


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_lines`` and :data:`COUNT_COLUMNS` for each full text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Symbols are
    ``#*$%&|<>``. Blank lines are ignored, and a line is a duplicate if it equals an earlier one. A
    word is repeated if it is part of a trigram that occurs more than once, first occurrence included.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = (
        docs.select(
            struct(*passthrough_cols).alias("carried"),
            null_to_empty("text").alias("text"),
        )
        .withColumn("words", regexp_extract_all(text, lit(_WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        )
    )
    counts = {
        "n_lines": size(lines),
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_characters(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size("repeated"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return _with_repeated_positions(tokenized_df).select("carried.*", *count_cols)


def evaluate_quality_rules(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support_fraction: float = 0.75,
    tail_probability: float = 1e-6,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and robust ``distance``.

    A document fails the base rules if it has fewer than ``min_words`` words (including empty and
    null texts) or more than ``max_repeat_percent`` repeated words. Failed documents get a null
    distance. The rest are used to fit a minimum covariance determinant (MCD) estimate per group in
    ``group_cols``, and are kept unless the p-value of their Mahalanobis distance, assuming
    normality, is below ``tail_probability``. The distance ignores one duplicate line and twenty
    repeated words, capped at a quarter of the document.

    Null is a valid group key. Documents with identical counts are deduplicated within each group
    before fitting, so duplicates cannot dominate the estimate. Groups with fewer than
    ``min_group_size`` distinct documents fall back to the corpus-wide estimate. Every row gets a
    result, including duplicates and rows with a null id. Other columns are ignored.
    """
    group_key = to_json(struct(*group_cols)).alias("group")
    exceeds_repeat_limit = 100 * col("n_repeat_words") > max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(min_words, 1)) | exceeds_repeat_limit
    stats_df = materialize(
        compute_text_statistics(docs, "doc_id", group_key)
    ).withColumn("base_failed", base_failed)

    distinct_df = stats_df.filter(~col("base_failed")).drop("doc_id").distinct()
    group_sizes_df = (
        distinct_df.groupBy("group").count().filter(col("count") >= min_group_size)
    )
    large_groups_df = materialize(
        group_sizes_df.select("group", col("group").alias("own_pool"))
    )
    pool_keys = explode(array_compact(array("own_pool", lit(_GLOBAL_POOL_KEY))))
    features_df = _with_features(
        join_aggregated(distinct_df, large_groups_df, ["group"])
    )
    features_df = materialize(
        features_df.select(pool_keys.alias(mcd.POOL), *FEATURE_SCALE_FLOORS).hint(
            "rebalance"
        )
    )
    estimates = mcd.fit(features_df, FEATURE_SCALE_FLOORS, support_fraction)
    release(features_df)

    pooled_df = _with_features(stats_df.join(large_groups_df, "group", "left"))
    pooled_df = pooled_df.withColumn(
        mcd.POOL, coalesce("own_pool", lit(_GLOBAL_POOL_KEY))
    )
    base_passed = ~col("base_failed")
    squared_distance = col("squared_distance")
    return mcd.with_squared_distances(
        pooled_df, estimates, list(FEATURE_SCALE_FLOORS)
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (
            base_passed
            & (
                squared_distance
                <= mcd.chi_square_quantile(
                    1 - tail_probability, len(FEATURE_SCALE_FLOORS)
                )
            )
        ).alias("kept"),
        when(base_passed, sqrt(squared_distance)).alias("distance"),
    )


def _with_repeated_positions(tokenized_df: DataFrame) -> DataFrame:
    """Add ``repeated``, the positions in ``words`` covered by a repeated n-gram, without a shuffle.

    Each n-gram is tagged with its position, then sorted so that duplicates are adjacent. The first
    pass sorts hashes packed with their positions into longs. The second compares the exact strings
    of the few n-grams whose hashes match.
    """

    def get_ngram(position):
        return (col("words")[position + offset] for offset in range(_WINDOW_WORDS))

    def pack_hash_and_position(_, position):
        return shiftleft(xxhash64(*get_ngram(position)), _POSITION_BITS).bitwiseOR(
            position
        )

    def to_tagged_ngram(packed):
        position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return concat_ws(" ", *get_ngram(position), position.cast("string"))

    def get_word_positions(tagged):
        start = substring_index(tagged, " ", -1).cast("int")
        return array(*(start + offset for offset in range(_WINDOW_WORDS)))

    first_words = F.slice(
        "words", 1, greatest(size("words") - _WINDOW_WORDS + 1, lit(0))
    )
    candidates = _filter_adjacent_duplicates(
        "hashes", lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_adjacent_duplicates(
        "windows", lambda tagged: substring_index(tagged, " ", _WINDOW_WORDS)
    )
    return (
        tokenized_df.withColumn(
            "hashes", sort_array(transform(first_words, pack_hash_and_position))
        )
        .withColumn("windows", sort_array(transform(candidates, to_tagged_ngram)))
        .withColumn(
            "repeated",
            array_distinct(flatten(transform(duplicates, get_word_positions))),
        )
    )


def _filter_adjacent_duplicates(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same ``key`` as an adjacent element."""

    def has_adjacent_duplicate(element, index):
        prev_key, next_key = (
            key(get(sorted_col, index + offset)) for offset in (-1, 1)
        )
        return key(element).isin(prev_key, next_key)

    return F.filter(sorted_col, has_adjacent_duplicate)


def _with_features(stats_df: DataFrame) -> DataFrame:
    """Add length-normalized features, applying a variance-stabilizing transform to the ratios."""

    def arcsine_ratio(count, total):
        return asin(sqrt(try_divide(count, total)))

    def arcsine_excess_ratio(allowance, count, total):
        allowed_count = least(
            lit(allowance), _REPEAT_SHARE_ALLOWANCE * col(total), count
        )
        return arcsine_ratio(col(count) - allowed_count, total)

    return stats_df.withColumns(
        {
            "word_length": log(try_divide("word_chars", "n_words")),
            "symbol_share": arcsine_ratio("n_symbols", "word_chars"),
            "capital_share": arcsine_ratio("n_capitals", "word_chars"),
            "dup_line_share": arcsine_excess_ratio(
                _DUP_LINE_ALLOWANCE, "n_dup_lines", "n_lines"
            ),
            "repeat_share": arcsine_excess_ratio(
                _REPEAT_WORD_ALLOWANCE, "n_repeat_words", "n_words"
            ),
        }
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return length(
        array_join(regexp_extract_all(text, lit(f"{character_class}+"), 0), "")
    )
