"""Transaction staging and matching across sources.

Two rows from different sources match when their ids are equal and either

* their fingerprints are equal (an exact match), or
* client, account and the full timestamp are equal, and the amounts are within the tolerance.

Ids are not unique, so a row may appear in many pairs. Non-skewed ids are joined directly, with one
shuffle per side. For hot keys, duplicate rows are collapsed into counts before the join and
expanded afterwards.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    levenshtein,
    lit,
    unhex,
)

from tallyhouse.functions.amounts import (
    Number,
    percent_difference,
    within_magnitude_tolerance,
    within_tolerance,
)
from tallyhouse.functions.dates import (
    SECONDS_PER_DAY,
    truncate_to_date,
    seconds_between,
)
from tallyhouse.functions.fingerprints import (
    fingerprint,
    party,
    normalise_account_number,
)
from tallyhouse.operators.range_join import (
    RangeBound,
    ratio_range_bound,
    time_range_bound,
    range_join,
)
from tallyhouse.operators.skew import (
    COPIES,
    collapse_duplicates,
    detect_hot_keys,
    expand_duplicates,
    union_by_name,
    anti_join,
)
from tallyhouse.schemas import (
    LEDGER_ADAPTER_ID,
    STAGED,
    TOTAL,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
)
from tallyhouse.sources.workspace import materialize

DEFAULT_TOLERANCE = 10

# The pair count is quadratic in the rows per id, so ids use a lower hot-key threshold than usual.
_HOT_KEY_THRESHOLD_RATIO = 0.1


def to_staging_schema(df: DataFrame, source_id: int, separator: str = "") -> DataFrame:
    """Cast transactions to the staging types and add their source id and fingerprint."""
    typed = df.withColumns(
        {field.name: col(field.name).cast(field.dataType) for field in TRANSACTIONS}
    )
    return typed.withColumns(
        {
            "adapterid": lit(source_id).cast("long"),
            "hash_val": fingerprint(separator=separator),
        }
    )


def stage(sources: Mapping[int, DataFrame], separator: str = "") -> DataFrame:
    """Convert ``sources``, keyed by source id, to the staging schema and union them."""
    return union_by_name(
        to_staging_schema(df, source_id, separator).select(STAGED.names)
        for source_id, df in sources.items()
    )


def reconcile(
    staged: DataFrame,
    tolerance: Number | None = None,
    primary: int = LEDGER_ADAPTER_ID,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return the ``primary`` source's row for each match, with the other source as ``confirmed_by``.

    Without a ``tolerance`` only exact matches count. Ids that occur in ``existing`` are skipped.
    Secondary sources are never compared with each other.
    """
    is_primary = col("adapterid") == primary
    primary_df = staged.filter(is_primary).select(*TRANSACTION_COLUMNS, "hash_val")
    secondary_df = staged.filter(~is_primary).select(
        *TRANSACTION_COLUMNS, "hash_val", col("adapterid").alias("confirmed_by")
    )
    return find_matching_pairs(
        primary_df, secondary_df, tolerance, "confirmed_by", existing
    )


def find_matching_pairs(
    primary_df: DataFrame,
    secondary_df: DataFrame,
    tolerance: Number | None,
    label_col: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return the primary transaction and secondary ``label_col`` for every matching pair.

    Both inputs must be fingerprinted. Ids that occur in ``existing`` are skipped. Hot keys are
    detected in ``primary_df`` only: for an id that is frequent only in ``secondary_df``, the pair
    count grows linearly, and adaptive query execution handles the skew.
    """
    hot_keys = detect_hot_keys(primary_df, "id", _HOT_KEY_THRESHOLD_RATIO)
    if existing is not None:
        primary_df = anti_join(primary_df, existing, ["id"])
    digest = unhex("hash_val").alias("digest")
    match_columns = ["id"] if tolerance is None else TRANSACTION_COLUMNS
    join_inputs = primary_df.select(*TRANSACTION_COLUMNS, digest), secondary_df.select(
        *match_columns, digest, label_col
    )
    output_columns = [*TRANSACTION_COLUMNS, _other_col(label_col).alias(label_col)]
    if tolerance is None:
        match_condition = _columns_equal("id", "digest")
    else:
        match_condition = (
            _columns_equal("id")
            & _same_day()
            & (_columns_equal("digest") | _matches_within_tolerance(tolerance))
        )

    def join_directly(left, right):
        return left.join(_with_other_prefix(right), match_condition).select(
            output_columns
        )

    def join_hot_keys(left, right):
        left = collapse_duplicates(left)
        right = _with_other_prefix(collapse_duplicates(right))
        if tolerance is None:
            pairs = left.join(right, match_condition)
        else:
            hot_key_condition = match_condition & _same_id_party_and_day()
            pairs = range_join(
                left, right, hot_key_condition, _amount_range_bound(tolerance)
            )
        return expand_duplicates(pairs.select(*output_columns, _pair_count()))

    if hot_keys is None:
        return join_directly(*join_inputs)
    return union_by_name(
        join_fn(*(df.join(broadcast(hot_keys), "id", join_type) for df in join_inputs))
        for join_fn, join_type in (
            (join_directly, "left_anti"),
            (join_hot_keys, "left_semi"),
        )
    )


def find_tolerance_pairs(
    ledger: DataFrame, statements: DataFrame, tolerance: Number = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the pairs whose amounts differ within the tolerance, with the write-off difference."""
    pairs = range_join(
        collapse_duplicates(ledger.select(*TRANSACTION_COLUMNS)),
        _with_other_prefix(
            collapse_duplicates(statements.select(*TRANSACTION_COLUMNS))
        ),
        _matches_within_tolerance(tolerance) & ~_columns_equal("amount"),
        _amount_range_bound(tolerance),
    )
    return expand_duplicates(
        pairs.select(
            "id",
            "client_id",
            "account_number",
            "transaction_date",
            col("amount").alias("bank_amount"),
            _other_col("amount").alias("statement_amount"),
            (col("amount") - _other_col("amount")).cast(TOTAL).alias("difference"),
            percent_difference("amount", _other_col("amount")).alias("diff_pct"),
            _pair_count(),
        )
    )


def find_earliest_confirmations(
    items: DataFrame, records: DataFrame, tolerance: Number = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return distinct matched ``items``, with the earliest matching delivery as ``confirmed_at``.

    Records are first pruned to the minimum and maximum amount in each band. Bands are narrower
    than the tolerance, so an item that matches any amount in a band also matches one of those two.
    Each item is therefore compared with at most a few records per delivery.
    """
    if not 0 <= tolerance < 100:
        raise ValueError(
            f"the tolerance must be at least 0 and below 100, got {tolerance}"
        )
    amount_bound = _amount_range_bound(tolerance)
    first_delivery = F.min("delivered_at").alias("delivered_at")
    candidates = _with_other_prefix(
        materialize(records.groupBy(*TRANSACTION_COLUMNS).agg(first_delivery))
    )
    min_max_amounts = array_distinct(
        array(F.min("other_amount"), F.max("other_amount"))
    )
    pruned_candidates = (
        candidates.groupBy(
            *candidates.drop("other_amount").columns, amount_bound.right_band()
        )
        .agg(min_max_amounts.alias("other_amount"))
        .withColumn("other_amount", explode("other_amount"))
    )
    exact_pairs = items.join(
        candidates, _same_id_party_and_day() & _columns_equal("amount")
    )
    tolerance_pairs = range_join(
        items,
        pruned_candidates,
        _matches_within_tolerance(tolerance) & ~_columns_equal("amount"),
        amount_bound,
    )
    return (
        union_by_name(
            pairs.select(*items.columns, "other_delivered_at")
            for pairs in (exact_pairs, tolerance_pairs)
        )
        .groupBy(items.columns)
        .agg(F.min("other_delivered_at").alias("confirmed_at"))
    )


def find_field_tolerance_pairs(
    ledger: DataFrame,
    payments: DataFrame,
    max_seconds: int = SECONDS_PER_DAY,
    max_edits: int = 1,
    max_percent: Number = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Match distinct ledger rows to payments on id and client, with per-field tolerances.

    Timestamps may differ by ``max_seconds``, normalised account numbers by an edit distance of
    ``max_edits``, and amounts by ``max_percent`` of the larger magnitude. All bounds are inclusive.
    """
    seconds_apart = seconds_between("transaction_date", _other_col("transaction_date"))
    edit_distance = levenshtein(
        normalise_account_number("account_number"),
        normalise_account_number(_other_col("account_number")),
    )
    pairs = range_join(
        ledger.select(*TRANSACTION_COLUMNS).distinct(),
        _with_other_prefix(payments),
        _columns_equal("id", "client_id")
        & (F.abs(seconds_apart) <= max_seconds)
        & within_magnitude_tolerance("amount", _other_col("amount"), max_percent)
        & (edit_distance <= max_edits),
        time_range_bound("transaction_date", "other_transaction_date", max_seconds),
        ratio_range_bound("amount", "other_amount", max_percent),
    )
    return pairs.select(
        *TRANSACTION_COLUMNS,
        _other_col("message_id").alias("message_id"),
        seconds_apart.alias("seconds_apart"),
        edit_distance.alias("account_edits"),
        (_other_col("amount") - col("amount")).cast(TOTAL).alias("amount_diff"),
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _other_col(name: str) -> Column:
    return col(f"other_{name}")


def _columns_equal(first: str, *rest: str) -> Column:
    is_equal = col(first) == _other_col(first)
    return is_equal & _columns_equal(*rest) if rest else is_equal


def _pair_count() -> Column:
    return (col(COPIES) * _other_col(COPIES)).alias(COPIES)


def _same_day() -> Column:
    return truncate_to_date("transaction_date") == truncate_to_date(
        _other_col("transaction_date")
    )


def _same_id_party_and_day() -> Column:
    """Build the condition implied by both match types. The wider join key reduces skew on id."""
    same_party = party() == party(_other_col("client_id"), _other_col("account_number"))
    return _columns_equal("id") & same_party & _same_day()


def _matches_within_tolerance(tolerance: Number) -> Column:
    same_fields = _columns_equal(
        "id", "client_id", "account_number", "transaction_date"
    )
    return same_fields & within_tolerance("amount", _other_col("amount"), tolerance)


def _amount_range_bound(tolerance: Number) -> RangeBound:
    return ratio_range_bound("amount", "other_amount", tolerance, negatives_pass=True)
