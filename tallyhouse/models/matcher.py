"""Match gateway payments to ledger transactions without using the transaction ID.

Payments that have an ID serve as labelled training data. A logistic regression learns a weight for
each match feature from them, and then scores the candidate matches of other payments.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    inline,
    levenshtein,
    lit,
    monotonically_increasing_id,
    right,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.amounts import exact
from tallyhouse.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds,
    start_of_day,
    seconds_between,
)
from tallyhouse.functions.fingerprints import normalise_account_number
from tallyhouse.operators.range_join import (
    ratio_range_bound,
    time_range_bound,
    assign_range_bins,
)
from tallyhouse.operators.running import (
    running_max,
    integer_block,
    reverse_running_min,
    with_running_aggregates,
)
from tallyhouse.operators.skew import join_aggregated, union_by_name, semi_join
from tallyhouse.schemas import AMOUNT
from tallyhouse.sources.gateway import PAYMENT, of_type
from tallyhouse.sources.workspace import materialize, materialize_with_cleanup, release

_CONTENT_COLUMNS = ["client_id", "account_number", "transaction_date", "amount"]
# Each tuple lists the blocking columns, which must match exactly, followed by the sort column.
_NEIGHBOUR_SEARCH_KEYS = [
    ("client_id", "time", "units"),
    ("account", "time", "units"),
    ("client_id", "units", "time"),
    ("account", "units", "time"),
]
_ACCOUNT_TIME_KEYS = [("client_id", "account", "time")]
_ACCOUNT_AMOUNT_KEYS = [("client_id", "account", "time", "units")]
# Maximum time and amount differences that still count as an approximate match.
_MAX_TIME_DIFF_SECONDS = 4 * SECONDS_PER_DAY
_MAX_AMOUNT_DIFF_PERCENT = 12
# Multipliers that reserve digits for the time difference and ID in a candidate's packed rank.
_SECONDS_SPAN = 10**6
_ID_SPAN = 10**20


@dataclass(frozen=True)
class MatchModel:
    """A fitted model of the log-odds of a match: an intercept and one weight per match feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, candidates: DataFrame) -> "MatchModel":
        """Fit the model on candidate pairs, using ``stated_id`` as the ground truth.

        Candidates are aggregated into counts per feature pattern to keep the training set small.
        Two prior examples (all features match, none match) stabilise the fit when data is limited.
        """
        features = _match_features()
        labelled = candidates.select(
            *(feature.cast("int").alias(name) for name, feature in features.items()),
            (col("stated_id") == col("row.id")).cast("int").alias("label"),
        )
        pattern_counts = (
            labelled.groupBy(labelled.columns)
            .count()
            .select(array(*features).alias("pattern"), "label", "count")
        )
        label = col("id").cast("int")
        prior = candidates.sparkSession.range(0, 2, numPartitions=1).select(
            array_repeat(label, len(features)).alias("pattern"),
            label.alias("label"),
            lit(1).alias("count"),
        )
        # Sort in one partition for a deterministic fit. There are at most a few thousand patterns.
        ordered = (
            union_by_name([pattern_counts, prior])
            .repartition(1)
            .sortWithinPartitions(prior.columns)
        )
        examples = materialize(ordered)
        model = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
        ).fit(examples.withColumn("features", array_to_vector(col("pattern"))))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def score(self) -> Column:
        """Return the probability that a candidate pair is a true match."""
        terms = [
            self.weights[name] * feature.cast("int")
            for name, feature in _match_features().items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def match_payments(
    ledger: DataFrame, messages: DataFrame, train_before: date, min_score: float = 0.05
) -> DataFrame:
    """Predict the ledger ID of each payment received on or after ``train_before``.

    ``predicted_id`` and ``score`` are null when no candidate reaches ``min_score``. The payment's
    own ID is returned as ``stated_id`` and is not used in the prediction.
    """
    is_training = col("is_training")
    payments = (
        of_type(messages, PAYMENT)
        .dropna(subset=_CONTENT_COLUMNS)
        .select(
            "message_id",
            col("id").alias("stated_id"),
            (col("received_at") < start_of_day(train_before)).alias("is_training"),
            *_CONTENT_COLUMNS,
        )
        .filter(~is_training | col("stated_id").isNotNull())
        .distinct()
    )
    candidates = with_candidates(payments, ledger)
    model = MatchModel.fit(candidates.filter(is_training & col("row").isNotNull()))
    return _select_best_matches(
        candidates.filter(~is_training), model.score(), min_score
    )


def with_candidates(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pair each payment with every candidate ledger ``row``, or with null if there are none.

    An exact match is a payment's only candidate and is excluded from approximate matching. Other
    payments are paired with every unmatched row for the same account within four days and 12% of
    the amount. They are also paired with their nearest unmatched neighbours by amount or time among
    rows that share a blocking key, at any distance and including ties. Range binning and sorting
    avoid comparing all of a client's rows. Later payments do not affect the candidates of payments
    marked ``is_training``.

    The number of in-range pairs is quadratic in an account's activity, so they are not
    materialized. They are computed lazily and should be aggregated directly by the caller.
    """
    ledger_rows = materialize_with_cleanup(_select_canonical_ids, ledger)
    joined = materialize(payments.join(ledger_rows, _CONTENT_COLUMNS, "left"))
    exact_matches = joined.filter(col("row_no").isNotNull())
    matched_rows = exact_matches.groupBy("row_no").agg(
        bool_or("is_training").alias("claimed_early")
    )
    eligible_rows = materialize(
        ledger_rows.join(matched_rows, "row_no", "left").filter(
            ~col("claimed_early").eqNullSafe(True)
        )
    )
    release(ledger_rows)
    eligible_splits = when(col("claimed_early").isNull(), lit([True, False])).otherwise(
        lit([True])
    )
    rows_by_split = _with_matching_columns(eligible_rows).withColumn(
        "is_training", explode(eligible_splits)
    )
    unmatched_payments = materialize(
        joined.filter(col("row_no").isNull()).select(payments.columns)
    )
    nearest_pairs = materialize_with_cleanup(
        _join_nearest_rows,
        _with_matching_columns(unmatched_payments),
        rows_by_split,
        eligible_rows,
    )
    payment_columns = nearest_pairs.drop("row").columns
    range_probes = nearest_pairs.select(
        *payment_columns, col("row").isNull().alias("is_lone")
    ).distinct()
    range_pairs = _join_rows_in_range(range_probes, rows_by_split)
    return union_by_name(
        [
            _with_matching_columns(exact_matches).select(
                *payment_columns, _ledger_row_struct().alias("row")
            ),
            nearest_pairs.filter(
                col("row").isNotNull() & ~_is_in_range().eqNullSafe(True)
            ),
            range_pairs.filter(col("row").isNotNull() | col("is_lone")).drop("is_lone"),
        ]
    )


def _select_best_matches(
    candidates: DataFrame, score: Column, min_score: float
) -> DataFrame:
    """Select the highest-scoring candidate for each payment.

    Ties are broken by amount difference, then time difference, then ID. Taking the minimum of a
    struct requires a sort-based aggregation, so candidates with equal scores (the majority) are
    first reduced using a packed numeric rank, which needs no sort.
    """
    payment_keys = ["message_id", "stated_id"]
    seconds = col("seconds")
    scored = candidates.select(
        *payment_keys,
        score.alias("score"),
        _amount_diff_units().alias("units"),
        _time_diff_seconds().alias("seconds"),
        "row.id",
    )
    distance = col("units") * _SECONDS_SPAN + seconds % _SECONDS_SPAN
    rank = distance * exact(_ID_SPAN) + coalesce("id", exact(-_ID_SPAN // 2))
    top_candidates = scored.groupBy(
        *payment_keys,
        "score",
        (seconds - seconds % _SECONDS_SPAN).alias("seconds_beyond"),
    ).agg(F.min(distance).alias("distance"), F.min(rank).alias("rank"))
    min_distance = col("distance")
    sort_key = struct(
        (-col("score")).alias("doubt"),
        min_distance - min_distance % _SECONDS_SPAN,
        col("seconds_beyond") + min_distance % _SECONDS_SPAN,
        (col("rank") - min_distance * exact(_ID_SPAN)).try_cast("long").alias("id"),
    )
    return (
        top_candidates.groupBy(payment_keys)
        .agg(F.min(when(col("score") >= min_score, sort_key)).alias("best"))
        .select(
            *payment_keys,
            col("best.id").alias("predicted_id"),
            (-col("best.doubt")).alias("score"),
        )
    )


def _select_canonical_ids(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by content, keeping the lowest ID.

    IDs that are not reused for different content take precedence.
    """
    content_hash = xxhash64(*_CONTENT_COLUMNS)
    reuse_flags = ledger.groupBy("id").agg(
        (F.min(content_hash) < F.max(content_hash)).alias("is_reused")
    )
    unambiguous_id = when(col("is_reused").isNull(), col("id"))
    return (
        join_aggregated(ledger, materialize(reuse_flags.filter("is_reused")), ["id"])
        .groupBy(_CONTENT_COLUMNS)
        .agg(coalesce(F.min(unambiguous_id), F.min("id")).alias("id"))
        .withColumn("row_no", monotonically_increasing_id())
    )


def _join_rows_in_range(payments: DataFrame, rows: DataFrame) -> DataFrame:
    """Left join payments to same-account ledger rows within the time and amount tolerances."""
    payments, rows, bin_columns = assign_range_bins(
        payments,
        rows.select("account", "is_training", _ledger_row_struct().alias("row")),
        [
            time_range_bound(
                "transaction_date", "row.transaction_date", _MAX_TIME_DIFF_SECONDS
            ),
            ratio_range_bound("amount", "row.amount", _MAX_AMOUNT_DIFF_PERCENT),
        ],
    )
    key_aliases = {
        key: f"_row_{key}" for key in ["account", "is_training", *bin_columns]
    }
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    rows = rows.withColumnsRenamed(key_aliases).hint("merge")
    return payments.join(rows, [*join_conditions, _is_near()], "left").drop(
        *bin_columns, *key_aliases.values()
    )


def _join_nearest_rows(
    payments: DataFrame, free: DataFrame, rows: DataFrame
) -> DataFrame:
    """Left join each payment to every ledger ``row`` found by :func:`_find_nearest_rows`."""
    neighbours = _with_matching_columns(
        _find_nearest_rows(payments, free).distinct().join(rows, "row_no")
    )
    return payments.join(
        neighbours.select("message_id", _ledger_row_struct().alias("row")),
        "message_id",
        "left",
    )


def _find_nearest_rows(payments: DataFrame, rows: DataFrame) -> DataFrame:
    """Pair each ``message_id`` with the ``row_no`` of its nearest neighbours for each search key.

    Within a payment's own account, find the nearest timestamps first, then the nearest amounts at
    those timestamps.
    """
    probes = _explode_search_keys(payments, _ACCOUNT_TIME_KEYS)
    nearest_times = _find_neighbour_positions(
        probes,
        semi_join(_explode_search_keys(rows, _ACCOUNT_TIME_KEYS), probes, ["line"]),
    )
    time_aligned = payments.join(nearest_times, "message_id").withColumn(
        "time", col("position")
    )
    probes = materialize(
        union_by_name(
            [
                _explode_search_keys(payments, _NEIGHBOUR_SEARCH_KEYS),
                _explode_search_keys(time_aligned, _ACCOUNT_AMOUNT_KEYS),
            ]
        )
    )
    points = _explode_search_keys(rows, _NEIGHBOUR_SEARCH_KEYS + _ACCOUNT_AMOUNT_KEYS)
    points = materialize(semi_join(points, probes, ["line"]))
    nearest = _find_neighbour_positions(probes, points).join(
        points, ["line", "position"]
    )
    return nearest.select("message_id", "row_no")


def _find_neighbour_positions(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Find the nearest point ``position`` at or before, and at or after, each probe.

    Only points with the same blocking key (``line``) are considered.
    """
    position_counts = (
        union_by_name([points, probes])
        .groupBy("line", "position")
        .agg(count("row_no").alias("points"), count("message_id").alias("probes"))
    )
    point_position = when(col("points") > 0, col("position"))
    neighbours = with_running_aggregates(
        position_counts,
        ["line"],
        "position",
        integer_block("position"),
        before=running_max(point_position),
        after=reverse_running_min(point_position),
    )
    neighbour_position = explode(
        array_distinct(array_compact(array("before", "after")))
    )
    return probes.join(
        neighbours.filter(col("probes") > 0), ["line", "position"]
    ).select("message_id", "line", neighbour_position.alias("position"))


def _with_matching_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "account": normalise_account_number("account_number"),
            "time": epoch_seconds("transaction_date"),
            "elapsed": col("transaction_date") - start_of_day(date(1970, 1, 1)),
            "units": (col("amount") * 10**AMOUNT.scale).cast("long"),
        }
    )


def _ledger_row_struct() -> Column:
    return struct("id", *_CONTENT_COLUMNS, "account", "elapsed", "units")


def _explode_search_keys(
    rows: DataFrame, search_keys: list[tuple[str, ...]]
) -> DataFrame:
    """Explode each payment or ledger row into one row per search key.

    ``line`` is the hashed blocking key and ``position`` is the value of the sort column.
    """
    key_structs = [
        struct(
            xxhash64(
                lit(" ".join(blocking_columns)), "is_training", *blocking_columns
            ).alias("line"),
            col(sort_column).alias("position"),
        )
        for *blocking_columns, sort_column in search_keys
    ]
    id_column = "row_no" if "row_no" in rows.columns else "message_id"
    return rows.select(id_column, inline(array(key_structs)))


def _match_features() -> dict[str, Column]:
    account = col("account")
    ledger_account = col("row.account")
    same_account = account == ledger_account
    same_suffix = right(account, lit(4)) == right(ledger_account, lit(4))
    return {
        "same_client": col("client_id") == col("row.client_id"),
        "same_account": same_account,
        "similar_account": same_account
        | (levenshtein(account, ledger_account, 2) >= 0),
        "same_account_ending": same_account | same_suffix,
        "same_time": _time_diff_seconds() == 0,
        "within_minutes": _time_diff_seconds() <= 600,
        "within_a_day": _time_diff_seconds() <= SECONDS_PER_DAY,
        "within_days": _time_diff_seconds() <= _MAX_TIME_DIFF_SECONDS,
        "same_amount": _amount_diff_units() == 0,
        "same_magnitude": F.abs("units") == F.abs("row.units"),
        "close_amount": _is_within_percent(3),
        "similar_amount": _is_within_percent(_MAX_AMOUNT_DIFF_PERCENT),
    }


def _is_in_range() -> Column:
    return (col("account") == col("row.account")) & _is_near()


def _is_near() -> Column:
    return _is_within_percent(_MAX_AMOUNT_DIFF_PERCENT) & (
        _time_diff_seconds() <= _MAX_TIME_DIFF_SECONDS
    )


def _is_within_percent(percent: int) -> Column:
    return _amount_diff_units() * 100 <= percent * greatest(
        F.abs("units"), F.abs("row.units")
    )


def _amount_diff_units() -> Column:
    return F.abs(col("units") - col("row.units"))


def _time_diff_seconds() -> Column:
    return F.abs(seconds_between("elapsed", "row.elapsed"))
