"""Models for deposit conversion, deposit value and depositor segmentation.

Spark computes features for all users at once, and MLlib models are fitted on the training set only.
Country is a free-text field, so it is encoded with feature hashing.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.amounts import total
from tallyhouse.functions.dates import add_days, start_of_day
from tallyhouse.operators.activity import (
    count_logins_per_user,
    get_first_deposit_times,
    get_first_event_times,
    aggregate_per_user,
    is_deposit,
    is_real,
    join_users,
)
from tallyhouse.operators.deposits import deposit_totals
from tallyhouse.operators.skew import skew_join, join_aggregated
from tallyhouse.sources.workspace import materialize

_COUNTRY_FEATURES = 256
# L2 penalty, divided by the training set size. Limits overfitting on countries with few users.
_SHRINKAGE = 2
# Predicted probabilities are clamped to at least this distance from 0 and 1.
_MIN_PROBABILITY = 1e-4
# Log-amount predictions are clamped so that the amount fits the data type used for totals.
_LOG_AMOUNT_RANGE = (-10.0, 37.0)
_KMEANS_RESTARTS = 10


def predict_first_deposit(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    trades: DataFrame,
    train_before: date,
    score_between: tuple[date, date],
    horizon_days: int = 30,
) -> DataFrame:
    """Predict the ``probability`` of a real deposit within ``horizon_days`` of registration.

    Predictions are made as of one day after registration, and users who have deposited by then are
    excluded. The model is trained on users registered before ``train_before`` and scores users
    registered in ``score_between`` (start inclusive, end exclusive). ``converted`` is the observed
    outcome.
    """
    registered_at = col("registration_date")
    observed_until = add_days(registered_at, 1)
    is_training = registered_at < start_of_day(train_before)
    is_scored = _is_in_period(registered_at, score_between)
    users = users.filter(is_training | is_scored)
    first_day_trades = count_early_trades(
        join_users(users, logins), trades, observed_until
    )
    for user_stats in (
        get_first_deposit_times(logins, operations),
        count_logins_per_user(logins),
        first_day_trades,
    ):
        users = join_users(users, user_stats, "left")
    deposit_at = col("deposit_at")
    converted = (deposit_at <= add_days(registered_at, horizon_days)).eqNullSafe(True)
    eligible_users = users.filter(deposit_at.isNull() | (deposit_at > observed_until))
    examples = _with_features(
        eligible_users.withColumn("converted", converted),
        has_real_login=_is_positive("real_logins"),
        has_demo_login=_is_positive("demo_logins"),
        has_real_trade=_is_positive("real_trades"),
        has_demo_trade=_is_positive("demo_trades"),
        log_demo_trades=log1p(zeroifnull("demo_trades")),
    )
    training = examples.filter(is_training).withColumn(
        "label", col("converted").cast("double")
    )
    scored = examples.filter(is_scored)
    raw_probability = lit(0.5)
    if train_size := training.count():
        model = LogisticRegression(
            regParam=_SHRINKAGE / train_size, standardization=False, maxIter=30
        )
        scored = model.fit(training).transform(scored)
        raw_probability = vector_to_array("probability")[1]
    probability = _clamp(raw_probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return scored.select("uuid", "converted", probability.alias("probability"))


def predict_deposit_value(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    trades: DataFrame,
    train_before: date,
    score_between: tuple[date, date],
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each user's total deposits within ``horizon_days`` of their first deposit.

    Features use no data after the first deposit, whose timestamp also assigns the user to the
    training or scoring set. Returns ``predicted_amount`` and the observed ``actual_amount``.
    """
    deposits = operations.filter(is_deposit() & (col("amount") > 0))
    deposit_at = col("deposit_at")
    is_training = deposit_at < start_of_day(train_before)
    is_scored = _is_in_period(deposit_at, score_between)
    first_events = get_first_event_times(logins, deposits, trades).filter(
        is_training | is_scored
    )
    accounts = join_aggregated(
        logins.filter(is_real()), first_events, ["user_uid"], "inner"
    )
    is_first_deposit = col("operation_date") == deposit_at
    deposit_stats = (
        skew_join(deposits, accounts, "login")
        .filter(col("operation_date") < add_days(deposit_at, horizon_days))
        .groupBy("user_uid")
        .agg(
            F.min(deposit_at).alias("deposit_at"),
            count_if(col("trade_at") <= deposit_at).alias("traded_first"),
            count_if(is_first_deposit).alias("opening_deposits"),
            F.sum(when(is_first_deposit, col("amount"))).alias("opening_amount"),
            total("amount").alias("actual_amount"),
        )
    )
    examples = _with_features(
        join_users(join_users(users, deposit_stats), count_logins_per_user(logins)),
        log_opening_amount=ln("opening_amount"),
        log_opening_deposits=ln("opening_deposits"),
        log_real_logins=ln("real_logins"),
        has_demo_login=_is_positive("demo_logins"),
        has_traded=_is_positive("traded_first"),
    )
    training = examples.filter(is_training).withColumn("label", ln("actual_amount"))
    scored = examples.filter(is_scored)
    log_amount = col("log_opening_amount")
    if train_size := training.count():
        model = LinearRegression(
            solver="normal", regParam=_SHRINKAGE / train_size, standardization=False
        )
        scored = model.fit(training).transform(scored)
        log_amount = col("prediction")
    predicted_amount = exp(_clamp(log_amount, *_LOG_AMOUNT_RANGE))
    return scored.select(
        "uuid", "actual_amount", predicted_amount.alias("predicted_amount")
    )


def cluster_depositors(
    logins: DataFrame,
    operations: DataFrame,
    trades: DataFrame,
    num_segments: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Assign each depositor a ``segment_no`` using k-means.

    The features are average deposit size, deposit count and trade count, each log-transformed and
    standardised. No segment is empty if there are at least ``num_segments`` distinct points.
    """
    trade_counts = aggregate_per_user(
        trades.withColumn("trade_count", lit(1)), logins, trade_count=F.sum
    )
    depositors = materialize(
        deposit_totals(logins, operations.filter(col("amount") > 0))
        .join(trade_counts, "user_uid", "left")
        .fillna({"trade_count": 0})
        .select("user_uid", "deposit_count", "total_amount", "trade_count")
    )
    features = [
        ln(col("total_amount") / col("deposit_count")),
        ln("deposit_count"),
        log1p("trade_count"),
    ]
    standardised = depositors.withColumn(
        "point", array(_standardise(depositors, features))
    )
    weighted_points = materialize(standardised.groupBy("point").count())
    num_segments = min(num_segments, weighted_points.count())
    if num_segments < 2:
        return depositors.withColumn("segment_no", lit(0))
    vector_columns = {"features": array_to_vector(col("point"))}
    for attempt in range(_KMEANS_RESTARTS):
        model = KMeans(
            k=num_segments,
            seed=seed + attempt,
            initMode="random" if attempt else "k-means||",
            maxIter=300,
            weightCol="count",
            predictionCol="segment_no",
        ).fit(weighted_points.withColumns(vector_columns))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(standardised.withColumns(vector_columns)).drop(
                "point", "features"
            )
    raise RuntimeError(f"k-means left a segment empty in {_KMEANS_RESTARTS} attempts")


def count_early_trades(
    accounts: DataFrame, trades: DataFrame, cutoff: Column
) -> DataFrame:
    """Count each user's ``real_trades`` and ``demo_trades`` closed at or before ``cutoff``."""
    return (
        skew_join(trades, accounts, "login")
        .filter(col("order_close_date") <= cutoff)
        .groupBy(col("uuid").alias("user_uid"))
        .agg(
            count_if(is_real()).alias("real_trades"),
            count_if(~is_real()).alias("demo_trades"),
        )
    )


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]


def _with_features(examples: DataFrame, **feature_columns: Column) -> DataFrame:
    """Materialize ``examples`` and assemble ``features`` from ``feature_columns`` and country."""
    hasher = FeatureHasher(
        numFeatures=_COUNTRY_FEATURES, inputCols=["country"], outputCol="home"
    )
    assembler = VectorAssembler(
        inputCols=[*feature_columns, "home"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(materialize(examples.withColumns(feature_columns)))
    )


def _is_in_period(timestamp: Column, period: tuple[date, date]) -> Column:
    return (timestamp >= start_of_day(period[0])) & (
        timestamp < start_of_day(period[1])
    )


def _is_positive(column_name: str) -> Column:
    return (zeroifnull(column_name) > 0).cast("double")


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
