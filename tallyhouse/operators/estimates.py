"""Fast statistics for very large tables, mostly approximated with fixed-size sketches."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from tallyhouse.functions.dates import truncate_to_date
from tallyhouse.operators.activity import (
    LOOKBACK_DAYS,
    is_deposit,
    is_real,
    join_real_logins,
    join_users,
)
from tallyhouse.operators.skew import skew_join, union_by_name

# Log2 of the sketch sizes. The standard errors are about 0.8% and 0.4%, respectively.
_HYPERLOGLOG_BITS = 14
_THETA_BITS = 16
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def estimate_active_traders(
    logins: DataFrame, trades: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate distinct traders on each day with real trades and over its trailing ``lookback_days``."""
    login_day_counts = trades.groupBy(
        "login", truncate_to_date("order_close_date").alias("day")
    ).count()
    daily_sketches = (
        join_real_logins(login_day_counts, logins)
        .groupBy("day")
        .agg(
            F.sum("count").alias("trades"),
            hll_sketch_agg("user_uid", _HYPERLOGLOG_BITS).alias("sketch"),
        )
        .withColumn("traders", hll_sketch_estimate("sketch"))
    )
    is_same_day = col("day") == col("trade_day")
    return (
        daily_sketches.withColumn(
            "trade_day", explode(sequence("day", date_add("day", lookback_days - 1)))
        )
        .groupBy("trade_day")
        .agg(
            F.max(when(is_same_day, col("trades"))).alias("trade_count"),
            F.max(when(is_same_day, col("traders"))).alias("daily_traders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing_traders"),
        )
        .filter(col("trade_count").isNotNull())
    )


def estimate_deposit_quantiles(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of real deposit amounts by country."""
    login_countries = join_users(users, logins.filter(is_real())).select(
        "login", "country"
    )
    probabilities = [pct / 100 for pct in percentiles]
    return (
        skew_join(operations.filter(is_deposit()), login_countries, "login")
        .groupBy("country")
        .agg(
            count("*").alias("deposit_count"),
            lit(list(percentiles)).alias("pct"),
            percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
                "amount"
            ),
        )
        .select("country", "deposit_count", inline(arrays_zip("pct", "amount")))
        .select("country", "pct", "deposit_count", "amount")
    )


def find_heavy_hitter_logins(
    trades: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find logins that account for at least ``1 / share_denominator`` of all trades.

    The counts are exact: with map-side aggregation, they cost little more than a sketch would.
    """
    counts = trades.groupBy("login").agg(count("*").alias("trade_count"))
    total_trades = counts.select(F.sum("trade_count")).scalar()
    return counts.filter(col("trade_count") * share_denominator >= total_trades)


def estimate_source_overlap(sources: Mapping[int, DataFrame]) -> DataFrame:
    """Estimate the distinct id counts and intersection size for each pair of sources."""
    ids = union_by_name(
        df.select(col("id").alias(f"source_{source}")) for source, df in sources.items()
    )
    sketches = ids.agg(
        *(theta_sketch_agg(name, _THETA_BITS).alias(name) for name in ids.columns)
    )

    def estimate_overlap(a: int, b: int) -> Column:
        ids_a, ids_b = (theta_sketch_estimate(f"source_{source}") for source in (a, b))
        ids_shared = theta_sketch_estimate(
            theta_intersection(f"source_{a}", f"source_{b}")
        )
        return struct(
            lit(a).alias("source_a"),
            lit(b).alias("source_b"),
            ids_a.alias("ids_a"),
            ids_b.alias("ids_b"),
            least(ids_shared, ids_a, ids_b).alias("ids_shared"),
        )

    overlaps = [estimate_overlap(a, b) for a, b in combinations(sorted(sources), 2)]
    return sketches.select(inline(array(overlaps)))
