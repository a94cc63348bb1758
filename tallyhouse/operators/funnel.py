"""Conversion funnel from registration to first real-account deposit to first real-account trade.

Two variants measure the step after the deposit. They agree for users whose milestones occur in
funnel order, and :func:`compare_funnel_variants` lists the users for whom they differ.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.amounts import total
from tallyhouse.functions.columns import integer_divide, truncated_mean
from tallyhouse.functions.dates import (
    truncate_to_date,
    format_duration,
    lookback_cutoff,
    start_of_day,
    seconds_between,
)
from tallyhouse.operators.activity import (
    LOOKBACK_DAYS,
    count_logins_per_user,
    get_first_event_times,
    aggregate_per_user,
    build_funnel_events,
    join_users,
)
from tallyhouse.operators.deposits import ranked_deposits
from tallyhouse.operators.running import (
    integer_block,
    reverse_running_sum,
    running_sum,
    with_running_aggregates,
)

# Funnel stages.
REGISTERED = 1
FUNDED = 2
TRADED = 3


def sequence_funnel(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    trades: DataFrame,
    as_of: date | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute the mean time from the first deposit to the next milestone, by country.

    Only events within the lookback window count, and a user must have all three milestones in it.
    Countries are sorted by descending user count. A user whose deposit comes last has a null gap,
    but is still included in that count.
    """
    cutoff = lookback_cutoff(as_of, days)
    converted_users = completed_users(
        recent_users(users, as_of, days),
        logins,
        operations.filter(col("operation_date") > cutoff),
        trades.filter(col("order_close_date") > cutoff),
    )
    return _duration_report(converted_users, gap_to_next_milestone())


def first_touch_funnel(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    trades: DataFrame,
    as_of: date | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute the mean time from first-ever deposit to first-ever trade, by country.

    The lookback window applies only to registration, and a gap may be negative. Countries are
    sorted by descending user count.
    """
    converted_users = completed_users(
        recent_users(users, as_of, days), logins, operations, trades
    )
    return _duration_report(converted_users, deposit_to_trade_seconds())


def two_step_funnel(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    trades: DataFrame,
    as_of: date | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute mean seconds per funnel step by country, including depositors who never traded."""
    depositors = get_first_event_times(logins, operations, trades).filter(
        col("deposit_at").isNotNull()
    )
    seconds_to_deposit = seconds_between("registration_date", "deposit_at")
    return (
        join_users(recent_users(users, as_of, days), depositors)
        .groupBy("country")
        .agg(
            count("*").alias("depositors"),
            count("trade_at").alias("traders"),
            truncated_mean(seconds_to_deposit).alias("avg_to_deposit_seconds"),
            truncated_mean(deposit_to_trade_seconds()).alias("avg_to_trade_seconds"),
        )
        .orderBy(desc("depositors"), "country")
    )


def compare_funnel_variants(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    trades: DataFrame,
    as_of: date | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return first-touch funnel users whose gap is different or missing in the sequence funnel."""
    cutoff = lookback_cutoff(as_of, days)
    recent_columns = {
        f"recent_{name}": when(col(name) > cutoff, col(name))
        for name in ("deposit_at", "trade_at")
    }
    first_events = aggregate_per_user(
        build_funnel_events(operations, trades).withColumns(recent_columns),
        logins,
        **dict.fromkeys(["deposit_at", "trade_at", *recent_columns], F.min),
    )
    in_sequence = (
        col("recent_deposit_at").isNotNull() & col("recent_trade_at").isNotNull()
    )
    sequence_gap = gap_to_next_milestone("recent_deposit_at", "recent_trade_at")
    return (
        join_users(
            recent_users(users, as_of, days), first_events.filter(_has_both_events())
        )
        .select(
            "uuid",
            "country",
            in_sequence.alias("in_sequence"),
            when(in_sequence, sequence_gap).alias("sequence_gap"),
            deposit_to_trade_seconds().alias("first_touch_gap"),
        )
        .filter(~col("sequence_gap").eqNullSafe(col("first_touch_gap")))
    )


def gap_percentiles(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    trades: DataFrame,
    as_of: date | None = None,
    days: int = LOOKBACK_DAYS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the first-touch gap in seconds, by country."""
    histogram = (
        completed_users(recent_users(users, as_of, days), logins, operations, trades)
        .groupBy("country", deposit_to_trade_seconds().alias("gap"))
        .count()
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        ["country"],
        "gap",
        integer_block("gap"),
        at_most=running_sum("count"),
        at_least=reverse_running_sum("count"),
    )
    total_users = col("at_most") + col("at_least") - col("count")

    def compute_percentile(percent: int) -> Column:
        reaches_rank = col("at_most") * 100 >= total_users * percent
        return F.min(when(reaches_rank, col("gap"))).alias(f"p{percent}_seconds")

    return cumulative_counts.groupBy("country").agg(
        F.sum("count").alias("number_of_customers"),
        *map(compute_percentile, percentiles),
    )


def daily_funnel_snapshots(
    users: DataFrame,
    logins: DataFrame,
    operations: DataFrame,
    trades: DataFrame,
    first_day: date,
    last_day: date,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build start-of-day snapshots of the first-touch funnel from ``first_day`` to ``last_day``.

    A user counts from the day after their last milestone until their registration leaves the
    lookback window. Events are read once, and only these date ranges are exploded into daily rows.
    """
    registered_at = col("registration_date")
    last_lookback_day = when(
        registered_at == start_of_day(registered_at), days - 1
    ).otherwise(days)
    valid_from = date_add(
        truncate_to_date(greatest(registered_at, "deposit_at", "trade_at")), 1
    )
    valid_to = date_add(truncate_to_date(registered_at), last_lookback_day)
    date_ranges = (
        completed_users(
            recent_users(users, first_day, days), logins, operations, trades
        )
        .groupBy(
            "country",
            greatest(valid_from, lit(first_day)).alias("first_day"),
            least(valid_to, lit(last_day)).alias("last_day"),
        )
        .agg(
            count("*").alias("users"),
            F.sum(deposit_to_trade_seconds()).alias("seconds"),
        )
        .filter(col("first_day") <= col("last_day"))
    )
    return (
        date_ranges.withColumn("as_of", explode(sequence("first_day", "last_day")))
        .groupBy("as_of", "country")
        .agg(
            F.sum("users").alias("number_of_customers"),
            integer_divide(F.sum("seconds"), F.sum("users")).alias("avg_diff_seconds"),
        )
    )


def milestones(
    users: DataFrame, logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return each user's first real-account deposit and trade, and the furthest stage reached."""
    first_deposit = (
        ranked_deposits(logins, operations, ranks=1)
        .groupBy("user_uid")
        .agg(
            F.min("operation_date").alias("first_deposit_at"),
            total("amount").alias("first_deposit_amount"),
        )
    )
    first_trade = aggregate_per_user(trades, logins, order_close_date=F.min)
    for user_metrics in (count_logins_per_user(logins), first_deposit, first_trade):
        users = join_users(users, user_metrics, "left")
    is_funded = col("first_deposit_at").isNotNull()
    stage = (
        when(is_funded & col("order_close_date").isNotNull(), "traded")
        .when(is_funded, "funded")
        .when(col("real_logins") > 0, "real_account")
        .when(col("demo_logins") > 0, "demo_only")
        .otherwise("registered")
    )
    return users.select(
        "uuid",
        "country",
        "registration_date",
        "first_deposit_at",
        "first_deposit_amount",
        col("order_close_date").alias("first_trade_at"),
        stage.alias("stage"),
    )


def build_milestone_timeline(
    users: DataFrame, logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return one row per user and ``stage`` reached, with the timestamp of the next milestone."""
    first_events = join_users(users, get_first_event_times(logins, operations, trades))
    later_stages = [
        struct(lit(stage).alias("stage"), col(timestamp_col).alias("reached_at"))
        for stage, timestamp_col in ((FUNDED, "deposit_at"), (TRADED, "trade_at"))
    ]
    reached_stages = first_events.select("uuid", inline(array(later_stages))).dropna()
    user_window = Window.partitionBy("uuid")
    return (
        registration_milestones(users)
        .unionByName(reached_stages)
        .withColumn(
            "next_at",
            lead("reached_at").over(user_window.orderBy("reached_at", "stage")),
        )
        .withColumn("stages_reached", count("*").over(user_window))
    )


def registration_milestones(users: DataFrame) -> DataFrame:
    """Return each user's registration as a milestone row with ``stage`` and ``reached_at``."""
    return users.select(
        "uuid",
        lit(REGISTERED).alias("stage"),
        col("registration_date").alias("reached_at"),
    )


def recent_users(
    users: DataFrame, as_of: date | None, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the users who registered within the lookback window."""
    return users.filter(col("registration_date") > lookback_cutoff(as_of, days))


def completed_users(
    users: DataFrame, logins: DataFrame, operations: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return users with both a real-account deposit and trade, and the first timestamp of each."""
    return join_users(
        users,
        get_first_event_times(logins, operations, trades).filter(_has_both_events()),
    )


def deposit_to_trade_seconds() -> Column:
    """Return the first-touch gap: the seconds from first deposit to first trade."""
    return seconds_between("deposit_at", "trade_at")


def gap_to_next_milestone(
    deposit_col: str = "deposit_at", trade_col: str = "trade_at"
) -> Column:
    """Return the seconds from the deposit to the next milestone, or null if the deposit is last.

    Timestamp ties are broken in funnel order: registration, deposit, trade.
    """
    registered_at, deposit_at, trade_at = map(
        col, ("registration_date", deposit_col, trade_col)
    )
    next_at = least(
        when(registered_at > deposit_at, registered_at),
        when(trade_at >= deposit_at, trade_at),
    )
    return seconds_between(deposit_at, next_at)


def mean_gaps_by_country(converted_users: DataFrame, gap: Column) -> DataFrame:
    """Compute the user count and the truncated mean of non-null gaps, by country."""
    return converted_users.groupBy("country").agg(
        count("*").alias("number_of_customers"),
        truncated_mean(gap).alias("avg_diff_seconds"),
    )


def _has_both_events() -> Column:
    return col("deposit_at").isNotNull() & col("trade_at").isNotNull()


def _duration_report(converted_users: DataFrame, gap: Column) -> DataFrame:
    return (
        mean_gaps_by_country(converted_users, gap)
        .orderBy(desc("number_of_customers"), "country")
        .select("country", format_duration("avg_diff_seconds").alias("avg_diff"))
    )
