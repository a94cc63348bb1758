"""Match lump-sum settlements to the ledger transactions that sum to them (subset sum).

A settlement that equals a single row is matched with a direct join. The rest use a
meet-in-the-middle search (Horowitz and Sahni, 1974), also as an equi-join. Each subset of a
candidate pool splits into two halves, a head and a tail. Head and tail sums are enumerated
separately, then joined on ``tail sum = target - head sum``. Small pools enumerate all halves at
once. Larger pools extend them by one row per pass, until every settlement is matched or ruled out.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    getbit,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.dates import truncate_to_date
from tallyhouse.functions.fingerprints import normalise_account_number
from tallyhouse.operators.leftovers import unmentioned
from tallyhouse.operators.running import (
    integer_block,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.operators.skew import (
    join_aggregated,
    union_by_name,
    semi_join,
    anti_join,
)
from tallyhouse.schemas import AMOUNT, TRANSACTION_COLUMNS
from tallyhouse.sources.gateway import SETTLEMENT, of_type
from tallyhouse.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    release,
    replace_materialized,
)

# Keys that group a client's transactions into candidate pools, highest confidence first. The last
# pool handles timestamps that have drifted back across midnight.
CANDIDATE_POOLS: dict[str, Callable[[], Column]] = {
    "same_booking": lambda: struct(
        normalise_account_number("account_number"), "transaction_date"
    ),
    "same_day": lambda: truncate_to_date("transaction_date"),
    "same_night": lambda: truncate_to_date(
        col("transaction_date") + expr("INTERVAL 12 HOURS")
    ),
}

_POOL_KEYS = ["client_id", "pool"]
_HEADS_PER_SLICE = 1024
_ROWS_PER_SLICE = 128
# Above this many settlements, enumerating a pool's pairs once is cheaper than a search for each.
_SMALL_SETTLEMENT_COUNT = 16
_UNITS_PER_CENT = 10 ** (AMOUNT.scale - 2)


def match_settlements(
    ledger: DataFrame, messages: DataFrame, effort: int = 16
) -> DataFrame:
    """Return one row per settlement and matched transaction, using each transaction at most once.

    Matched transactions are distinct ledger rows that belong to the settlement's client, are not
    referenced by any message, and sum exactly to ``settled_amount``. ``found_in`` names their pool.
    Each settlement takes the smallest matching subset of its whole pool. Conflicts are resolved by
    smaller subset, then by earlier message. The result does not depend on partitioning.

    Neither subset size nor pool size is limited. A settlement gets a single ``unexplained`` row
    only if no subset of the remaining rows sums to it. Subset sum is NP-hard, so proving that in a
    large pool can be very slow, as can finding a large subset. Pools of up to ``2 * effort`` rows
    are searched in one pass, and larger pools in one pass per subset size. A settlement that equals
    the total of a larger pool takes the whole pool, including rows that offset each other.
    """
    units = (col("amount") * 10**AMOUNT.scale).cast("long")
    candidates = materialize(
        unmentioned(ledger, messages).withColumns(
            {"part": xxhash64(*TRANSACTION_COLUMNS), "units": units}
        )
    )
    settlements = materialize(
        of_type(messages, SETTLEMENT)
        .distinct()
        .withColumns(
            {
                "transaction_date": coalesce("transaction_date", "received_at"),
                "target": units,
            }
        )
    )
    waiting, free, allocations = (
        settlements.dropna(subset=["client_id", "target"]),
        candidates,
        [],
    )
    for pool_name, pool_key in CANDIDATE_POOLS.items():
        if allocations and waiting.isEmpty():
            break
        pooled_dfs = [
            df.withColumn("pool", pool_key().cast("string")) for df in (waiting, free)
        ]
        allocated = union_by_name(_run_allocation_passes(*pooled_dfs, effort))
        allocations.append(allocated.withColumn("found_in", lit(pool_name)))
        waiting = waiting.join(allocated, "message_id", "left_anti")
        free = free.join(allocated, ["id", "part"], "left_anti")

    matched = union_by_name(allocations).join(candidates, ["id", "part"])
    return (
        settlements.select("message_id", col("amount").alias("settled_amount"))
        .join(matched, "message_id", "left")
        .select(
            "message_id",
            "settled_amount",
            coalesce("found_in", lit("unexplained")).alias("found_in"),
            *TRANSACTION_COLUMNS,
        )
    )


def _run_allocation_passes(
    waiting: DataFrame, free: DataFrame, effort: int
) -> Iterator[DataFrame]:
    """Yield the transactions allocated in each pass, until a pass has no conflicts.

    ``free`` is read once and filtered to pools that have a settlement. Later passes process only
    pools that still have conflicts, and do not retry targets that have been ruled out.
    """
    seeking = waiting = materialize(waiting.select(*_POOL_KEYS, "message_id", "target"))
    free = materialize(
        semi_join(free.select(*_POOL_KEYS, "id", "part", "units"), waiting, _POOL_KEYS)
    )
    while True:
        result = materialize_with_cleanup(
            _run_search_pass, seeking, waiting, free, effort
        )
        allocated, rejected = (
            result.filter(col("state") == s) for s in ("served", "refused")
        )
        yield allocated
        if rejected.isEmpty():
            release(waiting, free)
            return
        to_retry = materialize(waiting.join(rejected, "message_id", "left_semi"))
        unmatched = waiting.join(allocated, "message_id", "left_anti")
        waiting = replace_materialized(
            waiting, semi_join(unmatched, to_retry, _POOL_KEYS)
        )
        unallocated = free.join(allocated, ["id", "part"], "left_anti")
        free = replace_materialized(free, semi_join(unallocated, to_retry, _POOL_KEYS))
        seeking = semi_join(waiting, to_retry, [*_POOL_KEYS, "target"])


def _run_search_pass(
    seeking: DataFrame, waiting: DataFrame, free: DataFrame, effort: int
) -> DataFrame:
    """Find and allocate subsets for ``seeking``, marking each match ``served`` or ``refused``."""
    units = col("units")
    refunds = F.sum(least(units, lit(0)))
    bounds = (
        union_by_name([waiting, free])
        .groupBy(_POOL_KEYS)
        .agg((F.max("target") - refunds).alias("largest"))
    )
    candidates = join_aggregated(free, bounds.dropna(), _POOL_KEYS, "inner").filter(
        units <= col("largest")
    )
    candidates = materialize(candidates)
    pool_stats = candidates.groupBy(_POOL_KEYS).agg(
        count_if(units != 0).alias("rows"),
        F.sum(units).alias("total"),
        refunds.alias("refunds"),
    )
    in_range = join_aggregated(seeking, pool_stats, _POOL_KEYS, "inner").filter(
        col("target").between(col("refunds"), col("total") - col("refunds"))
    )
    amounts = candidates.selectExpr(
        *_POOL_KEYS, "units AS target", "true AS is_row"
    ).distinct()
    in_range = materialize(join_aggregated(in_range, amounts, [*_POOL_KEYS, "target"]))
    single_row = in_range.filter("is_row")
    multi_row = in_range.filter("is_row IS NULL")
    multi_row_pools = multi_row.select(pool_stats.columns).distinct()
    addends = join_aggregated(
        candidates.filter(units != 0), multi_row_pools, _POOL_KEYS, "inner"
    )
    is_small_pool = col("rows") <= 2 * effort
    is_pool_total = col("target") == col("total")
    subset_dfs = list(
        _search_subsets_by_size(
            multi_row.filter(~is_small_pool & ~is_pool_total), addends
        )
    )
    if not multi_row.filter(is_small_pool).isEmpty():
        halves = _enumerate_halves(addends.filter(is_small_pool))
        subset_dfs.append(
            _find_smallest_subsets(multi_row.filter(is_small_pool), halves)
        )
    whole_pool = (
        multi_row.filter(~is_small_pool & is_pool_total)
        .groupBy(*_POOL_KEYS, col("rows").alias("size"))
        .agg(F.min("message_id").alias("message_id"))
    )
    requests = union_by_name(
        [
            single_row.selectExpr(
                *_POOL_KEYS, "message_id", "1 AS size", "target AS units"
            ),
            *(
                df.select(*_POOL_KEYS, "message_id", "size", inline("members"))
                for df in subset_dfs
            ),
            join_aggregated(
                candidates.filter(units != 0).drop("id"),
                whole_pool,
                _POOL_KEYS,
                "inner",
            ),
        ]
    )
    return _allocate(requests, candidates)


def _search_subsets_by_size(
    settlements: DataFrame, candidates: DataFrame
) -> Iterator[DataFrame]:
    """Yield the smallest matching subsets by increasing size, from two rows until none can exist.

    A subset's head holds its larger amounts and its tail the smaller. They are extended alternately.
    """
    if settlements.isEmpty():
        return
    candidates = semi_join(candidates, settlements, _POOL_KEYS)
    ranked = materialize(
        with_running_aggregates(
            candidates.withColumn("turn", struct("units", "part")),
            _POOL_KEYS,
            "turn",
            integer_block("units"),
            place=running_sum(lit(1)),
            credits=running_sum(greatest("units", lit(0))),
        )
    )
    initial_halves = materialize(_single_row_halves(ranked))
    halves = {
        side: initial_halves.filter(col("is_head") == side).drop("is_head")
        for side in (True, False)
    }

    def split_by_match(waiting, subsets):
        joined = materialize(waiting.join(subsets, [*_POOL_KEYS, "message_id"], "left"))
        unmatched = joined.filter("size IS NULL").select(waiting.columns)
        return joined.filter("size IS NOT NULL"), unmatched

    matched, waiting = split_by_match(
        settlements, _find_smallest_subsets(settlements, initial_halves)
    )
    yield matched
    if waiting.isEmpty():
        return
    waiting = materialize(
        _prune_by_remainder(waiting, semi_join(ranked, waiting, _POOL_KEYS))
    )
    low_demand_pools = (
        waiting.groupBy(_POOL_KEYS)
        .count()
        .filter(col("count") <= _SMALL_SETTLEMENT_COUNT)
    )
    matched, waiting = split_by_match(
        waiting,
        _find_three_row_subsets(
            semi_join(waiting, low_demand_pools, _POOL_KEYS), halves, ranked
        ),
    )
    yield matched
    size = 2
    while not waiting.isEmpty():
        size += 1
        is_head = size % 2 == 0
        extended = _extend_halves(halves[is_head], ranked, waiting, size)
        halves[is_head] = (
            replace_materialized(halves[is_head], extended)
            if size > 4
            else materialize(extended)
        )
        all_halves = union_by_name(
            df.withColumn("is_head", lit(side)) for side, df in halves.items()
        )
        feasible = semi_join(waiting, halves[is_head], _POOL_KEYS)
        matched, waiting = split_by_match(
            feasible, _find_smallest_subsets(waiting, all_halves)
        )
        yield matched


def _single_row_halves(ranked: DataFrame) -> DataFrame:
    """Build single-row halves, using each amount's last row as a head and its first as a tail."""
    is_head, rank = col("is_head"), col("place")
    return (
        ranked.groupBy(*_POOL_KEYS, "rows", "units")
        .agg(F.min(rank).alias("first"), F.max(rank).alias("last"))
        .withColumn("is_head", explode(lit([True, False])))
        .withColumn("place", when(is_head, col("last")).otherwise(col("first")))
        .select(
            *_POOL_KEYS,
            "rows",
            "is_head",
            col("units").alias("sum"),
            when(is_head, col("rows") + 1 - rank).otherwise(rank).alias("depth"),
            array(_member_struct("place", "units")).alias("members"),
        )
    )


def _find_three_row_subsets(
    settlements: DataFrame, initial_halves: dict[bool, DataFrame], ranked: DataFrame
) -> DataFrame:
    """Find the same three-row subsets as extending the tails would, without enumerating all pairs.

    The largest amount is at least a third of the target, and the middle one at least half of the
    remainder. These bounds leave few candidates when the target is too large for any two rows. The
    smallest amount is found with an equi-join.
    """
    units = col("units")
    remainder = col("rest")
    rank = col("place")
    middle_rows = ranked.select(
        *_POOL_KEYS, "units", "place", _slice_index(rank).alias("slice")
    )
    slice_bounds = middle_rows.groupBy(*_POOL_KEYS, "slice").agg(
        F.min(units).alias("low"), F.max(units).alias("top")
    )
    heads = initial_halves[True].selectExpr(
        *_POOL_KEYS, "sum AS head", "rows + 1 - depth AS head_place"
    )
    tails = initial_halves[False].selectExpr(
        *_POOL_KEYS, "sum AS tail", "depth AS tail_place"
    )
    candidate_heads = (
        heads.join(
            settlements.select(*_POOL_KEYS, "message_id", "target", "refunds"),
            _POOL_KEYS,
        )
        .filter("3 * head >= target")
        .withColumn("rest", col("target") - col("head"))
    )
    sliced_heads = (
        join_aggregated(candidate_heads, slice_bounds, _POOL_KEYS, "inner")
        .filter(col("slice") <= _slice_index(col("head_place")))
        .filter("2 * top >= rest AND low + refunds <= rest")
        .select(
            *_POOL_KEYS, "slice", "message_id", "refunds", "head", "head_place", "rest"
        )
    )
    tail_members = array(
        _member_struct("tail_place", "tail"), _member_struct("place", "units")
    )
    return _select_preferred_subsets(
        _repartition_for_compute(sliced_heads, *_POOL_KEYS, "slice")
        .join(middle_rows.hint("shuffle_hash"), [*_POOL_KEYS, "slice"])
        .filter("place < head_place AND 2 * units >= rest AND units + refunds <= rest")
        .withColumn("tail", remainder - units)
        .join(tails, [*_POOL_KEYS, "tail"])
        .filter("tail_place < place")
        .groupBy(*_POOL_KEYS, "message_id", "head", "head_place")
        .agg(min_by(tail_members, rank).alias("tail"))
        .withColumn("head", array(_member_struct("head_place", "head")))
    )


def _member_struct(rank_col: str, units_col: str) -> Column:
    return struct((-col(rank_col)).alias("part"), col(units_col).alias("units"))


def _slice_index(rank: Column) -> Column:
    return floor(rank / _ROWS_PER_SLICE)


def _repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data with an explicit count, so AQE will not coalesce it."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _extend_halves(
    halves: DataFrame, ranked: DataFrame, waiting: DataFrame, size: int
) -> DataFrame:
    """Add one row to each head if ``size`` is even, otherwise to each tail.

    ``depth`` is the rank of a half's innermost row, counted from its own end of the pool. Halves
    with equal sums are deduplicated by keeping the lowest depth. A half is pruned if it cannot be
    part of a matching subset of ``size`` or more rows.
    """
    units = col("units")
    rank = col("place")
    depth = col("depth")
    partial_sum = col("sum")
    other_half_size = size // 2
    if size % 2 == 0:
        row_depth = col("rows") + 1 - rank
        min_other_sum = col("refunds")
        max_other_sum = col("credits") - greatest(units, lit(0))
    else:
        row_depth = rank
        min_other_sum = when(units > 0, other_half_size * units).otherwise(
            col("refunds")
        )
        max_other_sum = col("total") - col("refunds") - col("credits")
    target_bounds = waiting.groupBy(_POOL_KEYS).agg(
        F.min("target").alias("low"), F.max("target").alias("top")
    )
    extensions = (
        join_aggregated(ranked, target_bounds, _POOL_KEYS, "inner")
        .filter(row_depth + other_half_size <= col("rows"))
        .select(
            *_POOL_KEYS,
            "units",
            row_depth.alias("reach"),
            _slice_index(row_depth).alias("slice"),
            (col("low") - max_other_sum).alias("low"),
            (col("top") - min_other_sum).alias("top"),
        )
    )
    slices = explode(sequence(_slice_index(depth), _slice_index(col("rows")))).alias(
        "slice"
    )
    sliced_halves = semi_join(halves, waiting, _POOL_KEYS).select(
        *_POOL_KEYS, "sum", "depth", slices
    )
    extended_sums = (
        _repartition_for_compute(sliced_halves, *_POOL_KEYS, "slice")
        .join(extensions.hint("shuffle_hash"), [*_POOL_KEYS, "slice"])
        .filter(
            (col("reach") > depth)
            & (partial_sum + units).between(col("low"), col("top"))
        )
        .groupBy(*_POOL_KEYS, (partial_sum + units).alias("sum"))
        .agg(F.min("reach").alias("depth"))
    )
    member = _member_struct("place", "units").alias("member")
    new_members = ranked.select(*_POOL_KEYS, row_depth.alias("depth"), "units", member)
    return (
        extended_sums.join(new_members, [*_POOL_KEYS, "depth"])
        .withColumn("sum", partial_sum - units)
        .join(halves.drop("depth"), [*_POOL_KEYS, "sum"])
        .withColumns(
            {
                "sum": partial_sum + units,
                "members": array_append("members", col("member")),
            }
        )
        .select(halves.columns)
    )


def _prune_by_remainder(settlements: DataFrame, candidates: DataFrame) -> DataFrame:
    """Use modular arithmetic to drop settlements that no subset can match, without searching.

    Every subset sum is a multiple of the pool's greatest common divisor, and its sub-cent remainder
    depends only on the few rows with fractional cents.
    """

    def extend_remainders(acc, fraction_group):
        multipliers = sequence(
            lit(0), least(fraction_group["count"], lit(_UNITS_PER_CENT))
        )

        def add_multiples(remainder):
            return transform(
                multipliers,
                lambda n: (remainder + n * fraction_group["fraction"])
                % _UNITS_PER_CENT,
            )

        return array_distinct(flatten(transform(acc, add_multiples)))

    zero = lit(0).cast("long")
    min_amounts = candidates.groupBy(_POOL_KEYS).agg(
        F.min(F.abs("units")).alias("least")
    )
    # The collected arrays stay small: they hold only divisors of one amount, or distinct fractions.
    distinct_gcds = collect_set(_gcd(F.abs("units"), col("least")))
    divisors = (
        join_aggregated(candidates, min_amounts, _POOL_KEYS)
        .groupBy(_POOL_KEYS)
        .agg(distinct_gcds.alias("divisors"))
    )
    fraction_counts = (
        candidates.groupBy(
            *_POOL_KEYS, pmod("units", lit(_UNITS_PER_CENT)).alias("fraction")
        )
        .count()
        .groupBy(_POOL_KEYS)
        .agg(collect_list(struct("fraction", "count")).alias("kinds"))
    )
    pool_constraints = divisors.join(fraction_counts, _POOL_KEYS).select(
        *_POOL_KEYS,
        aggregate("divisors", zero, _gcd).alias("divisor"),
        aggregate("kinds", array(zero), extend_remainders).alias("fractions"),
    )
    return (
        join_aggregated(settlements, pool_constraints, _POOL_KEYS, "inner")
        .filter(col("target") % col("divisor") == 0)
        .filter(array_contains("fractions", pmod("target", lit(_UNITS_PER_CENT))))
        .select(settlements.columns)
    )


def _gcd(first: Column, second: Column) -> Column:
    """Compute the GCD by Euclid's algorithm, in at most five steps per digit plus one to swap."""

    def step(pair, _):
        return when(pair[1] == 0, pair).otherwise(array(pair[1], pair[0] % pair[1]))

    steps = array_repeat(lit(True), 5 * AMOUNT.precision + 1)
    return aggregate(steps, array(first, second), step)[0]


def _enumerate_halves(candidates: DataFrame) -> DataFrame:
    """Enumerate heads and tails, keeping per sum and size the one that least limits the other half.

    Pools must be small: each is collected into an array, split in two, and expanded into every
    subset of each side.
    """
    pool_size = col("rows")
    is_head = col("is_head")
    pool_sides = (
        candidates.groupBy(*_POOL_KEYS, "rows", "largest")
        .agg(sort_array(collect_list(struct("part", "units"))).alias("all"))
        .withColumn("is_head", explode(lit([True, False])))
    )
    subsets = (
        _repartition_for_compute(pool_sides, *_POOL_KEYS, "is_head")
        .withColumn(
            "side", F.filter("all", lambda _, index: (2 * index < pool_size) == is_head)
        )
        .withColumn("mask", explode(expr("sequence(0, shiftleft(1, size(side)) - 1)")))
        .withColumn(
            "members", F.filter("side", lambda _, index: getbit("mask", index) == 1)
        )
    )
    subset_sum = aggregate(
        "members.units", lit(0).cast("long"), lambda acc, units: acc + units
    )
    priority = when(is_head, bitwise_not(array_max("members.part"))).otherwise(
        array_min("members.part")
    )
    return materialize(
        subsets.filter(subset_sum <= col("largest"))
        .groupBy(
            *_POOL_KEYS,
            "is_head",
            subset_sum.alias("sum"),
            F.size("members").alias("size"),
        )
        .agg(F.max(struct(priority, "members"))["members"].alias("members"))
        .drop("size")
    )


def _find_smallest_subsets(settlements: DataFrame, halves: DataFrame) -> DataFrame:
    """Return the ``size`` and ``members`` of the smallest subset that sums to each settlement."""
    heads, tails = (
        halves.filter(condition).select(*_POOL_KEYS, "sum", col("members").alias(name))
        for condition, name in (("is_head", "head"), ("NOT is_head", "tail"))
    )
    # Salt each pool's heads into slices so that no single task joins them all to its settlements.
    slice_counts = heads.groupBy(_POOL_KEYS).agg(
        ceil(count("*") / _HEADS_PER_SLICE).alias("slices")
    )
    heads = join_aggregated(heads, slice_counts, _POOL_KEYS).withColumn(
        "slice", pmod(xxhash64("sum"), "slices")
    )
    has_overlap = array_max("head.part") >= array_min("tail.part")
    return _select_preferred_subsets(
        join_aggregated(settlements, slice_counts, _POOL_KEYS, "inner")
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .join(heads, [*_POOL_KEYS, "slice"])
        .withColumn("sum", col("target") - col("sum"))
        .join(tails, [*_POOL_KEYS, "sum"])
        .filter(~has_overlap.eqNullSafe(True) & (F.size("head") + F.size("tail") > 0))
    )


def _select_preferred_subsets(subsets: DataFrame) -> DataFrame:
    """Return the ``size`` and ``members`` of each settlement's smallest ``head``/``tail`` pair."""
    members = concat("head", "tail")
    # Break ties with a per-settlement hash so that few settlements request the same rows.
    sort_key = struct(
        F.size(members).alias("size"),
        xxhash64("message_id", members),
        members.alias("members"),
    )
    return (
        subsets.groupBy(*_POOL_KEYS, "message_id")
        .agg(F.min(sort_key).alias("best"))
        .select(*_POOL_KEYS, "message_id", "best.size", "best.members")
    )


def _allocate(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Allocate the n-th row of each amount to the n-th request for it, resolving ties in one pass."""
    amount_keys = [*_POOL_KEYS, "units"]
    size = zeroifnull("size")
    owner_id = coalesce("message_id", "id")
    queues = union_by_name(
        [requests, semi_join(candidates, requests, amount_keys)]
    ).withColumns(
        {
            "is_wish": col("message_id").isNotNull(),
            "turn": struct(size.alias("size"), owner_id.alias("owner"), "part"),
        }
    )
    block = struct(size, integer_block(owner_id))
    allocations = (
        with_running_aggregates(
            queues, [*amount_keys, "is_wish"], "turn", block, place=running_sum(lit(1))
        )
        .groupBy(*amount_keys, "place")
        .agg(
            F.max("message_id").alias("message_id"),
            F.max("id").alias("id"),
            F.max(when(~col("is_wish"), col("part"))).alias("part"),
        )
        .dropna(subset=["message_id"])
    )
    allocations = materialize(allocations)
    rejected = allocations.filter("part IS NULL").select(
        "message_id", lit("refused").alias("state")
    )
    return join_aggregated(allocations, rejected.distinct(), ["message_id"]).select(
        "message_id", "id", "part", coalesce("state", lit("served")).alias("state")
    )
