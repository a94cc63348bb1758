"""Tests for one-to-one matching and settlement matching against brute-force references."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from tallyhouse.operators.settlements import match_settlements
from tallyhouse.plans.reconciliation import (
    recon_closest_pairing,
    recon_settlement_subsets,
)
from tallyhouse.schemas import GATEWAY_MESSAGES, TRANSACTIONS
from tallyhouse.sources.dataset import Dataset
from tests.support import (
    to_multiset,
    override_conf,
    create_df,
    collect_rows,
    get_records_read,
)

DAY = datetime(2024, 5, 1)


def get_unmatched_ledger_rows(ledger_df, messages_df):
    referenced_ids = {message[2] for message in collect_rows(messages_df)}
    return {row for row in collect_rows(ledger_df) if row[0] not in referenced_ids}


def reference_greedy_pairs(ledger_df, messages_df):
    payments = defaultdict(list)
    for message_id, message_type, row_id, *fields, _ in collect_rows(messages_df):
        if message_type == "payment" and row_id is None and None not in fields:
            payments[tuple(fields[:2])].append((message_id, *fields[2:]))
    candidates = sorted(
        (
            abs(amount - paid_amount),
            int(abs(time - paid_at).total_seconds()),
            row_id,
            message_id,
        )
        for row_id, client, account, time, amount in get_unmatched_ledger_rows(
            ledger_df, messages_df
        )
        for message_id, paid_at, paid_amount in payments[client, account]
        if min(amount, paid_amount) > 0
        and abs(amount - paid_amount) * 10 <= max(amount, paid_amount)
        and abs(time - paid_at) <= timedelta(days=1)
    )
    matched_pairs = []
    for amount_diff, seconds_diff, row_id, message_id in candidates:
        if all(row_id != pair[0] and message_id != pair[1] for pair in matched_pairs):
            matched_pairs.append((row_id, message_id, amount_diff, seconds_diff))
    return matched_pairs


def test_closest_pairing_matches_greedy_reference(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    expected = reference_greedy_pairs(dataset.ledger, dataset.gateway)
    assert to_multiset(recon_closest_pairing(spark, data_dir)) == to_multiset(expected)


def check_explanations(result_df, ledger_df, messages_df):
    """Assert that matched rows sum to their settlement without reuse; return pools by message ID."""
    settlements = {
        row[0]: row for row in collect_rows(messages_df) if row[1] == "settlement"
    }
    unmatched_rows = get_unmatched_ledger_rows(ledger_df, messages_df)
    matched_amounts = defaultdict(list)
    pools = {}
    for message_id, _, pool, *row in collect_rows(result_df):
        assert pools.setdefault(message_id, pool) == pool
        if pool != "unexplained":
            unmatched_rows.remove(tuple(row))
            assert row[1] == settlements[message_id][3]
            matched_amounts[message_id].append(row[4])
    assert pools.keys() == settlements.keys()
    assert all(
        sum(amounts) == settlements[key][6] for key, amounts in matched_amounts.items()
    )
    return pools


def test_matched_rows_sum_to_settlement_amount(spark, data_dir, sample_dir):
    dataset = Dataset(spark, data_dir)
    pools = check_explanations(
        recon_settlement_subsets(spark, data_dir), dataset.ledger, dataset.gateway
    )
    if data_dir == sample_dir:
        assert sum(pool.startswith("un") for pool in pools.values()) <= len(pools) // 10


def test_settlements_with_varying_subset_sizes_and_time_offsets(spark):
    amounts = [2**power for power in range(14)]
    ledger_df = create_df(
        spark, TRANSACTIONS, [(n, 1, "ab", DAY, a) for n, a in enumerate(amounts)] * 2
    )
    cases = [
        ("A-B", DAY, 0b111111, "same_booking"),
        ("ab", DAY, 0b111111, "unexplained"),
        (None, DAY + timedelta(hours=20), 64 + 128, "same_day"),
        ("ab", DAY - timedelta(minutes=2), 256 + 512, "same_night"),
        ("ab", None, 1024, "same_day"),
        ("ab", DAY + timedelta(days=3), 2048, "unexplained"),
        ("ab", DAY, None, "unexplained"),
    ]
    received_at = DAY + timedelta(hours=1)
    rows = [
        (n, "settlement", None, 1, *case[:3], received_at)
        for n, case in enumerate(cases)
    ]
    messages_df = create_df(spark, GATEWAY_MESSAGES, rows * 2)
    pools = check_explanations(
        match_settlements(ledger_df, messages_df), ledger_df, messages_df
    )
    assert pools == {message_id: case[3] for message_id, case in enumerate(cases)}


def explain_pools(spark, pools, **options):
    """Match one (amounts, targets) pool per client; return (status, amounts) per settlement."""
    rows, settlements = [], []
    for client_id, (amounts, targets) in enumerate(pools):
        rows += [
            (n, client_id, "ab", DAY, amount)
            for n, amount in enumerate(amounts, len(rows))
        ]
        for n, target in enumerate(targets, len(settlements)):
            settlements.append(
                (n, "settlement", None, client_id, "ab", DAY, target, DAY)
            )
    ledger_df = create_df(spark, TRANSACTIONS, rows)
    messages_df = create_df(spark, GATEWAY_MESSAGES, settlements)
    result_df = match_settlements(ledger_df, messages_df, **options)
    statuses = check_explanations(result_df, ledger_df, messages_df)
    matched_amounts = defaultdict(list)
    for message_id, *_, amount in collect_rows(result_df.dropna()):
        matched_amounts[message_id].append(amount)
    return [(statuses[n], sorted(matched_amounts[n])) for n in range(len(settlements))]


@pytest.mark.parametrize(("effort", "rows"), [(16, 9), (7, 15), (4, 12)])
def test_each_settlement_matches_smallest_subset(spark, effort, rows):
    rng = random.Random(rows)
    targets = [0] * 50 + rng.choices(range(999), k=100)
    pools = [
        ([-900, *rng.choices(range(-60, 400), k=rows - 1)], [target])
        for target in targets
    ]
    matches = explain_pools(spark, pools, effort=effort)
    for (amounts, (target,)), (status, subset) in zip(pools, matches):
        sizes = range(1, rows + 1)
        feasible_sizes = (
            n for n in sizes if target in map(sum, combinations(amounts, n))
        )
        assert len(subset) == next(feasible_sizes, 0)
        assert subset or status == "unexplained"


def test_finds_subsets_of_varying_size_in_large_pools(spark):
    def generate_amounts(count):
        # Every amount ends in 0.0001, so the last digits of a sum determine the subset size.
        cents = random.Random(count).sample(range(100, 9_000_000), count)
        return [Decimal(100 * value + 1) / 10_000 for value in cents]

    cases = [
        (generate_amounts(3_000), 3),
        (generate_amounts(400), 4),
        (generate_amounts(40), 7),
    ]
    matches = explain_pools(spark, [(pool, [sum(pool[:size])]) for pool, size in cases])
    assert [len(subset) for _, subset in matches] == [3, 4, 7]


def test_finds_three_row_subset_without_materializing_all_pairs(spark):
    cents = random.Random(3).sample(range(100, 9_000_000), 1_500)
    amounts = [Decimal(100 * value + 1) / 10_000 for value in cents]
    records_read_before = get_records_read(spark)
    ((_, subset),) = explain_pools(spark, [(amounts, [sum(sorted(amounts)[749:752])])])
    assert len(subset) == 3
    assert get_records_read(spark) - records_read_before < 100 * len(amounts)


def test_infeasible_settlements_in_large_pools_are_unexplained(spark):
    pools = [
        ([5] * 600, [1502]),
        ([*range(1, 1000), Decimal("0.0003")], [Decimal("9000.0001")]),
        (list(range(1000, 1100)), [3500]),
    ]
    assert explain_pools(spark, pools) == [("unexplained", [])] * 3


def test_dense_pool_matches_are_disjoint_and_independent_of_partition_count(spark):
    amounts = [
        Decimal(cents) / 100
        for cents in random.Random(1).sample(range(100, 90_000), 5_000)
    ]
    pools = [(amounts, [*amounts[:60], Decimal("500.0001"), 1500, 1500])]
    results = []
    for num_partitions in "27":
        with override_conf(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(explain_pools(spark, pools))
    assert results[0] == results[1]
    assert results[0][:61] == [
        *(("same_booking", [a]) for a in amounts[:60]),
        ("unexplained", []),
    ]
    assert [len(subset) for _, subset in results[0][61:]] == [2, 2]


def test_matches_large_amounts_equal_settlements_and_entire_bookings(spark):
    rng = random.Random(2)
    large_amounts = [
        Decimal(rng.randrange(600_000_000, 830_000_000)) / 10_000 for _ in range(24)
    ]
    booking_amounts = list(range(1, 1001))
    pools = [
        (large_amounts, [sum(large_amounts[::2])]),
        ([5] * 600, [10] * 300),
        (booking_amounts, [500_500]),
    ]
    matches = explain_pools(spark, pools)
    assert [subset for _, subset in matches] == [
        sorted(large_amounts[::2]),
        *[[5, 5]] * 300,
        booking_amounts,
    ]
