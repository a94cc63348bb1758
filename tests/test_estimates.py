"""Test that estimates meet their error bounds and models beat a constant baseline on holdout data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse import schemas
from tallyhouse.models import customers, matcher
from tallyhouse.operators.estimates import (
    estimate_active_traders,
    estimate_source_overlap,
)
from tallyhouse.plans import estimates, estimates_sql
from tallyhouse.plans.periods import YEAR_START
from tallyhouse.sources.dataset import Dataset
from tests.support import (
    to_multiset,
    override_conf,
    create_df,
    collect_rows,
    get_records_read,
    run_sql,
)


def get_expected_by_key(data_dir, sql):
    return {row[0]: row[1:] for row in run_sql(data_dir, sql)[1]}


def collect_by_key(df):
    rows = collect_rows(df)
    rows_by_key = {row[0]: row[1:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_active_traders(spark, data_dir):
    exact = get_expected_by_key(data_dir, estimates_sql.EXACT_ACTIVE_TRADERS)
    estimated = collect_by_key(estimates.approx_active_traders(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for day, (trade_count, *trader_counts) in estimated.items():
        assert trade_count == exact[day][0]
        assert trader_counts == pytest.approx(exact[day][1:], rel=0.05, abs=2)


def test_deposit_quantiles(spark, data_dir):
    exact = get_expected_by_key(data_dir, estimates_sql.SORTED_DEPOSIT_AMOUNTS)
    rows = collect_rows(estimates.approx_deposit_quantiles(spark, data_dir))
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (c, p) for c in exact for p in (25, 50, 75, 90, 99)
    )
    for country, percentile, count, amount in rows:
        (amounts,) = exact[country]
        ranks = range(
            bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
        )
        assert count == len(amounts)
        assert any(
            abs(rank - count * percentile / 100) <= count / 200 + 1 for rank in ranks
        )


def test_source_overlap(spark, data_dir):
    exact = run_sql(data_dir, estimates_sql.EXACT_SOURCE_OVERLAP)[1]
    assert to_multiset(estimates.approx_source_overlap(spark, data_dir)) == to_multiset(
        exact
    )


def test_sketch_accuracy_at_high_cardinality(spark):
    sources = {1: spark.range(10**6), 2: spark.range(700_000, 2 * 10**6)}
    (overlap,) = collect_rows(estimate_source_overlap(sources))
    assert overlap == pytest.approx((1, 2, 10**6, 1_300_000, 300_000), rel=0.03)
    logins_df = spark.range(200_000).selectExpr(
        "id AS login", "id AS user_uid", "'real' account_type"
    )
    trades_df = logins_df.selectExpr(
        "login", "date'2024-01-01' + int(login % 2) AS order_close_date"
    )
    second_day = max(collect_rows(estimate_active_traders(logins_df, trades_df)))
    assert second_day[1:] == pytest.approx((100_000, 100_000, 200_000), rel=0.05)


def split(outcomes):
    train_labels = [label for is_training, label in outcomes.values() if is_training]
    return train_labels, {key: row[1] for key, row in outcomes.items() if not row[0]}


def test_first_deposit_probabilities(spark, data_dir, sample_dir):
    train_labels, holdout_labels = split(
        get_expected_by_key(data_dir, estimates_sql.FIRST_DEPOSIT_OUTCOMES)
    )
    results = collect_by_key(estimates.predict_first_deposit(spark, data_dir))
    assert {
        user: converted for user, (converted, _) in results.items()
    } == holdout_labels
    assert all(0 < probability < 1 for _, probability in results.values())

    def log_loss(predictions):
        return fmean(
            -math.log(probability if actual else 1 - probability)
            for actual, probability in predictions
        )

    if data_dir == sample_dir:
        baseline_loss = log_loss(
            (actual, fmean(train_labels)) for actual in holdout_labels.values()
        )
        assert log_loss(results.values()) <= 0.9 * baseline_loss


def test_deposit_value_predictions(spark, data_dir, sample_dir):
    train_labels, holdout_labels = split(
        get_expected_by_key(data_dir, estimates_sql.DEPOSIT_VALUE_OUTCOMES)
    )
    results = collect_by_key(estimates.predict_deposit_value(spark, data_dir))
    assert {user: actual for user, (actual, _) in results.items()} == holdout_labels
    assert all(0 < predicted < math.inf for _, predicted in results.values())

    def log_rmse(predictions):
        return (
            fmean(
                math.log(predicted / float(actual)) ** 2
                for actual, predicted in predictions
            )
            ** 0.5
        )

    if data_dir == sample_dir:
        geometric_mean = math.exp(fmean(map(math.log, train_labels)))
        assert log_rmse(results.values()) <= 0.8 * log_rmse(
            (actual, geometric_mean) for actual in holdout_labels.values()
        )


def test_predictions_do_not_leak_future_data(awkward):
    periods = {
        "train_before": date(2024, 7, 5),
        "score_between": (YEAR_START, date(2025, 1, 3)),
    }
    truncated_tables = awkward.brokerage._replace(
        operations=awkward.operations.filter("operation_date < '2025-01-05'"),
        trades=awkward.trades.filter("order_close_date < '2025-01-05'"),
    )
    for predict in (customers.predict_first_deposit, customers.predict_deposit_value):
        with_future_data, without_future_data = (
            {
                user: predicted
                for user, _, predicted in collect_rows(predict(*tables, **periods))
            }
            for tables in (awkward.brokerage, truncated_tables)
        )
        assert with_future_data and with_future_data == pytest.approx(
            without_future_data
        )


@pytest.mark.parametrize("converts", [False, True])
def test_first_deposit_model_handles_single_class_training_data(spark, converts):
    deposits = [("deposit", "2024-01-05", "a", 10)] if converts else []
    scored_df = customers.predict_first_deposit(
        create_df(
            spark,
            schemas.USERS,
            [(1, "2024-01-01", "Avaria"), (2, "2025-01-01", "Avaria")],
        ),
        create_df(spark, schemas.LOGINS, [("a", 1, "real")]),
        create_df(spark, schemas.OPERATIONS, deposits),
        create_df(spark, schemas.TRADES, []),
        train_before=YEAR_START,
        score_between=(YEAR_START, date(2025, 2, 1)),
    )
    ((_, _, probability),) = collect_rows(scored_df)
    assert 0 < probability < 1 and (probability > 0.5) == converts


def test_depositor_clusters(spark, data_dir):
    results = collect_by_key(estimates.depositor_clusters(spark, data_dir))
    expected_metrics = get_expected_by_key(data_dir, estimates_sql.DEPOSITOR_MEASURES)
    assert {user: row[:3] for user, row in results.items()} == expected_metrics
    if results:
        deposit_count, total_amount, trade_count, segment = np.array(
            list(results.values()), dtype=float
        ).T
        features = np.log(
            [total_amount / deposit_count, deposit_count, 1 + trade_count]
        ).T
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(segment) == {0, 1, 2, 3}
        centroids = np.array(
            [features[segment == segment_no].mean(axis=0) for segment_no in range(4)]
        )
        nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
            axis=1
        )
        assert (nearest_centroid == segment).mean() >= 0.98


@pytest.mark.parametrize("amounts", [[5], [5, 6], [5, 5.0001, 5.0002, 90_000]])
def test_small_inputs_get_one_cluster_per_distinct_point(spark, amounts):
    deposits = [
        ("deposit", "2024-01-01", f"{n}", amount)
        for n, amount in enumerate(amounts * 3)
    ]
    clusters_df = customers.cluster_depositors(
        create_df(
            spark, schemas.LOGINS, [(f"{n}", n, "real") for n in range(len(deposits))]
        ),
        create_df(spark, schemas.OPERATIONS, deposits),
        create_df(spark, schemas.TRADES, []),
    )
    segments = to_multiset(clusters_df.select("segment_no", "total_amount"))
    assert sorted(segment_no for segment_no, _ in segments) == list(range(len(amounts)))


def test_learned_matches(spark, data_dir, sample_dir):
    payments = get_expected_by_key(data_dir, estimates_sql.PAYMENTS_TO_MATCH)
    matches = collect_by_key(estimates.recon_learned_matcher(spark, data_dir))
    assert {key: row[0] for key, row in matches.items()} == {
        k: p[0] for k, p in payments.items()
    }
    for _, predicted_id, score in matches.values():
        assert score is None if predicted_id is None else 0 <= score <= 1
    if data_dir == sample_dir:
        verifiable_matches = [
            matches[key]
            for key, (_, is_verifiable) in payments.items()
            if is_verifiable
        ]
        assert (
            fmean(
                stated_id == predicted_id
                for stated_id, predicted_id, _ in verifiable_matches
            )
            >= 0.95
        )


def test_matches_stay_accurate_and_scores_do_not_saturate_for_skewed_account(
    spark, larger_dir
):
    def add_account_skew(df):
        is_reassigned = col("id") % 3 == 0
        hot_key = {"client_id": 1, "account_number": "23"}
        return df.withColumns(
            {c: when(is_reassigned, v).otherwise(df[c]) for c, v in hot_key.items()}
        )

    dataset = Dataset(spark, larger_dir)
    matches_df = matcher.match_payments(
        add_account_skew(dataset.ledger), add_account_skew(dataset.gateway), YEAR_START
    )
    verifiable_df = matches_df.join(
        dataset.ledger, col("stated_id") == col("id"), "left_semi"
    )
    outcomes = [
        (stated_id == predicted_id, score or 0)
        for _, stated_id, predicted_id, score in collect_rows(verifiable_df)
    ]
    assert fmean(is_correct for is_correct, _ in outcomes) >= 0.95
    assert fmean(score for _, score in outcomes) > 0.9
    assert all(score < 1 for _, score in outcomes)


def test_matches_do_not_depend_on_stated_id(awkward):
    training_only_id = when(col("received_at") < "2025-01-01", col("id"))
    with_ids, without_ids = (
        to_multiset(
            matcher.match_payments(awkward.ledger, messages_df, YEAR_START).drop(
                "stated_id", "score"
            )
        )
        for messages_df in (
            awkward.gateway,
            awkward.gateway.withColumn("id", training_only_id),
        )
    )
    assert with_ids == without_ids


def test_counts_all_first_day_trades(spark):
    logins_df = create_df(spark, schemas.LOGINS, [("a", 1, "real"), ("b", 1, "demo")])
    times = ["01T20", "02T01", "02T01", "02T05", "02T10", "02T10:00:01"]
    trade_rows = [(login, f"2024-01-{time}") for time in times for login in "abb"]
    trades_df = create_df(spark, schemas.TRADES, trade_rows)
    cutoff = expr("timestamp_ntz'2024-01-02 10:00:00'")
    counts_df = customers.count_early_trades(
        logins_df.withColumnRenamed("user_uid", "uuid"), trades_df, cutoff
    )
    assert collect_rows(counts_df) == [(1, 5, 10)]


def test_candidates_include_all_tied_nearest_neighbours(spark):
    ledger_rows = [(n, 1, f"account {n}", "2024-01-01", 100) for n in range(5)]
    transactions_df = create_df(
        spark, schemas.TRANSACTIONS, [(7, 1, "other", "2024-01-01", 99)]
    )
    payments_df = transactions_df.withColumnRenamed("id", "message_id").withColumn(
        "is_training", lit(False)
    )
    candidates_df = matcher.with_candidates(
        payments_df, create_df(spark, schemas.TRANSACTIONS, ledger_rows)
    )
    assert sorted(collect_rows(candidates_df.select("row.id"))) == [
        (n,) for n in range(5)
    ]


def test_candidates_include_all_unmatched_account_rows_in_range(spark):
    in_range = [
        ("10T11", 99),
        ("10T13", 101),
        ("08T00", 103),
        ("06T12", 88),
        ("14T12", 113),
    ]
    out_of_range = [
        ("06T11:59:59", 102),
        ("14T12:00:01", 102),
        ("08T00", 87),
        ("08T00", 114),
    ]
    ledger_rows = [
        (n, 1, "ab", f"2024-01-{t}", amount)
        for n, (t, amount) in enumerate(in_range + out_of_range)
    ]
    matched_row = (20, 1, "ab", "2024-01-09", 104)
    ledger_df = create_df(
        spark,
        schemas.TRANSACTIONS,
        [*ledger_rows, matched_row, (21, 1, "cd", "2024-01-09", 103)],
    )
    transactions_df = create_df(
        spark, schemas.TRANSACTIONS, [(7, 1, "A-B", "2024-01-10T12", 100), matched_row]
    )
    payments_df = transactions_df.withColumnRenamed("id", "message_id").withColumn(
        "is_training", lit(False)
    )
    candidates_df = matcher.with_candidates(payments_df, ledger_df).filter(
        "message_id = 7"
    )
    assert sorted(collect_rows(candidates_df.select("row.id"))) == [
        (n,) for n in range(len(in_range))
    ]


def test_skewed_account_pairs_are_scored_without_materialization(spark):
    size, days = 1000, ["2024-06-01", "2025-02-01"]
    ledger_rows = [(n, 1, "ab", days[n % 2], 100_000 + n) for n in range(2 * size)]
    message_rows = [
        (n, "payment", n, 1, "ab", day, amount + 0.25, day)
        for n, _, _, day, amount in ledger_rows
    ]
    ledger_df = create_df(spark, schemas.TRANSACTIONS, ledger_rows)
    messages_df = create_df(spark, schemas.GATEWAY_MESSAGES, message_rows)
    records_read_before = get_records_read(spark)
    matches = collect_rows(
        matcher.match_payments(ledger_df, messages_df, YEAR_START, min_score=0)
    )
    assert get_records_read(spark) - records_read_before < size**2 / 4
    assert sorted(row[:3] for row in matches) == [
        (n, n, n) for n in range(1, 2 * size, 2)
    ]


def test_score_ties_are_broken_by_amount_then_time_then_id(spark):
    candidate_groups = [
        [(1, "2025-02-10T01", 102), (2, "2025-02-10T05", 101)],
        [(3, "2025-02-10T05", 101), (2**63 - 1, "2025-02-10T01", 99)],
        [(5, "2025-02-10T01", 101), (-(2**63), "2025-02-09T23", 99)],
        [(7, "2025-01-17", 101), (8, "2025-03-01", 101)],
        [],
    ]
    ledger_rows = [
        (n, k, f"{k}", *row)
        for k, candidates in enumerate(candidate_groups)
        for n, *row in candidates
    ]
    message_rows = [
        (k, "payment", None, k, f"{k}", "2025-02-10", 100, "2025-02-10")
        for k in range(5)
    ]
    ledger_df = create_df(spark, schemas.TRANSACTIONS, ledger_rows)
    messages_df = create_df(spark, schemas.GATEWAY_MESSAGES, message_rows)
    matches = collect_by_key(
        matcher.match_payments(ledger_df, messages_df, YEAR_START, min_score=0)
    )
    assert [matches[k][1] for k in range(5)] == [2, 2**63 - 1, -(2**63), 8, None]


def test_matches_do_not_depend_on_shuffle_partition_count(spark, larger_dir):
    results = []
    for num_partitions in "27":
        with override_conf(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(
                to_multiset(estimates.recon_learned_matcher(spark, larger_dir))
            )
    assert results[0] == results[1]
