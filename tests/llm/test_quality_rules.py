"""Tests that text statistics match a reference and outlier detection is robust to masking."""

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import mcd, quality_rules, queries
from tests.llm.support import (
    corpus,
    create_df,
    sort_nulls_first,
    listed,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def reference_counts(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    chars = "".join(words)
    starts = (n for n, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1)
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    num_symbols = sum(map(chars.count, "#*$%&|<>"))
    return (
        len(words),
        len(chars),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    texts = [
        "a a a a",
        "a b c x a b c",
        "a b c\na b c\r\n \n \na b c",
        "A b c a b c <#>",
    ]
    rows = [*corpus(20), *enumerate(texts, 500), (600, "a 1 2 1 2 1")]
    stats_df = quality_rules.compute_text_statistics(create_df(spark, rows), "doc_id")
    expected = sort_nulls_first(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert listed(stats_df, "doc_id", *quality_rules.COUNT_COLUMNS[:5]) == expected


def test_known_chi_square_quantiles():
    assert mcd.chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert mcd.chi_square_quantile(0.5, 2) == pytest.approx(2 * np.log(2))


@pytest.mark.parametrize("broadcast_pools", [1, 100])
def test_mcd_is_robust_to_20_percent_outliers(spark, monkeypatch, broadcast_pools):
    monkeypatch.setattr(mcd, "BROADCAST_POOLS", broadcast_pools)
    rng, rows, true_distances = np.random.default_rng(0), [], []
    for pool, mean, correlation in [("up", 0, 0.9), ("down", 30, -0.9)]:
        covariance = np.array([[1, correlation], [correlation, 1]])
        points = rng.multivariate_normal([0, 0], covariance, 2000)
        # Inject outliers that are in range for each feature but violate the correlation.
        points[:400] = rng.normal([2, -2 * correlation], 0.2, (400, 2))
        true_distances += list(
            np.einsum("ni,ij,nj->n", points, np.linalg.inv(covariance), points)
        )
        rows += [
            (n, pool, *point)
            for n, point in enumerate((points + mean).tolist(), len(rows))
        ]
    points = spark.createDataFrame(rows, "number int, pool string, x double, y double")
    estimates = mcd.fit(points, {"x": 0.01, "y": 0.01})
    distances_df = mcd.with_squared_distances(points, estimates, ["x", "y"])
    distances = listed(distances_df, "number", "squared_distance")
    ratios = np.array([distance for _, distance in distances]) / true_distances
    tail_mask = np.array(true_distances) > 2
    assert 0.5 < ratios[tail_mask].min() and ratios[tail_mask].max() < 1.3


def test_outliers_are_detected_per_group(spark):
    def make_table_text(seed):
        return " | ".join(generate_text(seed, 150).split())

    rows = [
        *((n, generate_text(n, 80 + n), "xx", "stories") for n in range(100)),
        *((n, make_table_text(n), None, "tables") for n in range(100, 200)),
        *((n, make_table_text(0), "xx", "stories") for n in range(200, 600)),
        (600, generate_text(1, 150), None, "tables"),
        (601, generate_text(2, 150).upper(), "xx", "stories"),
        (602, "spam ham eggs " * 40, "xx", "stories"),
        *((doc_id, text, "xx", "stories") for doc_id, text in make_edge_case_rows()),
    ]
    flags_df = quality_rules.evaluate_quality_rules(create_df(spark, rows, SCHEMA))
    retained_ids = [*range(200), 1007, 1009, 1009, 1009, 2**62]
    assert listed(flags_df.where("kept"), "doc_id") == [
        (None,),
        *((n,) for n in retained_ids),
    ]
    assert flags_df.where("kept IS NOT NULL").count() == len(rows)
    failed_ids = [None, -7, 602, 1001, 1002, 1003, 1004, 1005, 1006, 1008]
    assert listed(flags_df.where("base_failed"), "doc_id") == [(n,) for n in failed_ids]


def test_rejects_moderate_repetition_in_clean_group(spark):
    # Synthetic test data: generated prose with deliberately injected repetition.
    def make_text(seed, num_stub_lines=0, num_repeated_words=0):
        words = generate_text(seed, 300).split()
        lines = [" ".join(words[start : start + 20]) for start in range(0, 300, 20)]
        return "\n".join(
            [
                *lines,
                *["bade figo"] * num_stub_lines,
                " ".join(words[5 : 5 + num_repeated_words]),
            ]
        )

    texts = [
        *map(make_text, range(100)),
        make_text(100, 2, 8),
        make_text(101, num_stub_lines=5),
        make_text(102, num_repeated_words=25),
    ]
    docs = create_df(
        spark, [(n, text, "xx", "stories") for n, text in enumerate(texts)], SCHEMA
    )
    rejected_df = quality_rules.evaluate_quality_rules(docs).where("NOT kept")
    assert listed(rejected_df, "doc_id", "base_failed") == [(101, False), (102, False)]


@pytest.mark.parametrize(
    "texts, kept", [([], []), ([None], [False]), ([generate_text(1, 90)], [True])]
)
def test_handles_empty_and_single_document_input(spark, texts, kept):
    docs = create_df(spark, [(1, text, None, None) for text in texts], SCHEMA)
    assert [
        row.kept for row in quality_rules.evaluate_quality_rules(docs).collect()
    ] == kept


def test_query_retains_high_quality_documents_without_python_udfs(spark, sample_dir):
    flags_df = queries.quality_outlier_flags(spark, sample_dir)
    docs = queries.read_table(spark, sample_dir, "documents")
    for result in (flags_df, quality_rules.compute_text_statistics(docs, "lang")):
        assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    labelled_df = flags_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rate = (
        labelled_df.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert retention_rate[1] >= 0.98 and retention_rate[0] <= 0.05
