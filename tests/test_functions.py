"""Test edge cases of the column expressions."""

import hashlib
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions import amounts, dates
from tallyhouse.functions.columns import truncated_mean
from tallyhouse.functions.fingerprints import fingerprint, normalise_account_number
from tallyhouse.plans.customer_extracts import experiment_groups
from tallyhouse.schemas import AMOUNT, LONG, TEXT, TIMESTAMP, TRANSACTIONS, build_schema
from tests.support import create_df, collect_rows


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, build_schema(x=data_type), [(value,) for value in values])
    return [value for (value,) in collect_rows(df.select(expression))]


def test_format_duration_does_not_pad_days(spark):
    cases = {
        0: "0d 00h 00m 00s",
        93_784: "1d 02h 03m 04s",
        -59: "-0d 00h 00m 59s",
        400 * 86_400 - 1: "399d 23h 59m 59s",
        None: None,
    }
    assert evaluate(spark, LONG, cases, dates.format_duration("x")) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("values", "mean"), [([1, 2], 1), ([-1, -2], -1), ([3, None], 3), ([None], None)]
)
def test_means_are_truncated_toward_zero(spark, values, mean):
    assert evaluate(spark, LONG, values, truncated_mean("x")) == [mean]


def test_time_arithmetic_ignores_daylight_saving(spark):
    before_dst_start = ["2024-03-09T02:30"]
    next_day = dates.add_days("x", 1)
    assert evaluate(spark, TIMESTAMP, before_dst_start, next_day) == [
        datetime(2024, 3, 10, 2, 30)
    ]
    assert evaluate(
        spark, TIMESTAMP, before_dst_start, dates.seconds_between("x", next_day)
    ) == [86400]


def test_parse_timestamp_returns_null_for_invalid_dates_and_formats(spark):
    invalid_values = [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-02-29",
        " 2024-02-29 01:02:03",
    ]
    parsed = evaluate(
        spark,
        TEXT,
        ["2024-02-29 01:02:03", *invalid_values],
        dates.parse_timestamp("x"),
    )
    assert parsed == [datetime(2024, 2, 29, 1, 2, 3), None, None, None, None]


def test_signed_and_magnitude_tolerance_rules(spark):
    cases = {
        ("100", "90"): (True, True),
        ("100", "89.9999"): (False, False),
        ("100", "111"): (True, True),
        ("1.1", "0.99"): (True, True),
        ("-1", "-1000"): (True, False),
        ("5", "-5"): (False, False),
        ("0", "0"): (False, True),
        ("0", "-5"): (False, False),
    }
    pairs_df = create_df(spark, build_schema(a=AMOUNT, b=AMOUNT), cases)
    rules = amounts.within_tolerance("a", "b", 10), amounts.within_magnitude_tolerance(
        "a", "b", 10
    )
    assert collect_rows(pairs_df.select(*rules)) == list(cases.values())


def test_rejects_negative_tolerance(spark):
    with pytest.raises(ValueError, match="negative"):
        amounts.within_tolerance("a", "b", -1)


def test_fingerprint_formats_amount_as_python_float(spark):
    values = ["100", "-2.5", "0.0005", "0", "1000.1", "999999.9999", "10.0100"]
    df = create_df(
        spark, TRANSACTIONS, [(9, 1, "é 23", "2024-03-10T02:30", v) for v in values]
    )
    hash_inputs = [f"1é 232024-03-10{float(Decimal(value))}" for value in values]
    expected = [(hashlib.sha1(text.encode()).hexdigest(),) for text in hash_inputs]
    assert collect_rows(df.select(fingerprint())) == expected
    assert df.select(fingerprint(account=lit(None))).first()[0] is None


def test_normalise_account_number_uppercases_only_ascii_letters(spark):
    assert evaluate(spark, TEXT, [" qx-12 éß"], normalise_account_number("x")) == [
        "QX12éß"
    ]


def test_experiment_groups_are_balanced_and_deterministic(spark, sample_dir):
    groups = dict(collect_rows(experiment_groups(spark, sample_dir)))
    sizes = Counter(groups.values())
    expected_size = len(groups) / 10
    assert sorted(sizes) == list(range(1, 11))
    assert all(
        abs(size - expected_size) < 4 * expected_size**0.5 for size in sizes.values()
    )
    assert groups == dict(collect_rows(experiment_groups(spark, sample_dir)))
