"""Test the four brokerage reports against a scenario with hand-calculated results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tallyhouse import schemas
from tallyhouse.operators import deposits, funnel
from tallyhouse.sources.dataset import BrokerageTables
from tests.support import to_multiset, create_df, collect_rows

# Synthetic users: country, registration time, real-account deposits and first real-account trade,
# all in 2023. The lookback window for AS_OF starts at 00:00 on 1 April, exclusive.
AS_OF = date(2023, 6, 30)
SCENARIO = {
    "no real account": ("Norvale", "04-03", {}, None),
    "never pays": ("Norvale", "04-09T07:15", {}, None),
    "never trades": ("Norvale", "05-02", {"05-04": "999.9999"}, None),
    "trades on credit": ("Norvale", "05-06", {}, "05-07"),
    "mean of exactly 1000": (
        "Norvale",
        "04-20",
        {"04-21T09": 250, "06-02": 1750},
        "04-21T09:40",
    ),
    "slow": ("Norvale", "05-11", {"05-12T23": 40}, "05-16T01:00:07"),
    "regular": (
        "Norvale",
        "04-15",
        {"04-16": 300, "04-30": 300, "05-14": 300, "05-28": 3200},
        "04-16T00:20:01",
    ),
    "on the cutoff": ("Ostrava Bay", "04-01", {"04-02": 2600}, "04-12"),
    "a second later": (
        "Ostrava Bay",
        "04-01T00:00:01",
        {"04-05T06": 80},
        "04-05T06:01:30",
    ),
    "two accounts": (
        "Ostrava Bay",
        "06-10",
        {"06-11T08": 900, "06-20": 950},
        "06-11T20:00:31",
    ),
    "last in": ("Quillon", "06-29T22", {"06-30T03": 15}, "07-02T03"),
    "long ago": ("Tessaly", "01-17", {"01-18": 12_000}, "01-19"),
}
# Deposits to the second real account of "two accounts". One ties with a deposit to the first.
SECOND_ACCOUNT_DEPOSITS = {"06-11T08": 1400, "06-15": 1100, "06-25": 700}
UUIDS = {name: uuid for uuid, name in enumerate(SCENARIO, start=1)}

FUNNELS = [funnel.sequence_funnel, funnel.first_touch_funnel]


def tables(spark, users, logins, operations, trades):
    return BrokerageTables(
        create_df(spark, schemas.USERS, users),
        create_df(spark, schemas.LOGINS, logins),
        create_df(spark, schemas.OPERATIONS, operations),
        create_df(spark, schemas.TRADES, trades),
    )


@pytest.fixture(scope="module")
def scenario(spark):
    users = []
    logins = [("second", UUIDS["two accounts"], "real")]
    trades = []
    operations = [
        ("deposit", f"2023-{ts}", "second", amount)
        for ts, amount in SECOND_ACCOUNT_DEPOSITS.items()
    ]
    for name, (country, registered_at, user_deposits, traded_at) in SCENARIO.items():
        uuid, demo_login = UUIDS[name], f"demo of {name}"
        users.append((uuid, f"2023-{registered_at}", country))
        logins += [(demo_login, uuid, "demo")] + [(name, uuid, "real")] * (
            name != "no real account"
        )
        operations += [
            ("deposit", f"2023-{ts}", name, amount)
            for ts, amount in user_deposits.items()
        ]
        operations += [
            ("deposit", "2023-04-02", demo_login, 5000),
            ("withdrawal", "2023-04-02", name, 3),
        ]
        trades += [(demo_login, "2023-04-02")] + [(name, f"2023-{traded_at}")] * (
            2 if traded_at else 0
        )
    return tables(spark, users, logins, operations, trades)


@pytest.mark.parametrize("report", FUNNELS)
def test_funnel_by_country(scenario, report):
    # Norvale: (2,400 + 266,407 + 1,201) / 3 seconds. Ostrava Bay: (90 + 43,231) / 2.
    assert collect_rows(report(*scenario, AS_OF)) == [
        ("Norvale", "1d 01h 00m 02s"),
        ("Ostrava Bay", "0d 06h 01m 00s"),
        ("Quillon", "2d 00h 00m 00s"),
    ]


@pytest.mark.parametrize("report", FUNNELS)
def test_lookback_cutoff_is_exclusive_and_relative_to_report_date(scenario, report):
    # One extra day of lookback includes the user on the cutoff: (864,000 + 90 + 43,231) / 3 seconds.
    assert ("Ostrava Bay", "3d 12h 00m 40s") in collect_rows(
        report(*scenario, AS_OF, days=91)
    )
    assert collect_rows(report(*scenario, date(2023, 9, 27))) == [
        ("Quillon", "2d 00h 00m 00s")
    ]
    assert collect_rows(report(*scenario)) == []


def test_funnels_differ_when_milestones_are_out_of_order(spark):
    hour = "0d 01h 00m 00s"
    two_hours = "0d 02h 00m 00s"
    expected = {
        "RDT": (hour, hour),
        "DTR": (hour, hour),
        "DRT": (hour, two_hours),
        "TDR": (hour, f"-{hour}"),
        "RTD": (None, f"-{hour}"),
        "TRD": (None, f"-{two_hours}"),
    }

    def get_event_time(order, milestone):
        return datetime(2023, 5, 1) + timedelta(hours=order.index(milestone))

    inputs = tables(
        spark,
        [
            (uuid, get_event_time(order, "R"), order)
            for uuid, order in enumerate(expected)
        ],
        [(order, uuid, "real") for uuid, order in enumerate(expected)],
        [("deposit", get_event_time(order, "D"), order, 1) for order in expected],
        [(order, get_event_time(order, "T")) for order in expected],
    )
    sequence, first_touch = (
        dict(collect_rows(report(*inputs, AS_OF))) for report in FUNNELS
    )
    assert {
        order: (sequence[order], first_touch[order]) for order in expected
    } == expected


def test_segments_count_all_users_and_threshold_is_inclusive(scenario):
    assert sorted(collect_rows(deposits.segments(*scenario[:3]))) == [
        ("Norvale", 7, 2),
        ("Ostrava Bay", 3, 2),
        ("Quillon", 1, 0),
        ("Tessaly", 1, 1),
    ]
    assert ("Norvale", 7, 1) in to_multiset(
        deposits.segments(*scenario[:3], threshold=1000.0001)
    )


def test_simultaneous_deposits_share_a_rank(scenario):
    rows = collect_rows(deposits.first_deposits(scenario.logins, scenario.operations))
    assert Counter(rank for *_, rank in rows) == {1: 10, 2: 3, 3: 2}
    assert sorted(
        (rank, login) for user, login, _, rank in rows if user == UUIDS["two accounts"]
    ) == [
        (1, "second"),
        (1, "two accounts"),
        (2, "second"),
        (3, "two accounts"),
    ]
