"""Small synthetic input tables with dense coverage of edge cases.

Values are sampled from short lists so that ties, duplicates, reused IDs and boundary values are
common. Some strings are intentionally malformed.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse import schemas

COUNTRIES = ["Avaria", "Avaria", "Avaria", "avaria", "Avaria ", "Gëlmark", "𝔘topia"]
BASE_TIMESTAMPS = [
    "2024-01-02",
    "2024-03-10T02:30",
    "2024-06-30",
    "2024-10-03",
    "2025-01-01",
]
BASE_TIMESTAMPS += [
    "2025-01-01",
    "2025-01-02",
    "2025-01-31",
    "2025-03-01",
    "2025-04-01",
]
OFFSET_SECONDS = [0, 0, 0, 1, -1, 1800, 1801, 3600, 86_399, 86_400, 86_401, 90 * 86_400]
DEPOSIT_AMOUNTS = [
    "1000",
    "1000",
    "999.9999",
    "1000.0001",
    "0.0001",
    "250",
    "4000",
    "0",
    "-5",
]

PARTIES = [
    (1, "23"),
    (1, "23"),
    (12, "3"),
    (1, "23 "),
    (2, "23"),
    (3, 'a,"b"'),
    (4, "qx-7é"),
]
BANK_DAYS = [
    "2024-03-10",
    "2024-03-10",
    "2025-03-10",
    "2025-01-01",
    "2025-03-02",
    "2025-04-03",
]
BANK_AMOUNTS = [
    "100",
    "100",
    "90",
    "89.9999",
    "111",
    "111.1112",
    "99",
    "1.1",
    "0.99",
    "0",
    "-1",
]
BANK_AMOUNTS += ["-1000", "-5", "5", "0.0001", "999999.9999", "50"]
DELIVERY_TIMES = [
    "2024-12-31T23:59:59",
    "2025-01-01",
    "2025-02-10",
    "2025-03-01",
    "2025-03-20",
]

MALFORMED_LINES = [
    "",
    "id,client_id,account_number,transaction_date,amount",
    "1,1,23,2024-03-10",
    "1,1,23,2024-03-10,",
    "1,,23,2024-03-10,5",
    "1,1,,2024-03-10,5",
    '1,1,"",2024-03-10,5',
    "1;1;23;2024-03-10;5",
    "1,1.0,23,2024-03-10,5",
    "12345678901,1,23,2024-03-10,5",
    "١,1,23,2024-03-10,5",
    "\t1,1,23,2024-03-10,5",
    "+ 1,1,23,2024-03-10,5",
    ' "1",1,23,2024-03-10,5',
    '1,1,2"3,2024-03-10,5',
    '1,1,"2"3,2024-03-10,5',
    '1,1,"23,2024-03-10,5',
    '1,1,23,2024-03-10,5,an "extra" field',
    '1,1,23,2024-03-10,5,"unclosed',
    f"1,1,{'9' * 21},2024-03-10,5",
    "1,1,23,2023-02-29,5",
    "1,1,23,0000-01-01,5",
    "1,1,23, 2024-03-10,5",
    "1,1,23,2024-03-10 12:00:00,5",
    "1,1,23,24-03-10,5",
    "1,1,23,2024-03-10,NaN",
    "1,1,23,2024-03-10,.",
    "1,1,23,2024-03-10,1e",
    "1,1,23,2024-03-10,5d",
    '1,1,23,2024-03-10,"2,5"',
    "1,1,23,2024-03-10,999999.99995",
    "1,1,23,2024-03-10,1e6",
]

TIMESTAMP_STRINGS = ["2025-02-03 04:05:06"] * 6 + [
    "2024-02-29 23:59:59",
    "2025-01-01 00:00:00",
] * 6
TIMESTAMP_STRINGS += [
    None,
    "",
    " ",
    "2025-02-29 00:00:00",
    "2025-02-03 24:00:00",
    "2025-02-03 04:05:60",
]
TIMESTAMP_STRINGS += [
    "2025-2-3 04:05:06",
    "2025-02-03T04:05:06",
    "2025-02-03 04:05:06\n",
    "2025-02-03",
]
LOAD_AMOUNTS = ["10", "1500.123450"] * 6 + [None, "0", "-1", "0.000049", "0.000050"]
LOAD_AMOUNTS += [
    "999999.999949",
    "999999.999950",
    "-999999.999950",
    "999999999999.999999",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    ledger = [_random_transaction(rng) for _ in range(500)]
    ledger += rng.choices(ledger, k=60)
    account_chain = [
        (900 + n, 50 + (n + 1) // 2, f"link{n // 2}", *ledger[n][3:]) for n in range(40)
    ]
    return {
        **_generate_brokerage_tables(rng),
        **_generate_load_tables(rng),
        "bank_transactions": ledger + account_chain,
        "statement_lines": _generate_statement_lines(rng, ledger),
        "gateway_messages": _generate_gateway_messages(rng, ledger),
        "totals_responses": _generate_totals_responses(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime.fromisoformat(rng.choice(BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS)
    )


def _random_login(rng: random.Random) -> str:
    return (
        "acc0"
        if rng.random() < 0.2
        else f"{rng.choice(['acc', 'ACC'])}{rng.randrange(90)}"
    )


def _generate_brokerage_tables(rng: random.Random) -> dict[str, list[tuple]]:
    logins = [
        (
            f"{prefix}{number}",
            rng.randrange(105),
            rng.choice(["real", "real", "demo", "Demo"]),
        )
        for prefix in ("acc", "ACC")
        for number in range(1, 85)
    ]
    operation_types = ["deposit", "deposit", "deposit", "withdrawal", "bonus"]
    operations = [
        (
            rng.choice(operation_types),
            _random_timestamp(rng),
            _random_login(rng),
            rng.choice(DEPOSIT_AMOUNTS),
        )
        for _ in range(600)
    ]
    return {
        "broker_users": [
            (uuid, _random_timestamp(rng), rng.choice(COUNTRIES)) for uuid in range(100)
        ],
        "broker_logins": [("acc0", 1, "real"), *logins],
        "broker_operations": operations + rng.choices(operations, k=80),
        "broker_trades": [
            (_random_login(rng), _random_timestamp(rng)) for _ in range(500)
        ],
    }


def _generate_load_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_uuid():
        edge_cases = [None, 9_999_999_999, -9_999_999_999, 10**10, -(2**63)]
        return rng.choice(edge_cases) if rng.random() < 0.15 else rng.randrange(85, 125)

    def sample_login():
        edge_cases = [None, "", " ", "acc1 ", "𝔘" * 30, "x" * 31]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.15
            else f"acc{rng.randrange(70, 110)}"
        )

    def sample_timestamp():
        return rng.choice(TIMESTAMP_STRINGS)

    countries = COUNTRIES * 2 + [None, "", " ", "𝔘" * 100, "x" * 101]
    account_types = ["real", "demo"] * 6 + [None, "", "Real", "real ", "vip"]
    operation_types = ["deposit", "withdrawal"] * 6 + [
        None,
        "",
        "Deposit",
        " deposit",
        "x" * 101,
    ]
    load_ids = rng.sample(range(1000), 150)
    return {
        "user_loads": [
            (n, sample_uuid(), sample_timestamp(), rng.choice(countries))
            for n in load_ids
        ],
        "login_loads": [
            (n, sample_uuid(), sample_login(), rng.choice(account_types))
            for n in load_ids
        ],
        "operation_loads": [
            (
                n,
                rng.choice(operation_types),
                sample_timestamp(),
                sample_login(),
                rng.choice(LOAD_AMOUNTS),
            )
            for n in load_ids
        ],
        "trade_loads": [(n, sample_login(), sample_timestamp()) for n in load_ids],
    }


def _random_transaction(rng: random.Random) -> tuple:
    row_id = rng.choice([1, rng.randrange(1, 30), rng.randrange(30, 800)])
    timestamp = datetime.fromisoformat(rng.choice(BANK_DAYS))
    timestamp += timedelta(minutes=rng.choice([0, 0, 0, 150, 1439]))
    return row_id, *rng.choice(PARTIES), timestamp, Decimal(rng.choice(BANK_AMOUNTS))


def _random_ledger_variant(rng: random.Random, ledger: list[tuple]) -> list:
    """Return a random ledger row with some fields replaced by those of another transaction."""
    field_pairs = zip(rng.choice(ledger), _random_transaction(rng))
    return [
        replacement if rng.random() < 0.2 else original
        for original, replacement in field_pairs
    ]


def _generate_statement_lines(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    def make_csv_line() -> str:
        row_id, client, account, timestamp, amount = _random_ledger_variant(rng, ledger)
        fields = [
            rng.choice([f"{row_id}", f" +{row_id:010d} "]),
            f"{client}",
            account,
            rng.choice(
                [
                    f"{timestamp:%Y-%m-%d}",
                    f"{timestamp.year}-{timestamp.month}-{timestamp.day}",
                ]
            ),
            rng.choice([f"{amount}", f" {amount:.4f}4 ", f"{amount * 10_000:.0f}E-4"]),
            *rng.choice([[], [""], ['said "so", twice', "x"]]),
        ]
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if '"' in field or rng.random() < 0.1
                else field
            )
            for field in fields
        )

    files = {
        f"day{number}.csv": [make_csv_line() for _ in range(70)] for number in range(6)
    }
    files["faulty.csv"] = [make_csv_line(), *MALFORMED_LINES, make_csv_line()]
    files["header_only.csv"] = files["header_again.csv"] = []
    files["short.csv"] = files["Short.csv"] = files["é.csv"] = [
        make_csv_line(),
        "",
        make_csv_line(),
    ]
    files["reordered.csv"] = files["short.csv"][::-1]
    files["resent.csv"] = files["day0.csv"]
    lines = []
    for file_name, file_lines in files.items():
        delivered_at, step = rng.choice(DELIVERY_TIMES), rng.choice([1, 1, 3])
        indexed_lines = enumerate([make_csv_line(), *file_lines])
        lines += [
            (file_name, 1 + step * index, delivered_at, text)
            for index, text in indexed_lines
        ]
    return lines


def _generate_gateway_messages(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    messages = []
    for message_id in rng.sample(range(10_000), 450):
        message_type = rng.choice(
            ["payment"] * 6 + ["correction", "instalment", "settlement"]
        )
        row_id, client, account, timestamp, amount = _random_ledger_variant(rng, ledger)
        if message_type == "settlement" or rng.random() < 0.25:
            row_id = None
        account = rng.choice(
            [account] * 9 + ["2-3", "QX 7é", "QX7É", "243", "", "9" * 21]
        )
        timestamp += timedelta(seconds=rng.choice([0] * 6 + [5, -86_400, 86_401]))
        received_at = timestamp + timedelta(
            hours=72, seconds=rng.choice([-90_000, 0, 1, 10**6])
        )
        fields = [
            None if rng.random() < 0.03 else v
            for v in (client, account, timestamp, amount)
        ]
        messages.append(
            (
                message_id,
                message_type,
                row_id,
                *fields,
                min(received_at, datetime(2025, 4, 6)),
            )
        )
    return messages + rng.choices(messages, k=60)


def _generate_totals_responses(rng: random.Random) -> list[tuple]:
    def make_item() -> dict:
        values = [
            rng.randrange(3),
            rng.choice(["01", "31"]),
            "02",
            rng.choice([1, 1.0, -2.5, 0]),
        ]
        pairs = [
            *zip(schemas.TOTALS.names, values),
            ("links", [{"dtd": "xx"}]),
            ("DTD", "99"),
        ]
        sampled_pairs = rng.sample(pairs, rng.choice([6, 6, 6, 5, 0]))
        return {
            key: None if rng.random() < 0.05 else value for key, value in sampled_pairs
        }

    def make_body(num_items: int) -> str:
        payload = {
            "more": False,
            "items": [make_item() for _ in range(num_items)],
            "count": num_items,
        }
        return json.dumps(payload, indent=rng.choice([None, 1]))

    bodies = [make_body(rng.randrange(6)) for _ in range(40)]
    bodies += [None, "", "<html>", '{"code":500}', '{"items":null}', '{"Items":[{}]}']
    bodies += [f"[{make_body(2)}]", make_body(2).replace('"', "'")]
    bodies += [
        make_body(3)[:-1],
        make_body(3)[:-25],
        make_body(2) + " trailing",
        make_body(2) + make_body(2),
        bodies[1],
    ]
    bodies.append(
        '{"items":[null,{"client_id":7,"dtd":"01","dtm":"01","total_amount":12345678901234.5678}]}'
    )
    timestamps = ["2025-01-01T10:00", "2025-01-01T11:00", "2025-02-01T10:00"]
    return [
        (response_id, rng.choice(timestamps), body)
        for response_id, body in enumerate(bodies)
    ]
