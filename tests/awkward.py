"""A small synthetic test archive that is far dirtier and more skewed than real data.

A third of the rows share one user, merchant, device or payment id. Timestamps tie and fall on boundaries,
strings are blank, padded or outside the Basic Multilingual Plane, and message bodies are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import alert, at, message, payment, write_archive

EDGE_CASE_IDS = [
    None,
    "",
    " ann",
    "Ann",
    "é",
    "é",
    "\U0001f600",
    "～",
    'a"b\\c\t',
    "x" * 3000,
]
COUNTRIES = ["CH", "CH", "CH", "DE", "US", " ch", "gb ", "", " ", None]
CHANNELS = ["pos", "pos", "ecom", "ecom", "atm", " POS", "wallet", "", None]
EDGE_AMOUNTS = [
    0.01,
    5.0,
    10.7,
    10.7,
    10.7,
    100 / 3,
    800.0,
    1000.0,
    2000.0,
    2000.01,
    9999.99,
]
INVALID_OVERRIDES = [
    {"transactionId": None},
    {"eventTime": None, "timestamp": "2025-02-30T08:15:00+00:00"},
    {"amount": None},
    {"amount": 0.0},
    {"amount": -0.0},
    {"amount": 10000.0},
    {"amount": 25000.0, "currency": "eur"},
    {"currency": None},
    {"currency": "chf"},
    {"currency": " CHF"},
    {"transactionId": ""},
]
MALFORMED_BODIES = [
    None,
    b"",
    b" \n",
    b"\xff\xfe",
    b'{"transactionId": "\xc3("}',
    b"heartbeat",
    b"[]",
    b'[{"transactionId": "in a list"}]',
    b"null",
    b'{"transactionId": "cut off", "amount": 1',
    b'{"transactionId": "first"}{"transactionId": "second"}',
    b'{"transactionId": "trailing"} text',
    b'{"transactionId": "forged frame"}],"frameEnd":true} text',
    b'{"transactionId": "guessed frame"}],"frameEnd":"0123456789abcdef"}',
]


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    silver = _generate_payments(rng, 900, days=20) + _make_epoch_payments()
    resent = [{**row, "amount": 77.0} for row in rng.sample(silver, 20)]
    late = [
        payment(
            rng.choice([9.0, 900.0, 2500.0]), row["eventTime"], userId=row["userId"]
        )
        for row in silver[::9]
    ]
    edge_cases = [
        payment(float(amount)) for amount in ("nan", "nan", "inf", "-inf")
    ] + _make_epoch_payments()
    return write_archive(
        output_dir,
        hub_messages=_generate_messages(
            rng,
            _add_dirty_records(rng, _generate_payments(rng, 400, days=1))
            + resent
            + _make_epoch_payments(),
        ),
        bronze_transactions=_add_dirty_records(
            rng, _generate_payments(rng, 400, days=3)
        )
        + resent
        + late
        + edge_cases,
        silver_transactions=silver,
        alert_history=_generate_alerts(rng),
    )


def _make_epoch_payments() -> list[dict]:
    """Return small probe payments and large payments at and shortly before the Unix epoch."""
    amounts = {"23:51": 1, "23:52": 2500, "23:59": 2}
    pre_epoch = [
        payment(amount, at(time_of_day, "1969-12-31"))
        for time_of_day, amount in amounts.items()
    ]
    return [
        *pre_epoch,
        payment(3000, at("00:00", "1970-01-01")),
        payment(2500, at("12:00", "1969-07-20")),
    ]


def _random_party_id(rng: random.Random, prefix: str, cardinality: int) -> str | None:
    candidates = [
        f"{prefix}-hot",
        f"{prefix}-{rng.randrange(cardinality)}",
        rng.choice(EDGE_CASE_IDS),
    ]
    return rng.choices(candidates, weights=[4, 5, 2])[0]


def _random_timestamp(rng: random.Random, days: int) -> datetime:
    boundary = at("00:00") + timedelta(
        days=rng.randrange(days), minutes=rng.choice([0, 5, 10, 40, 600, 1435])
    )
    return boundary + timedelta(
        microseconds=rng.choice([0, 0, -1, 60_000_000, rng.randrange(300_000_000)])
    )


def _generate_payments(rng: random.Random, min_rows: int, days: int) -> list[dict]:
    rows = []
    while len(rows) < min_rows:
        user_id = _random_party_id(rng, "user", 25)
        start = _random_timestamp(rng, days)
        fixed_amount = rng.choice([None, None, 10.7])
        for _ in range(rng.choice([1, 1, 1, 2, 6, 14])):
            base_amount = fixed_amount or rng.randrange(300, 9000) / 100
            amount = rng.choice(EDGE_AMOUNTS) if rng.random() < 0.2 else base_amount
            fields = {
                "userId": user_id,
                "merchantId": _random_party_id(rng, "shop", 8),
                "deviceId": _random_party_id(rng, "device", 200),
                "country": rng.choice(COUNTRIES),
                "channel": rng.choice(CHANNELS),
                "isInjectedAnomaly": rng.choice([amount > 700] * 8 + [None, True]),
            }
            rows.append(
                payment(
                    amount,
                    start + timedelta(seconds=rng.choice([0, 0, 7, 30, 59, 60])),
                    **fields,
                )
            )
    return rows


def _add_dirty_records(rng: random.Random, payments: list[dict]) -> list[dict]:
    rows = [
        {**row, **rng.choice(INVALID_OVERRIDES)} if rng.random() < 0.2 else row
        for row in payments
    ]
    exact_duplicates = rng.choices(rows, k=40)
    hot_key_rows = [
        {**row, "transactionId": "tx-hot"}
        for row in rng.choices(rows, k=len(rows) // 2)
    ]
    return rows + exact_duplicates + hot_key_rows


def _generate_messages(rng: random.Random, payments: list[dict]) -> list[dict]:
    rows = []
    for row in rng.sample(payments, len(payments)):
        sent_at = max(row["eventTime"] or at("03:00"), at("00:00"))
        enqueued_at = min(
            sent_at + timedelta(minutes=rng.choice([-3, 0, 0, 1, 10, 30, 500])),
            at("23:59:59"),
        )
        if row["eventTime"] and row["eventTime"].year <= 1970:
            enqueued_at = sent_at - timedelta(minutes=3)
        rows.append(message(row, enqueued_at, partition=rng.choice([0, 0, 1])))
    for schema_drift in (
        {"amount": "12.50"},
        {"isInjectedAnomaly": 1},
        {"merchantId": 42},
        {"fee": {"amount": [1]}},
    ):
        rows.append(
            message(
                json.dumps(
                    {**json.loads(message(payment())["body"]), **schema_drift}, indent=1
                )
            )
        )
    rows += [message(body, "23:59:59", partition=2) for body in MALFORMED_BODIES]
    return [row for index, row in enumerate(rows) if index % 50 != 7]


def _generate_alerts(rng: random.Random) -> list[dict]:
    """Generate alerts around the end of European DST and the year boundary, with alert-free days in between."""
    alerts = {}
    for _ in range(150):
        day = rng.choice(
            [
                "2024-10-26",
                "2024-10-27",
                "2024-10-31",
                "2024-12-30",
                "2024-12-31",
                "2025-01-02",
            ]
        )
        start = at(rng.choice(["00:00", "21:50", "22:45", "23:40"]), day)
        user_id = _random_party_id(rng, "user", 25)
        for step in range(rng.choice([1, 1, 2, 9])):
            stats = rng.choice(
                [{}, {"avgAmount": 90.0, "stdAmount": 200.0, "txCount": 12}]
            )
            row = alert(
                start + timedelta(minutes=5 * step),
                user_id,
                rng.choice([300.0, 900.0, 2500.0]),
                **stats,
            )
            alerts[row["windowStart"], user_id] = row
    return list(alerts.values())
