"""A small synthetic test dataset in which nearly every row is an edge case.

Values are sampled from short lists so that nulls, ties, duplicates and window boundaries occur in
every combination. The data is skewed: one user accounts for about a third of the rows.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import INF, MIDNIGHT, NAN, add_parquet_file, serialize_payment
from tillwatch.sources.dataset import TABLES, get_table_path

MODELS = [
    (7, -6.0, 0.0006, 0.2, 0.00004),
    (2, -4.5, 0.0007, 0.02, -0.0002),
    (5, -1.0, 0.0, 0.4, 0.0),
]

USERS = ["guest"] * 6 + [
    "u1",
    "u10",
    "u2",
    "U1",
    " u1",
    "",
    'u3,"old"',
    "ü",
    "～",
    "😀",
    None,
]

# Multiples of 0.25 sum without floating-point error, so a total of 10000 is exact in every engine.
AMOUNTS = [0.25, 7.5, 20.0, 20.0, 35.75, 60.0, 99.5, 5000.0, 10000.0, 0.0, -40.0, None]
RARE_AMOUNTS = [NAN, INF, -INF, 90000.0]

DEVICES = ["till", "till", "TILL ", "", "unknown", None]
LOCATIONS = ["Norby", "Norby", " norby ", "Ölvik", "ÖLVIK", "a,b", "  ", None]
TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 1e-6, 29.999999, 30, 31.5, 150, 299.999999)
]

AMOUNT_STRINGS = [
    *(
        "12.50",
        " 7.50 ",
        "+7.50",
        "7.5e+00",
        "5.",
        ".5",
        "3\t",
        "\n4",
        "0",
        "-5",
        "1e999",
    ),
    *(
        "12d",
        "2.5F",
        "0x1p4",
        "0X1.8P1",
        "7,50",
        "n/a",
        "",
        "1_000",
        "\x017",
        "٣",
        None,
    ),
]
NON_FINITE_AMOUNT_STRINGS = ["NaN", "nan", "-NaN", "Infinity", "+inf", "-INF"]

TIMESTAMP_STRINGS = [
    *("2026-09-21T10:00:00", "2026-09-21T10:00:00.5", "2026-09-27T02:50:00.123456") * 4,
    *(
        "2026-09-21T10:00:00.1234567",
        "2026-09-21T10:00:00Z",
        "2026-09-21 10:00:00",
        "2026-09-21",
    ),
    *(
        "2026-02-30T10:00:00",
        "2026-09-21T24:00:00",
        "2026-09-21T10:00:00\n",
        "",
        "pending",
        None,
    ),
]

MALFORMED_MESSAGES = [
    *(None, b"", b" ", b"null", b"[]", b"{}", b"7", b"heartbeat", b"\x1f\x8b\xff"),
    b'[{"user_id": "u1", "amount": 5, "prediction": 1.0}]',
    b'{"user_id": "u1", "amount": 5, "probability": [0.1,',
    b'{"User_Id": "u1", "client": {"user_id": "inner", "amount": 1}, "tags": [1], "beta": true}',
]

TYPE_MISMATCH_PAYMENTS = [
    b'{"user_id": 42, "amount": 5, "event_time": "2026-09-21T00:01:00"}',
    b'{"amount": {"cents": 5}, "user_id": "u1", "event_time": "2026-09-21T00:01:00"}',
    b'{"amount": " 12.5 ", "user\\u005fid": "two\\nlines", "event_time": 1790000000}',
    b'{"amount": "12d", "user_id": "u1", "event_time": "2026-09-21T00:01:00+02:00"}',
    b'{"amount": 1.5E+2, "user_id": "back\\\\slash", "event_time": "2026-09-21T00:01:00.25"}',
    b'{"amount": true, "user_id": "u2", "": null}',
]

FORMAT_VARIANT_PAYMENTS = [
    json.dumps({"user_id": "u1", "amount": amount, "event_time": event_time}).encode()
    for amount in (5, " 7.50 ", "7,50")
    for event_time in (
        TIMESTAMP_STRINGS[0],
        *TIMESTAMP_STRINGS[-9:],
        "2026-09-21T10:00:00-03:30",
        1_790_000_000_123,
    )
]


def write_dataset(dataset_dir, tables):
    """Write each table as two Parquet files. Omitted tables are empty, except `fraud_models`."""
    for name, schema in TABLES.items():
        rows = tables.get(name, MODELS if name == "fraud_models" else [])
        for file_rows in (rows[::2], rows[1::2]):
            add_parquet_file(Path(get_table_path(dataset_dir, name)), file_rows, schema)
    return str(dataset_dir)


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    feature_rows = _make_feature_store_rows(rng)
    lines = [
        value
        for value in _make_payment_messages(rng)
        if value is not None and value.isascii()
    ]
    return {
        "transactions": _payments(rng, datetime(2026, 9, 4, tzinfo=UTC), 900)
        + _make_session_gap_payments(),
        "transaction_events": _make_topic_records(rng, _make_payment_messages(rng))
        + _make_format_variant_messages(),
        "transaction_lines": [(3 * i, line.decode()) for i, line in enumerate(lines)],
        "raw_transactions": _make_export_rows(rng),
        "feature_store": feature_rows,
        "window_reviews": _make_review_rows(rng, feature_rows),
        "prediction_events": _make_topic_records(rng, _make_prediction_messages(rng)),
    }


def _payments(rng, start, count):
    rows = [(None,) * 6]
    for i in range(count):
        window_offset = timedelta(days=3 * i // count, minutes=5 * rng.randrange(-4, 8))
        event_time = start + window_offset + rng.choice(TIME_OFFSETS)
        rare_times = [
            None,
            event_time - timedelta(days=1),
            event_time.replace(year=2000),
        ]
        rows.append(
            (
                rng.choice([f"e{rng.randrange(count)}"] * 8 + ["", None]),
                _sample_common_or_rare(rng, USERS, [f"rare{rng.randrange(30)}"], 0.2),
                _sample_common_or_rare(rng, AMOUNTS, RARE_AMOUNTS),
                rng.choice(DEVICES),
                rng.choice(LOCATIONS),
                _sample_common_or_rare(rng, [event_time], rare_times, 0.1),
            )
        )
    return _add_duplicates(rng, rows)


def _make_session_gap_payments():
    """Return payments exactly two minutes apart, except for one gap a microsecond longer."""
    start = datetime(2026, 9, 5, 6, tzinfo=UTC)
    event_times = (
        start + timedelta(minutes=2 * i, microseconds=i >= 8) for i in range(15)
    )
    return [
        (None, "tester", 0.25, "till", None, event_time) for event_time in event_times
    ]


def _make_payment_messages(rng):
    payments = _payments(rng, MIDNIGHT, 600)
    messages = [
        serialize_payment(row)
        for row in payments
        if row[2] is None or math.isfinite(row[2])
    ]
    for message in MALFORMED_MESSAGES + TYPE_MISMATCH_PAYMENTS:
        messages.insert(rng.randrange(len(messages)), message)
    return messages


def _make_format_variant_messages():
    last_day = MIDNIGHT + timedelta(days=3, hours=23, minutes=30)
    return [
        (None, 10**9 + i, last_day, message)
        for i, message in enumerate(FORMAT_VARIANT_PAYMENTS)
    ]


def _make_prediction_messages(rng):
    messages = [*MALFORMED_MESSAGES, b'{"user_id": "u\xff", "prediction": 1.0}']
    for _ in range(500):
        fraud_prob = rng.choice([1e-9, 0.25, 0.75, 1])
        probs = [1 - fraud_prob, fraud_prob]
        fields = {
            "user_id": rng.choice(USERS),
            "total_spend": rng.choice(AMOUNTS),
            "transaction_count": rng.randrange(1, 4),
            "avg_amount": rng.choice(AMOUNTS),
            "prediction": float(fraud_prob > 0.5),
            "probability": _sample_common_or_rare(
                rng, [probs, {"type": 1, "values": probs}], [None, [], {}], 0.1
            ),
        }
        payload = {name: value for name, value in fields.items() if rng.random() > 0.05}
        messages.append(json.dumps(payload).encode())
    return _add_duplicates(rng, messages)


def _make_topic_records(rng, messages):
    """Spread messages over four days at half-hour intervals, with non-contiguous offsets."""
    num_intervals = 4 * 48
    return [
        (
            None,
            1000 * i + rng.randrange(1000),
            MIDNIGHT + timedelta(minutes=30) * (num_intervals * i // len(messages)),
            message,
        )
        for i, message in enumerate(messages)
    ]


def _make_export_rows(rng):
    rows = [
        (
            _sample_common_or_rare(
                rng, [f"e{rng.randrange(860, 940)}"], ["", None], 0.1
            ),
            _sample_common_or_rare(rng, USERS, [f"rare{rng.randrange(60)}"], 0.5),
            _sample_common_or_rare(rng, AMOUNT_STRINGS, NON_FINITE_AMOUNT_STRINGS),
            rng.choice(DEVICES),
            rng.choice(LOCATIONS),
            rng.choice(TIMESTAMP_STRINGS),
            MIDNIGHT
            + timedelta(days=rng.choice([0, 1, 4]), microseconds=rng.choice([0, -1])),
        )
        for _ in range(600)
    ]
    return _add_duplicates(rng, rows)


def _make_feature_store_rows(rng):
    rows = []
    for _ in range(900):
        start = datetime(2026, 8, 28, tzinfo=UTC) + timedelta(
            days=rng.randrange(9), minutes=5 * rng.randrange(-3, 3)
        )
        end = start + timedelta(minutes=_sample_common_or_rare(rng, [5], [7, 65]))
        count = rng.choice([0, 1, 1, 2, 4, 8, 30])
        mean = _sample_common_or_rare(rng, AMOUNTS, RARE_AMOUNTS)
        total = _sample_common_or_rare(
            rng, [mean and mean * count], [None, *RARE_AMOUNTS]
        )
        rows.append((start, end, rng.choice(USERS), total, count, mean))
    return _add_duplicates(rng, rows)


def _make_review_rows(rng, feature_rows):
    rows = []
    for review_id in rng.sample(range(10_000), 800):
        start, _, user, total, count, _ = rng.choice(feature_rows)
        is_suspicious = count == 30 or (total or 0) > 9000
        label = _sample_common_or_rare(rng, [int(is_suspicious)], [0, 1, 2, None], 0.3)
        reviewed_at = start + timedelta(hours=rng.choice([1, 1, 30]))
        rows.append(
            (
                review_id,
                _sample_common_or_rare(rng, [user], ["nobody"]),
                start,
                label,
                reviewed_at,
            )
        )
    return rows


def _sample_common_or_rare(rng, common, rare, rare_rate=0.04):
    return rng.choice(rare if rng.random() < rare_rate else common)


def _add_duplicates(rng, rows):
    return [
        row
        for row in rows
        for _ in range(_sample_common_or_rare(rng, [1], [2, 3], 0.1))
    ]
