"""Test message serialization and parsing. All corrupted payloads are synthetic."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows,
    at,
    create_df,
    make_payment,
    collect_rows,
    run_sql,
    serialize_payment,
)
from tillwatch import schemas
from tillwatch.operators import messages
from tillwatch.plans.archive import job_publish_transactions

PAYMENT = make_payment("u1", 12.5, at(1, micros=250), "e1")
NULL_ROW = (None,) * 6


def topic(spark, *payloads):
    return create_df(
        spark,
        [(payload,) for payload in payloads],
        schemas.schema(value=schemas.BINARY),
    )


def make_payment_message(**overrides):
    return json.dumps(json.loads(serialize_payment(PAYMENT)) | overrides).encode()


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        make_payment_message(amount=invalid)
        for invalid in ("12.5", "", True, [1], {"user_id": "inner"})
    ]
    payloads += [
        make_payment_message(event_time="soon"),
        make_payment_message(user_id=5),
        make_payment_message(extra={"amount": 1}),
    ]
    expected = [make_payment("u1", None, PAYMENT[-1], "e1")] * 5
    expected += [
        make_payment("u1", 12.5, None, "e1"),
        make_payment("5", 12.5, PAYMENT[-1], "e1"),
        PAYMENT,
    ]
    assert_rows(messages.parse_transactions(topic(spark, *payloads)), expected)


@pytest.mark.parametrize(
    ("parse", "whole"),
    [
        (
            messages.parse_transactions,
            make_payment_message(amount={"cents": [1]}, extra="x"),
        ),
        (
            messages.parse_predictions,
            b'{"user_id":"u1","probability":{"values":[0.25,0.75]}}',
        ),
    ],
)
def test_truncated_message_parses_to_null_row(spark, parse, whole):
    truncated_df = topic(spark, *(whole[:length] for length in range(len(whole))))
    assert_rows(parse(truncated_df), [NULL_ROW] * len(whole))
    received_df = truncated_df.withColumns(
        {"msg_offset": lit(0), "received_at": lit(at())}
    )
    assert messages.detect_schema_drift(received_df).isEmpty()


def test_downstream_filters_do_not_repeat_json_parsing(spark):
    payloads_df = spark.range(1).select(
        col("id").cast("string").cast("binary").alias("value")
    )
    filtered_df = messages.parse_transactions(payloads_df).where("amount > 0").dropna()
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


@pytest.mark.parametrize("dataset", ["sample_data", "odd_data"])
def test_published_transactions_round_trip(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    published_df = job_publish_transactions(spark, data_dir)
    finite_amount_sql = "CASE WHEN isfinite(amount) THEN amount END AS amount"
    payloads_df = published_df.select(col("message").cast("binary").alias("value"))
    expected = run_sql(
        data_dir, f"SELECT * REPLACE ({finite_amount_sql}) FROM transactions"
    )
    assert_rows(messages.parse_transactions(payloads_df), expected, tolerance=0)

    for *fields, message in collect_rows(published_df):
        parsed = json.loads(message, parse_constant=pytest.fail)
        assert [parsed.pop(name, None) for name in schemas.TRANSACTION.names] == fields
        assert not parsed and "\n" not in message
        assert fields[-1] is None or len(fields[-1]) == len(
            "2026-09-21T00:00:00.000000"
        )


def test_published_predictions_omit_window_and_null_user(spark):
    scored_df = create_df(
        spark, [(at(), at(1), None, 30.0, 2, 15.0, 1.0, 0.75, 4)], schemas.SCORED_WINDOW
    )
    published_df = messages.encode_json(messages.project_predictions(scored_df))
    assert json.loads(published_df.first().value) == {
        "total_spend": 30.0,
        "transaction_count": 2,
        "avg_amount": 15.0,
        "prediction": 1.0,
        "probability": [0.25, 0.75],
    }
    assert_rows(
        messages.parse_predictions(published_df), [(None, 30.0, 2, 15.0, 1.0, 0.75)]
    )


def test_array_and_vector_probabilities_parse_without_precision_loss(spark):
    probabilities = [math.exp(-step / 7) for step in range(200)]
    encodings = [
        encoding
        for p in probabilities
        for encoding in ([1 - p, p], {"type": 1, "values": [1 - p, p]})
    ]
    payloads = [
        json.dumps({"probability": encoding}).encode() for encoding in encodings
    ]
    parsed_df = messages.parse_predictions(topic(spark, *payloads)).select(
        "fraud_probability"
    )
    assert Counter(p for (p,) in collect_rows(parsed_df)) == Counter(probabilities * 2)


def test_dead_letters_preserve_payload_and_report_first_failure_reason(spark):
    reasons = {
        None: "empty",
        b"": "empty",
        b"\xff\x00": "unreadable",
        b'{"event_time": "soon"}': "unreadable",
        make_payment_message(event_time=None, user_id=None): "no_event_time",
        make_payment_message(user_id=None, amount=None): "no_user",
        make_payment_message(amount="12.5"): "no_amount",
    }
    valid_payloads = [
        serialize_payment(PAYMENT),
        make_payment_message(user_id="", amount=-1),
    ]
    expected = [
        (payload, reason, len(payload or b"")) for payload, reason in reasons.items()
    ]
    assert_rows(
        messages.dead_letters(topic(spark, *reasons, *valid_payloads)), expected
    )


def test_only_unambiguous_formats_are_repaired(spark):
    expected_time = PAYMENT[-1].replace(microsecond=0)
    times = [
        "2026-09-21 00:01:00",
        "2026-09-21T02:01:00+02:00",
        "2026-09-21T00:01:00.000000999Z",
    ]
    times.append(int(1000 * expected_time.timestamp()))
    payloads = [
        make_payment_message(amount=" 12.50 ", event_time=time) for time in times
    ]
    payloads += [
        make_payment_message(event_time=time)
        for time in ("2026-09-21", "2026-02-30 00:00:00", 20260921)
    ]
    payloads += [
        make_payment_message(amount=invalid)
        for invalid in ("12,5", "NaN", {"cents": 1250}, None)
    ]
    repaired_df = messages.repaired_payments(
        topic(spark, *payloads, make_payment_message(user_id=None), None)
    )
    assert_rows(
        repaired_df, [make_payment("u1", 12.5, expected_time, "e1")] * len(times)
    )


def test_malformed_payload_detection_matches_strict_json_parser(spark):
    valid_payload = make_payment_message(
        device={"a": [1, None]}, note='a "b"\n', amount=-12.5
    )
    payloads = [
        valid_payload[:-1] + suffix
        for suffix in (b', "device":{"a":}}', b', "device":"a\\q}')
    ]
    for index in range(len(valid_payload)):
        for replacement in (b"", *(bytes([byte]) for byte in b'{}[]",:\\x0 \x01')):
            payloads.append(
                valid_payload[:index] + replacement + valid_payload[index + 1 :]
            )

    def is_nonempty_json_object(payload):
        # Trailing text after a complete JSON object is allowed.
        try:
            parsed, _ = json.JSONDecoder().raw_decode(payload.decode().lstrip(" "))
        except ValueError:
            return False
        return isinstance(parsed, dict) and len(parsed) > 0

    malformed = {
        payload for payload in payloads if not is_nonempty_json_object(payload)
    }
    dead_letters_df = messages.dead_letters(topic(spark, *payloads)).where(
        "reason = 'unreadable'"
    )
    assert {
        payload for (payload,) in collect_rows(dead_letters_df.select("value"))
    } == malformed
    assert_rows(
        messages.parse_transactions(topic(spark, *malformed)),
        [NULL_ROW] * len(malformed),
    )
