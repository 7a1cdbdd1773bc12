"""Test edge cases of the column expressions."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.support import INF, NAN, assert_rows, create_df
from tillwatch import schemas
from tillwatch.functions import amounts, fraud, times
from tillwatch.functions.text import normalized_name

# Input text, followed by the expected lenient, strict and finite parse results.
AMOUNT_CASES = [
    ("10.50", 10.5, 10.5, 10.5),
    (" +7.5e+00\t", 7.5, 7.5, 7.5),
    ("-.5", -0.5, -0.5, -0.5),
    ("5.", 5.0, 5.0, 5.0),
    ("1e999", INF, INF, None),
    ("-Infinity", -INF, -INF, None),
    ("iNf", INF, INF, None),
    ("nAn", NAN, None, None),
    ("12d", 12.0, None, None),
    ("0x1.8p1", 3.0, None, None),
    ("-NaN", None, None, None),
    ("7,50", None, None, None),
    ("\x017", None, None, None),
    (" 7", None, None, None),
    ("9" * 5000 + "x", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def assert_function_outputs(spark, input_type, expected, *functions):
    input_df = create_df(
        spark, [row[:1] for row in expected], schemas.schema(x=input_type)
    )
    assert_rows(
        input_df.select("x", *(function(col("x")) for function in functions)), expected
    )


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def test_lenient_strict_and_finite_amount_parsing(spark):
    parsers = (amounts.lenient_amount, amounts.strict_amount, amounts.finite_amount)
    assert_function_outputs(spark, schemas.STRING, AMOUNT_CASES, *parsers)


def test_is_finite_and_is_spend_never_return_null(spark):
    expected = [(5e-324, True, True), (0.0, True, False), (-1e308, True, False)]
    expected += [(value, False, False) for value in (NAN, INF, -INF, None)]
    assert_function_outputs(
        spark, schemas.DOUBLE, expected, amounts.is_finite, amounts.is_spend
    )


def test_event_times_are_parsed_strictly_as_utc(spark):
    expected = [
        ("2026-09-22T13:27:47", utc(2026, 9, 22, 13, 27, 47)),
        ("2026-09-22T13:27:47.5", utc(2026, 9, 22, 13, 27, 47, 500_000)),
        ("2024-02-29T00:00:00.000001", utc(2024, 2, 29, 0, 0, 0, 1)),
        # This time falls in a DST gap in the session time zone.
        ("2026-09-27T03:00:00", utc(2026, 9, 27, 3)),
    ]
    invalid_inputs = [
        *(
            "2026-09-22T13:27:47.1234567",
            "2026-09-22T13:27:47.",
            "2026-09-22T13:27:47Z",
        ),
        *(
            "2026-09-22 13:27:47",
            "2026-9-22T13:27:47",
            "2026-09-22T13:27:47\n",
            "2026-09-22",
        ),
        *("2026-02-29T00:00:00", "2026-09-22T24:00:00", "2026-09-22T23:59:60"),
        *("0000-01-01T00:00:00", "", None),
    ]
    expected += [(text, None) for text in invalid_inputs]
    assert_function_outputs(spark, schemas.STRING, expected, times.parse_event_time)


def test_windows_and_days_use_utc_including_before_epoch(spark):
    expected = [
        (
            utc(2026, 9, 21, 23, 59, 59, 999_999),
            utc(2026, 9, 21, 23, 55),
            date(2026, 9, 21),
        ),
        (utc(2026, 9, 22), utc(2026, 9, 22), date(2026, 9, 22)),
        (utc(1969, 12, 31, 23, 59), utc(1969, 12, 31, 23, 55), date(1969, 12, 31)),
        (None, None, None),
    ]

    def floor_to_five_minutes(timestamp):
        return times.window_start(timestamp, timedelta(minutes=5))

    assert_function_outputs(
        spark, schemas.TIMESTAMP, expected, floor_to_five_minutes, times.utc_day
    )


def test_adding_one_day_adds_24_hours_across_dst_transition(spark):
    expected = [(utc(2026, 9, 26, 6), utc(2026, 9, 27, 6))]
    assert_function_outputs(
        spark,
        schemas.TIMESTAMP,
        expected,
        lambda timestamp: times.add_duration(timestamp, times.DAY),
    )


def test_spend_label_threshold_is_exclusive(spark):
    expected = [
        (9999.99, 0),
        (10000.0, 0),
        (10000.01, 1),
        (None, 0),
        (NAN, 1),
        (INF, 1),
        (-INF, 0),
    ]
    assert_function_outputs(spark, schemas.DOUBLE, expected, fraud.spend_label)


@pytest.mark.parametrize("label", [0, 1])
def test_log_loss_stays_finite_when_probability_saturates(spark, label):
    expected = [
        (0.0, 0.5, math.log(2)),
        (5e3, 1.0, 5e3 * (1 - label)),
        (-5e3, 0.0, 5e3 * label),
    ]

    def compute_loss(log_odds):
        return fraud.log_loss(log_odds, lit(label))

    assert_function_outputs(
        spark, schemas.DOUBLE, expected, fraud.sigmoid, compute_loss
    )


def test_normalized_name_only_trims_spaces_and_lowercases(spark):
    expected = [(" ÖLVIK ", "ölvik"), ("A\t", "a\t"), ("  ", None), (None, None)]
    assert_function_outputs(spark, schemas.STRING, expected, normalized_name)
