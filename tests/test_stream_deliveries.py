"""Test streams that go beyond single-window totals against brute-force results on out-of-order batches."""

import itertools
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    MIDNIGHT,
    add_parquet_file,
    assert_rows,
    at,
    make_payment,
    collect_rows,
    serialize_payment,
)
from tillwatch import schemas
from tillwatch.defaults import ALLOWED_LATENESS, FEATURE_WINDOW, SCORING_WINDOW
from tillwatch.models.scoring import LogisticModel
from tillwatch.models.store import save_model
from tillwatch.sources.topics import CATCH_UP
from tillwatch.streaming import alerts, holds, scoring
from tillwatch.streaming.runner import running

SPEND_LIMIT = 100.0


@pytest.fixture(scope="module")
def deliveries():
    """Return payment batches that advance in event time, with many late events, some behind the watermark."""
    rng = random.Random(8)
    return [
        [
            make_payment(
                rng.choice(["a", "a", "b", None]),
                rng.choice([10, 25, 50, 101, -25, None]),
                at(3 * time_step - rng.randrange(16), rng.choice([0, 29, 30])),
                f"e{time_step}-{i}",
            )
            for i in range(80)
        ]
        for time_step in (0, 1, 2, 1, 4, 5)
    ]


@pytest.fixture
def model(spark, tmp_path):
    save_model(
        spark, LogisticModel(-SPEND_LIMIT, {"total_spend": 1.0}), f"{tmp_path}/model"
    )
    return f"{tmp_path}/model"


@pytest.fixture
def feed(spark, tmp_path, deliveries):
    """Provide a runner that streams each payment batch as one micro-batch and returns the output path."""
    offsets = itertools.count()

    def run_stream(start_query, *inputs, **options):
        topic_dir = tmp_path / "topic"
        output_path = f"{tmp_path}/output"
        topic_dir.mkdir()
        paths = (str(topic_dir), *inputs, output_path, f"{tmp_path}/checkpoint")
        query = start_query(spark, *paths, intake=CATCH_UP, **options)
        with running(query):
            for payments in deliveries:
                messages = [
                    (0, next(offsets), at(), serialize_payment(payment))
                    for payment in payments
                ]
                add_parquet_file(topic_dir, messages, schemas.MESSAGE)
                query.processAllAvailable()
        return output_path

    return run_stream


def simulate_window_states(deliveries, window_duration, slide):
    """Yield the watermark and the on-time payments per (window start, user) after each batch."""
    watermark = at(-10_000)
    windows = defaultdict(list)
    for payments in deliveries:
        for payment in payments:
            latest_start = payment[-1] - (payment[-1] - MIDNIGHT) % slide
            for window_start in (
                latest_start - i * slide for i in range(window_duration // slide)
            ):
                if latest_start + slide > watermark:
                    windows[window_start, payment[1]].append(payment)
        watermark = max(
            watermark, *(payment[-1] - ALLOWED_LATENESS for payment in payments)
        )
        yield watermark, windows


def spend(payments):
    return sum(payment[2] or 0 for payment in payments)


def get_expected_flagged_windows(deliveries, window_duration):
    *_, (watermark, windows) = simulate_window_states(
        deliveries, window_duration, SCORING_WINDOW
    )
    closed_windows = {
        key: payments
        for key, payments in windows.items()
        if key[0] + window_duration <= watermark
    }
    return {
        key: payments
        for key, payments in closed_windows.items()
        if spend(payments) > SPEND_LIMIT
    }


def test_sliding_scores(spark, feed, deliveries, model, tmp_path):
    feed(scoring.start_sliding_scoring_stream, model, scores=f"{tmp_path}/scores")
    flagged_windows = get_expected_flagged_windows(deliveries, FEATURE_WINDOW)
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert_rows(
        scores_df.select(*schemas.WINDOW_KEY, "total_spend", "transaction_count"),
        [
            (*key, spend(payments), len(payments))
            for key, payments in flagged_windows.items()
        ],
    )


def test_flagged_payments(spark, feed, deliveries, model):
    flagged_payments_df = spark.read.parquet(
        feed(scoring.start_flagged_payment_stream, model)
    )
    flagged_windows = get_expected_flagged_windows(deliveries, SCORING_WINDOW)
    assert_rows(
        flagged_payments_df.select(*schemas.TRANSACTION.names),
        sum(flagged_windows.values(), []),
    )


def test_early_alerts(spark, feed, deliveries):
    valid_batches = [
        [p for p in payments if p[1] and (p[2] or 0) > 0] for payments in deliveries
    ]
    window_duration = timedelta(minutes=2)
    expected = {}
    for batch_id, (_, windows) in enumerate(
        simulate_window_states(valid_batches, window_duration, window_duration)
    ):
        for key, payments in windows.items():
            for event_time in sorted(payment[-1] for payment in payments):
                payments_so_far = [
                    payment for payment in payments if payment[-1] <= event_time
                ]
                if spend(payments_so_far) > SPEND_LIMIT:
                    expected.setdefault(
                        key,
                        (
                            *key,
                            event_time,
                            spend(payments_so_far),
                            len(payments_so_far),
                            batch_id,
                        ),
                    )
    output_path = feed(
        alerts.start_early_alerts, threshold=SPEND_LIMIT, window=window_duration
    )
    alert_rows = collect_rows(spark.read.parquet(output_path))
    # Spark runs extra micro-batches between input batches, so compare only the order of the batch IDs.
    actual_ids, expected_ids = (
        sorted({row[-1] for row in rows}) for rows in (alert_rows, expected.values())
    )
    normalized_rows = [
        (*row[:-1], expected_ids[actual_ids.index(row[-1])]) for row in alert_rows
    ]
    assert_rows(normalized_rows, expected.values())


def test_held_payments(spark, feed, deliveries, model, tmp_path):
    hold_duration, expected = timedelta(minutes=3), []
    for event_id, user_id, *_, event_time in sum(deliveries, []):
        alert_window_starts = [
            window_start
            for window_start, flagged_user_id in get_expected_flagged_windows(
                deliveries, SCORING_WINDOW
            )
            if user_id and flagged_user_id == user_id
            if timedelta(0)
            <= event_time - (window_start + SCORING_WINDOW + ALLOWED_LATENESS)
            < hold_duration
        ]
        expected += (
            [(event_id, len(alert_window_starts), max(alert_window_starts))]
            if alert_window_starts
            else []
        )
    output_path = feed(
        holds.start_payment_holds, model, f"{tmp_path}/predictions", hold=hold_duration
    )
    held_payments_df = holds.open_held_payment_table(spark, output_path).read()
    assert_rows(
        held_payments_df.select("event_id", "alert_count", "alert_window_start"),
        expected,
    )
    assert len(expected) > 20
