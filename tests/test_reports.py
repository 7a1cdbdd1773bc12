"""Test reports on small inputs with hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.support import (
    NAN,
    add_parquet_file,
    assert_rows,
    at,
    make_payment,
    serialize_payment,
)
from tillwatch.plans import get_query_catalog
from tillwatch.sources.dataset import TABLES

DAY = date(2026, 9, 21)

# Log-odds = -10 + total_spend / 1,000 + transaction_count.
MODEL = (1, -10.0, 0.001, 1.0, 0.0)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a catalog query on the given tables using `MODEL`."""

    def run_report(name, **tables):
        tables["fraud_models"] = [MODEL]
        paths = {
            table: add_parquet_file(tmp_path / table, tables[table], TABLES[table])
            for table in tables
        }
        return get_query_catalog()[name](spark, paths)

    return run_report


def window(user_id, total_spend, transaction_count, start_minute=0):
    avg_amount = None if total_spend is None else total_spend / transaction_count
    return (
        at(start_minute),
        at(start_minute + 5),
        user_id,
        total_spend,
        transaction_count,
        avg_amount,
    )


def topic(*arrivals):
    """Build message rows with sequential offsets from (arrival minute, payment) pairs."""
    return [
        (0, offset, at(minute), serialize_payment(payment))
        for offset, (minute, payment) in enumerate(arrivals)
    ]


def probability(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def test_each_flagged_window_is_explained_once_relative_to_feature_means(report):
    high_spend = window("spree", 11e3, 1)
    high_count = window("tiny", 1e3, 10)
    normal = window("usual", 0.0, 1)
    store_rows = [
        high_spend,
        high_spend,
        high_count,
        window("tiny", 9e3, 2),
        normal,
        window("broken", NAN, 1),
    ]
    assert_rows(
        report("prediction_reasons", feature_store=store_rows),
        [
            (at(), "spree", probability(2), 7.0, -3.0, 0.0, "total_spend"),
            (at(), "tiny", probability(1), -3.0, 6.0, 0.0, "transaction_count"),
        ],
    )


def test_review_queue_ranks_unlabeled_windows_by_expected_loss(report):
    store_rows = [
        window("even", 9e3, 1),
        window("sure", 6e3, 6),
        window("done", 5e4, 1),
    ]
    store_rows += [window(None, 5e4, 1), window("refund", -5.0, 20)]
    reviews = [(1, "done", at(), 0, at(60)), (2, "even", at(), None, at(60))]
    queue_df = report("review_queue", feature_store=store_rows, window_reviews=reviews)
    assert_rows(
        queue_df.select("window_day", "queue_rank", "user_id", "expected_loss"),
        [(DAY, 1, "sure", 6e3 * probability(2)), (DAY, 2, "even", 4500.0)],
    )


def test_review_agreement_counts_disputes_and_reversals(report):
    labels_by_user = {
        "waiting": [None],
        "once": [1],
        "reversed": [None, 1, 0],
        "restored": [0, 1, 0],
    }
    reviews = [
        (10 * index + hour, user, at(), label, at(60 * hour))
        for index, (user, labels) in enumerate(labels_by_user.items())
        for hour, label in enumerate(labels, start=1)
    ]
    assert_rows(
        report("review_agreement", window_reviews=reviews),
        [(DAY, 4, 1, 2, 2, 1, 4 / 3)],
    )


def test_clock_skew_impact_excludes_already_late_messages(report):
    messages = topic(
        (20, make_payment("honest", 1, at(20))),
        (21, make_payment("fast", 2, at(90))),
        (22, make_payment("victim", 4, at(22))),
        (23, make_payment("late anyway", 8, at(1))),
        (24, make_payment("untimed", 16, None)),
    )
    assert_rows(
        report("fast_clock_impact", transaction_events=messages),
        [(DAY, 4, 1, 2, 1, 4.0)],
    )


def test_longer_watermark_delay_drops_fewer_messages(report):
    event_times = (at(60), at(59), at(49, 59), at(0))
    messages = topic(
        *(
            (60, make_payment("a", 2**index, time))
            for index, time in enumerate(event_times)
        )
    )
    sweep_df = report("watermark_delay_sweep", transaction_events=messages)
    assert_rows(
        sweep_df.where("delay_minutes IN (0, 10, 30, 60)"),
        [
            (30, 0, 3, 14.0, 0.75),
            (300, 0, 3, 14.0, 0.75),
            (30, 10, 2, 12.0, 0.5),
            (300, 10, 2, 12.0, 0.5),
            (30, 30, 1, 8.0, 0.25),
            (300, 30, 1, 8.0, 0.25),
            (30, 60, 0, 0.0, 0.0),
            (300, 60, 0, 0.0, 0.0),
        ],
    )


def test_latency_is_measured_to_first_message_that_closes_window(report):
    messages = topic(
        (1, make_payment("a", 1, at(0))),
        (2, make_payment("b", 1, at(0, 30))),
        (11, make_payment("closes a", 1, at(10, 30))),
        (12, make_payment("late", 1, at(0, 29))),
        (62, make_payment("closes b", 1, at(11))),
    )
    assert_rows(
        report("prediction_latency", transaction_events=messages),
        [(at(), 2, 1, 1, 600.0, 3600.0, 3600.0), (at(60), 0, 0, 1, None, None, None)],
    )


def test_train_serve_skew_counts_high_spend_split_across_scoring_windows(report):
    payments = [
        make_payment("spread", 6e3, at(0)),
        make_payment("spread", 6e3, at(0, 30)),
        make_payment("small", 1, at(0)),
    ]
    payments += [
        make_payment("sudden", 6e3, at(1)),
        make_payment("sudden", 6e3, at(1, 29)),
    ]
    payments.append(make_payment("sudden", None, at(2)))
    assert_rows(report("train_serve_skew", transactions=payments), [(DAY, 3, 2, 1, 1)])


def test_cleaning_can_flip_labels_in_both_directions(report):
    payments = [make_payment("resent", 6e3, at(), "e1")] * 2 + [
        make_payment("clean", 6e3, at(), "e2")
    ]
    payments += [
        make_payment("refunded", 11e3, at(), "e3"),
        make_payment("refunded", -2e3, at(), "e4"),
    ]
    assert_rows(
        report("cleaning_label_impact", transactions=payments),
        [
            (at(), "resent", 12e3, 2, 1, 6e3, 1, 0),
            (at(), "refunded", 9e3, 2, 0, 11e3, 1, 1),
        ],
    )


def test_feature_store_audit_distinguishes_duplicates_from_conflicts(report):
    store_rows = [window("a", 2e4, 1)] * 2 + [window("b", 1e4, 1), window("b", 2e3, 2)]
    store_rows += [window(None, None, 1)]
    assert_rows(
        report("feature_store_audit", feature_store=store_rows),
        [(DAY, 5, 3, 1, 1, 2, 13e3)],
    )


def test_duplicate_predictions_do_not_inflate_user_risk_rank(report):
    predictions = [("echo", 0.9)] * 3 + [
        ("twice", 0.6),
        ("twice", 0.7),
        ("twice", 0.1),
        ("fine", 0.2),
    ]
    template = '{{"user_id":"{}","prediction":{:.1f},"probability":[{},{}]}}'
    messages = [
        (
            0,
            offset,
            at(),
            template.format(
                user, fraud_prob > 0.5, 1 - fraud_prob, fraud_prob
            ).encode(),
        )
        for offset, (user, fraud_prob) in enumerate(predictions)
    ]
    assert_rows(
        report("riskiest_users", prediction_events=messages),
        [(1, "twice", 2, 3, 0.7), (2, "echo", 1, 1, 0.9)],
    )


def test_flagged_spend_is_aggregated_by_device_and_location(report):
    payments = [
        make_payment("spree", 9e3, at(), device="App"),
        make_payment("spree", 1e3, at(), device=" "),
        make_payment("usual", 10, at(), device="app "),
        make_payment("refund", -10, at(), device="app"),
    ]
    device_totals = [("app", 2, 9010.0, 1, 9e3), ("unknown", 1, 1e3, 1, 1e3)]
    device_totals.append((None, 3, 10_010.0, 2, 1e4))
    assert_rows(
        report("fraud_by_device_location", transactions=payments),
        [
            (device, location, *totals)
            for device, *totals in device_totals
            for location in ("norby", None)
        ],
    )
