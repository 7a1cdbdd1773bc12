"""Test spend, feature and signal operators on inputs small enough to verify by hand."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, window

from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    create_df,
    make_payment,
    serialize_payment,
)
from tillwatch import schemas
from tillwatch.operators import (
    feature_store,
    features,
    history,
    lateness,
    signals,
    spend,
)
from tillwatch.plans.feature_store import feature_store_backfill
from tillwatch.sources.dataset import load


def test_spend_table_and_report_differ_on_nan_literals_and_null_user(spark):
    amounts_by_user = {
        "a": ["10.50", " 7 ", "abc", "", None],
        "b": ["0", "-5"],
        "c": ["1e2", "NaN"],
        "d": ["5d", "0x1p3"],
        None: ["3"],
    }
    rows = [
        (user, amount)
        for user, amounts in amounts_by_user.items()
        for amount in amounts
    ]
    raw_df = create_df(
        spark, rows, schemas.schema(user_id=schemas.STRING, amount=schemas.STRING)
    )
    expected_table = [("a", 17.5, 2), ("c", NAN, 2), ("d", 13.0, 2), (None, 3.0, 1)]
    assert_rows(spend.user_spend(raw_df), expected_table)
    assert_rows(
        spend.aggregate_known_user_spend(raw_df), [("a", 17.5, 2), ("c", 100.0, 1)]
    )


def test_spend_rules_apply_to_numeric_amounts(spark):
    payments_df = create_df(
        spark,
        [
            make_payment("a", 2, None),
            make_payment("a", NAN, None),
            make_payment("b", INF, None),
        ],
    )
    assert_rows(spend.user_spend(payments_df), [("a", NAN, 2), ("b", INF, 1)])
    assert_rows(
        spend.aggregate_known_user_spend(payments_df), [("a", 2.0, 1), ("b", INF, 1)]
    )


def test_training_mean_excludes_null_amounts_but_scoring_mean_counts_them(spark):
    rows = [
        make_payment("a", 100, at()),
        make_payment("a", None, at()),
        make_payment("a", -40, at()),
        make_payment("b", None, at()),
    ]
    payments_df = create_df(spark, rows)
    columns = ["user_id", *schemas.FEATURES]
    null_spend_row = ("b", None, 1, None)
    for compute_features, mean in (
        (features.window_features, 30.0),
        (features.scoring_features, 20.0),
    ):
        assert_rows(
            compute_features(payments_df).select(columns),
            [("a", 60.0, 3, mean), null_spend_row],
        )


def test_payment_on_window_boundary_falls_in_next_window(spark):
    rows = [
        make_payment("a", 1, at(seconds=30, micros=-1)),
        make_payment("a", 2, at(seconds=30)),
        make_payment("a", 4, None),
    ]
    assert_rows(
        features.scoring_features(create_df(spark, rows)),
        [
            (at(), at(seconds=30), "a", 1.0, 1, 1.0),
            (at(seconds=30), at(1), "a", 2.0, 1, 2.0),
        ],
    )


@pytest.mark.parametrize("busy_above", [0, 45, 1000])
def test_trailing_spend_matches_brute_force_at_boundaries_and_after_extreme_amount(
    spark, busy_above
):
    rng = random.Random(3)
    minutes = [0, 2, 5, 7, 10, 60, 1435, 1440, 1442, 1445, 1450, 2880, 2885]
    rows = [make_payment("a", 1e300, at(-1))] + [
        make_payment(
            rng.choice("aab"),
            rng.random(),
            at(rng.choice(minutes), micros=rng.randint(-1, 1)),
        )
        for _ in range(200)
    ]

    def compute_trailing_spend(row, span):
        user_payments = [
            (amount, time) for _, user, amount, *_, time in rows if user == row[1]
        ]
        amounts = [
            amount for amount, time in user_payments if row[-1] - span < time <= row[-1]
        ]
        return sum(amounts), len(amounts)

    spans = history.TRAILING_SPANS.values()
    expected = [
        sum((compute_trailing_spend(row, span) for span in spans), row) for row in rows
    ]
    assert_rows(
        history.with_trailing_spend(create_df(spark, rows), busy_above=busy_above),
        expected,
    )


def test_pane_based_windows_match_native_sliding_windows(spark, odd_data):
    payments_df = load(spark, odd_data, "transactions")
    window_duration = timedelta(minutes=2)
    slide_duration = timedelta(seconds=40)
    native_windows = payments_df.groupBy(
        window("event_time", "2 minutes", "40 seconds"), "user_id"
    )
    assert_rows(
        features.sliding_features(payments_df, window_duration, slide_duration),
        features.flatten_window(native_windows.agg(*features.spend_aggregates())),
    )


def test_trailing_spans_must_be_multiples_of_bucket_size(spark):
    spans = {"2m": timedelta(minutes=2), "5m": timedelta(minutes=5)}
    with pytest.raises(ValueError, match="multiple"):
        history.with_trailing_spend(create_df(spark, []), spans)


def test_stored_features_become_available_ten_minutes_after_window_end(spark):
    store_rows = [
        (at(0), at(5), "a", 900.0, 1, 900.0),
        (at(0), at(5), "a", 10.0, 2, 5.0),
        (at(45), at(50), "a", None, 1, None),
        (at(0), at(5), None, 1.0, 1, 1.0),
    ]
    no_match = (None,) * 4
    highest_count_match = (at(5), 10.0, 2, 5.0)
    latest_match = (at(50), None, 1, None)
    expected = [
        make_payment("a", 1, at(15, micros=-1)) + no_match,
        make_payment("a", 1, at(15)) + highest_count_match,
        make_payment("a", 1, at(60, micros=-1)) + highest_count_match,
        make_payment("a", 1, at(60)) + latest_match,
        make_payment("a", 1, at(500_000)) + latest_match,
        make_payment("a", 1, None) + no_match,
        make_payment(None, 1, at(60)) + no_match,
    ]
    payments_df = create_df(spark, [row[:6] for row in expected])
    store_df = create_df(spark, store_rows, schemas.FEATURE_ROW)
    assert_rows(history.with_features_as_of(payments_df, store_df), expected)


def test_threshold_crossing_has_subsecond_precision_and_includes_ties(spark):
    subsecond_payments = [(0, 25), (5, 25), (7, 1), (7, 2), (9, 4)]
    rows = [make_payment("a", 50, at())] + [
        make_payment("a", amount, at(0, 1, micros))
        for micros, amount in subsecond_payments
    ]
    payments_df = create_df(spark, [*rows, make_payment("b", 100, at())]).withColumn(
        "window_start", lit(at())
    )
    assert_rows(
        signals.threshold_crossings(payments_df, 100),
        [(at(), "a", at(0, 1, 7), 103.0, 5)],
    )


def test_late_messages_are_detected_per_topic_partition(spark):
    def make_message(partition, offset, event_time):
        return (
            partition,
            offset,
            at(),
            serialize_payment(make_payment("a", 1, event_time)),
        )

    rows = [
        make_message(0, 1, at(15)),
        make_message(0, 2, at(4)),
        make_message(0, 3, at(5)),
        make_message(1, 2, at(4)),
    ]
    late_df = lateness.late_messages(create_df(spark, rows, schemas.MESSAGE))
    assert_rows(
        late_df.select("msg_partition", "msg_offset", "newest_before"), [(0, 2, at(15))]
    )


def test_drift_is_zero_for_identical_days_and_null_without_baseline(spark):
    rows = [(at(day * 1440), at(day * 1440 + 5), "a", 8.0, 2, 4.0) for day in (0, 1)]
    store_df = create_df(spark, rows, schemas.FEATURE_ROW)
    assert_rows(
        feature_store.compute_drift(store_df, at(1440)).select("stability_index"),
        [(0.0,)] * 3,
    )
    assert_rows(
        feature_store.compute_drift(store_df, at(0)).select("stability_index"),
        [(None,)] * 6,
    )


def test_card_testing_requires_minimum_run_of_small_payments(spark):
    run_payments = [make_payment("a", 1, at(minute)) for minute in (0, 2, 2, 4)]
    excluded_payments = [
        make_payment("a", 10, at(1)),
        make_payment("a", 0, at(1)),
        make_payment("a", 1, at(6, micros=1)),
    ]
    short_run = [make_payment("b", 1, at())] * 3
    runs_df = signals.detect_card_testing(
        create_df(spark, run_payments + excluded_payments + short_run), least_payments=4
    )
    assert_rows(runs_df, [("a", at(0), at(4), 4, 4.0)])


def test_backfilled_feature_store_reconciles_with_archive(spark, odd_data):
    archive_df = load(spark, odd_data, "transactions")
    backfilled_df = feature_store_backfill(spark, odd_data)
    reconciliation_df = feature_store.reconcile(backfilled_df, archive_df)
    assert_rows(
        reconciliation_df.select("missing_windows", "stale_windows").distinct(),
        [(0, 0)],
    )


def test_users_linked_by_matching_payments_form_one_group(spark):
    matching_payments = [
        make_payment(f"u{index:04}", 9.99, at(seconds=index % 30))
        for index in range(3000)
    ]
    chained_payments = [
        make_payment("u2999", 1, at(9)),
        make_payment("z", 1, at(9)),
        make_payment("later", 1, at(9, seconds=30)),
    ]
    groups_df = signals.detect_coordinated_groups(
        create_df(spark, matching_payments + chained_payments)
    )
    assert_rows(
        groups_df.groupBy("group_id", "group_size").count(), [("u0000", 3001, 3001)]
    )
