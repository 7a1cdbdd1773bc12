"""Test that approximate queries stay within their documented error bounds."""

import bisect
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, timestamp_micros

from tests.support import create_df, collect_rows, run_sql
from tillwatch.operators import activity
from tillwatch.plans import shared_sql as sql
from tillwatch.plans.archive import approx_active_users
from tillwatch.plans.feature_store import approx_spend_quantiles
from tillwatch.plans.topic import stream_heavy_users


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitter_estimates(estimates, exact_counts, share):
    total = sum(exact_counts.values())
    assert {
        user for user, count in exact_counts.items() if count >= 2 * share * total
    } <= set(estimates)
    for user, estimate in estimates.items():
        assert exact_counts[user] >= share * total
        assert 0 <= exact_counts[user] - estimate <= share * total


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT grain, period_start, count(*), count(DISTINCT user_id)
           FROM (SELECT user_id, unnest(['hour', 'day', 'all']) AS grain,
                        unnest([date_trunc('hour', event_time), date_trunc('day', event_time),
                                NULL]) AS period_start
                 FROM transactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
           GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3] for row in collect_rows(approx_active_users(spark, data_dir))
    }
    assert len(estimates) == exact_counts.num_rows
    for *period_key, user_count in collect_rows(exact_counts):
        assert estimates[tuple(period_key)] == pytest.approx(user_count, rel=0.05)


def test_hourly_sketch_stays_small_at_high_cardinality(spark):
    events_df = spark.range(500_000).select(
        col("id").cast("string").alias("user_id"),
        timestamp_micros("id").alias("event_time"),
    )
    sketches_df = activity.hourly_user_sketches(events_df)
    assert len(sketches_df.first().user_sketch) < 17_000
    assert activity.active_users(sketches_df).first().active_users == pytest.approx(
        500_000, rel=0.05
    )


def test_daily_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    daily_spend_sql = """SELECT window_start::DATE, list(total_spend ORDER BY total_spend)
              FROM feature_store WHERE isfinite(total_spend) GROUP BY ALL"""
    spends_by_day = dict(collect_rows(run_sql(data_dir, daily_spend_sql)))
    for day, count, *estimates in collect_rows(approx_spend_quantiles(spark, data_dir)):
        values = spends_by_day.pop(day)
        rank_tolerance = 0.001 * count + 1
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = values.index(estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )
    assert not spends_by_day


def test_stream_heavy_users_finds_heavy_hitters_in_topic(spark, data_dir):
    user_ids_sql = f"SELECT user_id FROM {sql.TOPIC_PAYMENTS} WHERE user_id IS NOT NULL"
    exact_counts = Counter(
        user for (user,) in collect_rows(run_sql(data_dir, user_ids_sql))
    )
    rows = collect_rows(stream_heavy_users(spark, data_dir))
    assert {total for *_, total in rows} == {exact_counts.total()}
    assert_heavy_hitter_estimates(
        {user: estimate for user, estimate, _ in rows}, exact_counts, 0.001
    )


def test_heavy_hitter_error_bounds_hold_across_batches_with_small_capacity(spark):
    rng = random.Random(4)
    summary = activity.HeavyUsers(capacity=10)
    exact_counts = Counter()
    for batch_id in range(6):
        batch_counts = Counter(f"u{rng.randrange(40)}" for _ in range(100))
        batch_counts.update({"steady": 45, f"burst{batch_id}": 60})
        summary = summary.merged_with(
            create_df(spark, batch_counts.items(), activity.USER_COUNT_SCHEMA)
        )
        exact_counts += batch_counts
        assert len(summary.counters) <= 10 and summary.total == exact_counts.total()
        assert_heavy_hitter_estimates(summary.at_least(0.1), exact_counts, 0.1)
