"""Test skew-handling operators against brute-force results and check their physical plans."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    md5,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from tests.support import assert_rows, create_df, run_sql, settings
from tillwatch import schemas
from tillwatch.models.scoring import LogisticModel, score
from tillwatch.operators import history, keyed, ordered, signals
from tillwatch.operators.cleaning import deduplicate
from tillwatch.operators.components import connected_components
from tillwatch.operators.features import scoring_features
from tillwatch.operators.keyed import join_lookup
from tillwatch.operators.medians import with_median_and_deviation
from tillwatch.operators.messages import encode_transactions
from tillwatch.operators.predictions import with_fraud_flags
from tillwatch.operators.spend import get_daily_top_spenders
from tillwatch.plans.features import FEATURES_AS_OF_TRANSACTION_SQL
from tillwatch.plans.signals import RAPID_LOCATION_CHANGES_SQL
from tillwatch.sources.dataset import load
from tillwatch.sources.topics import BACKLOG, open_topic
from tillwatch.streaming import alerts

KEYED_SCHEMA = schemas.schema(
    key=schemas.STRING, position=schemas.LONG, value=schemas.DOUBLE
)

# Lower the size thresholds so Spark plans a few hundred kilobytes as it would gigabytes.
LOW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    positions = rng.sample(range(-300, 300), 250) + [2**62, 2**62 + 1, -(2**62)]
    keys = ["hot", "hot", "a", "b", None]
    return [
        (rng.choice(keys), position, float(rng.randrange(40))) for position in positions
    ]


@pytest.fixture
def skewed_payments(spark):
    """Return payments where a third of the rows share one user ID and event time."""
    row_id = col("id")
    skewed_id = when(row_id % 3 > 0, row_id).otherwise(0)
    return spark.range(0, 60_000, numPartitions=8).select(
        md5(row_id.cast("string")).alias("event_id"),
        (skewed_id % 997).cast("string").alias("user_id"),
        (row_id + 1.0).alias("amount"),
        lit("till").alias("device"),
        lit("Norby").alias("location"),
        timestamp_seconds(skewed_id).alias("event_time"),
    )


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_sums_include_ties_and_carry_across_slices(spark, rows):
    tied_rows = rows + rows[:40]
    sliced_df = ordered.with_quantile_slices(
        create_df(spark, tied_rows, KEYED_SCHEMA), "position"
    )
    expected = [
        (
            *row,
            sum(
                value
                for key, position, value in tied_rows
                if key == row[0] and position <= row[1]
            ),
        )
        for row in tied_rows
    ]
    assert_rows(
        ordered.with_running_sums(sliced_df, ["key"], "position", {"total": "value"}),
        expected,
    )


def test_running_max_excludes_current_row(spark, rows):
    sliced_df = ordered.with_quantile_slices(
        create_df(spark, rows, KEYED_SCHEMA), "position"
    )
    expected = [
        (
            *row,
            max(
                (v for key, pos, v in rows if key == row[0] and pos < row[1]),
                default=None,
            ),
        )
        for row in rows
    ]
    assert_rows(
        ordered.with_preceding_max(sliced_df, ["key"], "position", {"peak": "value"}),
        expected,
    )


def test_slices_stay_balanced_when_positions_cluster(spark):
    clustered_df = spark.range(10_000).select(F.pow(1.01, "id").alias("position"))
    sizes_df = (
        ordered.with_quantile_slices(clustered_df, "position")
        .groupBy(ordered.SLICE_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 1000


def test_subsecond_burst_is_split_across_slices(spark):
    row_id = col("id")
    event_time = timestamp_micros(
        when(row_id % 3 == 0, row_id).otherwise(row_id * 60_000_000)
    )
    sliced_df = ordered.with_time_slices(
        spark.range(10_000).select(event_time.alias("time")), "time"
    )
    assert (
        sliced_df.groupBy(ordered.SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 1000
    )


@pytest.mark.parametrize("width", [1, 9, 10_000])
def test_previous_row_is_independent_of_slice_width(spark, rows, width):
    sliced_df = create_df(spark, rows, KEYED_SCHEMA).withColumn(
        ordered.SLICE_COLUMN, floor(col("position") / width)
    )
    lagged_df = ordered.with_previous_row(sliced_df, ["key"], ["position"])
    expected = [
        (
            row[1],
            max(
                (pos for key, pos, _ in rows if key == row[0] and pos < row[1]),
                default=None,
            ),
        )
        for row in rows
    ]
    assert_rows(lagged_df.select("position", "previous.position"), expected)


@pytest.mark.parametrize("busy_above", [0, 70, 1000])
def test_medians_are_independent_of_hot_key_threshold(spark, rows, busy_above):
    edge_cases = [
        ("single", 0, 3.0),
        ("pair", 0, 1.0),
        ("pair", 0, 2.0),
        *[("same", 0, 7.0)] * 80,
    ]
    expected = []
    for row in rows + edge_cases:
        values = [value for key, _, value in rows + edge_cases if key == row[0]]
        median = statistics.median(values)
        deviation = statistics.median(abs(value - median) for value in values)
        expected.append((*row, len(values), median, deviation))
    df = create_df(spark, rows + edge_cases, KEYED_SCHEMA)
    assert_rows(with_median_and_deviation(df, "key", "value", busy_above), expected)


@pytest.mark.parametrize("busy_above", [0, 100])
def test_hot_key_plans_match_reference_sql(spark, odd_data, busy_above):
    payments_df = load(spark, odd_data, "transactions")
    store_df = load(spark, odd_data, "feature_store")
    changes_df = signals.detect_rapid_location_changes(
        payments_df, busy_above=busy_above
    )
    assert_rows(changes_df, run_sql(odd_data, RAPID_LOCATION_CHANGES_SQL))
    as_of_df = history.with_features_as_of(payments_df, store_df, busy_above=busy_above)
    assert_rows(
        as_of_df.drop("device", "location"),
        run_sql(odd_data, FEATURES_AS_OF_TRANSACTION_SQL),
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(9)
    shuffled = rng.sample(range(500), 500)
    ascending = range(500, 1000)
    star = range(1000, 1100)
    cycle = [2003, 2001, 2002, 2003]
    edges = [
        pair
        for chain in (shuffled, ascending, cycle)
        for pair in itertools.pairwise(chain)
    ]
    edges += [(star[-1], leaf) for leaf in star] + [(3000, 3000), (3001, None)]
    edges_df = create_df(
        spark, edges * 2, schemas.schema(a=schemas.LONG, b=schemas.LONG)
    )
    components = (shuffled, ascending, star, set(cycle))
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_rows(connected_components(edges_df, "a", "b"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(spark, skewed_payments, how):
    counts_df = skewed_payments.groupBy("user_id").count()
    with settings(spark, LOW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(
            join_lookup(skewed_payments, counts_df, ["user_id"], how)
        )


def test_history_operators_use_skew_join(spark, skewed_payments):
    store_df = skewed_payments.select(
        "user_id",
        col("event_time").alias("window_end"),
        *(col("amount").alias(feature) for feature in schemas.FEATURES),
    )
    as_of_df = history.with_features_as_of(skewed_payments, store_df, busy_above=1000)
    with settings(spark, LOW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(
            history.with_trailing_spend(skewed_payments)
        )
        assert "skew=true" in get_executed_plan(as_of_df)


def test_medians_deduplication_and_fraud_flags_use_skew_join(spark, skewed_payments):
    medians_df = with_median_and_deviation(
        skewed_payments, "user_id", "amount", busy_above=1000
    )
    duplicates_df = skewed_payments.toDF(
        "user_id", "event_id", *skewed_payments.columns[2:]
    )
    scored_df = score(scoring_features(skewed_payments), LogisticModel(1.0, {}))
    with settings(spark, LOW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(medians_df)
        assert "skew=true" in get_executed_plan(deduplicate(duplicates_df))
        assert "skew=true" in get_executed_plan(
            with_fraud_flags(skewed_payments, scored_df)
        )


def test_baseline_alert_stream_uses_skew_join(spark, skewed_payments, tmp_path):
    topic_path = f"{tmp_path}/topic"
    archive_path = f"{tmp_path}/archive"
    skewed_payments.write.parquet(archive_path)
    open_topic(topic_path).publish(encode_transactions(skewed_payments))
    with settings(spark, LOW_THRESHOLD_CONF):
        query = alerts.start_baseline_alerts(
            spark,
            topic_path,
            archive_path,
            f"{tmp_path}/alerts",
            f"{tmp_path}/checkpoint",
            intake=BACKLOG,
        )
        query.awaitTermination()
    assert "skew=true" in query._jsq.explainInternal(False)


def test_early_alert_stream_uses_skew_join(
    spark, skewed_payments, tmp_path, monkeypatch
):
    plans = []

    def spy_threshold_crossings(df, threshold):
        plans.append(get_executed_plan(df.select("amount")))
        return signals.threshold_crossings(df, threshold)

    monkeypatch.setattr(alerts, "threshold_crossings", spy_threshold_crossings)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 0)
    skewed_payments.write.parquet(f"{tmp_path}/archive")
    locations = (
        f"archive:{tmp_path}/archive",
        f"{tmp_path}/alerts",
        f"{tmp_path}/checkpoint",
    )
    with settings(spark, LOW_THRESHOLD_CONF):
        alerts.start_early_alerts(spark, *locations, intake=BACKLOG).awaitTermination()
    assert "skew=true" in plans[0]


def test_daily_rankings_apply_partial_limit_before_shuffle(skewed_payments):
    assert "row_number(), 10, Partial" in get_executed_plan(
        get_daily_top_spenders(skewed_payments)
    )
