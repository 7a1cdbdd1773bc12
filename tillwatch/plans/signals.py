"""Queries that find suspicious payments and accounts without a trained model."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import signals
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import Dataset, load, get_table_path
from tillwatch.sources.files import read_parquet
from tillwatch.sources.topics import ARCHIVE_PREFIX, BACKLOG
from tillwatch.sources.workspace import new_scratch_path
from tillwatch.streaming import alerts


def amount_outliers(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Detect unusually large payments per user using the median absolute deviation."""
    return signals.detect_amount_outliers(load(spark, data_dir, "transactions"))


AMOUNT_OUTLIERS_SQL = f"""
    SELECT * EXCLUDE (payments),
           0.6745 * (amount - median_amount) / median_deviation AS outlier_score
    FROM (SELECT *, median(abs(amount - median_amount)) OVER same_user AS median_deviation,
                 count(*) OVER same_user AS payments
          FROM (SELECT event_id, user_id, amount, event_time,
                       median(amount) OVER (PARTITION BY user_id) AS median_amount
                FROM {sql.VALID_PAYMENTS})
          WINDOW same_user AS (PARTITION BY user_id))
    WHERE payments >= 5 AND median_deviation > 0 AND outlier_score > 3.5"""


def card_testing_runs(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Detect runs of at least eight payments below 10, with gaps of at most two minutes."""
    return signals.detect_card_testing(load(spark, data_dir, "transactions"))


CARD_TESTING_RUNS_SQL = f"""
    SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time,
           count(*) AS transaction_count, sum(amount) AS total_spend
    FROM (SELECT *, count(*) FILTER (after_pause)
                        OVER (PARTITION BY user_id ORDER BY event_time) AS run_no
          FROM (SELECT *, event_time - INTERVAL 2 MINUTE > lag(event_time)
                              OVER (PARTITION BY user_id ORDER BY event_time) AS after_pause
                FROM {sql.VALID_PAYMENTS} WHERE amount < 10))
    GROUP BY user_id, run_no HAVING transaction_count >= 8"""


def rapid_location_changes(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Detect consecutive payments by a user from different locations within five minutes."""
    return signals.detect_rapid_location_changes(load(spark, data_dir, "transactions"))


RAPID_LOCATION_CHANGES_SQL = """
    SELECT *, lag(event_time) OVER in_order AS previous_time,
           lag(location) OVER in_order AS previous_location
    FROM (SELECT DISTINCT user_id, event_time, lower(trim(location, ' ')) AS location
          FROM transactions)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND location <> ''
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, location)
    QUALIFY location <> previous_location AND event_time <= previous_time + INTERVAL 5 MINUTE"""


def coordinated_user_groups(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Find connected components of accounts linked by identical simultaneous payments."""
    return signals.detect_coordinated_groups(load(spark, data_dir, "transactions"))


COORDINATED_USER_GROUPS_SQL = f"""
    WITH RECURSIVE spokes AS (
        SELECT user_id, min(user_id) OVER (
            PARTITION BY amount, device, location, {sql.window_start("event_time", 30)}) AS partner
        FROM {sql.VALID_PAYMENTS} WHERE device IS NOT NULL AND location IS NOT NULL
        QUALIFY user_id <> partner),
    links AS (FROM spokes UNION SELECT partner, user_id FROM spokes),
    reached AS (
        SELECT user_id, user_id AS origin FROM links
        UNION SELECT partner, origin FROM reached JOIN links USING (user_id) WHERE origin < partner)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)"""


def stream_early_alerts(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Stream the archive and alert as soon as a window's spend exceeds the threshold."""
    archive = ARCHIVE_PREFIX + get_table_path(data_dir, "transactions")
    run_dir = new_scratch_path(spark, "alerts")
    alerts.start_early_alerts(
        spark, archive, f"{run_dir}/alerts", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return (
        alerts.open_early_alert_table(spark, f"{run_dir}/alerts")
        .read()
        .drop("batch_id")
    )


STREAM_EARLY_ALERTS_SQL = f"""
    SELECT DISTINCT * FROM (
        SELECT window_start, user_id, event_time AS crossed_at,
               sum(amount) OVER so_far AS spend_at_alert, count(*) OVER so_far AS count_at_alert
        FROM (SELECT *, {sql.window_start("event_time", 300)} AS window_start
              FROM {sql.VALID_PAYMENTS})
        WINDOW so_far AS (PARTITION BY window_start, user_id ORDER BY event_time))
    WHERE spend_at_alert > 10000
    QUALIFY crossed_at = min(crossed_at) OVER (PARTITION BY window_start, user_id)"""


def stream_baseline_alerts(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Flag streamed payments with a high z-score against the user's archived history."""
    topic, history_path = (
        get_table_path(data_dir, name)
        for name in ("transaction_events", "transactions")
    )
    run_dir = new_scratch_path(spark, "alerts")
    alerts.start_baseline_alerts(
        spark,
        topic,
        history_path,
        f"{run_dir}/alerts",
        f"{run_dir}/checkpoint",
        intake=BACKLOG,
    ).awaitTermination()
    return read_parquet(spark, f"{run_dir}/alerts", alerts.BASELINE_ALERT).select(
        "msg_offset", "user_id", "amount", "baseline_mean", "baseline_stddev", "z_score"
    )


STREAM_BASELINE_ALERTS_SQL = f"""
    SELECT msg_offset, user_id, amount, baseline_mean, baseline_stddev,
           (amount - baseline_mean) / baseline_stddev AS z_score
    FROM {sql.TOPIC_PAYMENTS}
    JOIN (SELECT user_id, avg(amount) AS baseline_mean, stddev_samp(amount) AS baseline_stddev
          FROM transactions WHERE {sql.HAS_VALID_AMOUNT} GROUP BY user_id
          HAVING count(*) >= 5 AND count(DISTINCT amount) > 1) USING (user_id)
    WHERE isfinite(amount) AND z_score > 3"""


def stream_unfamiliar_payments(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Flag streamed payments from a device or location not previously seen for the user."""
    topic, history_path = (
        get_table_path(data_dir, name)
        for name in ("transaction_events", "transactions")
    )
    run_dir = new_scratch_path(spark, "alerts")
    alerts.start_unfamiliar_payment_alerts(
        spark,
        topic,
        history_path,
        f"{run_dir}/alerts",
        f"{run_dir}/checkpoint",
        intake=BACKLOG,
    ).awaitTermination()
    alerts_df = alerts.open_unfamiliar_payment_table(spark, f"{run_dir}/alerts").read()
    return alerts_df.drop("msg_partition", "batch_id")


def _is_new(column: str) -> str:
    preceding_frame = "ORDER BY msg_offset NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"""{column} IS NOT NULL AND count({column}) OVER (PARTITION BY user_id {preceding_frame}) > 0
               AND count(*) OVER (PARTITION BY user_id, {column} {preceding_frame}) = 0"""


STREAM_UNFAMILIAR_PAYMENTS_SQL = f"""
    SELECT *, {_is_new("device")} AS new_device, {_is_new("location")} AS new_location
    FROM (SELECT msg_offset, event_id, user_id, nullif(lower(trim(device, ' ')), '') AS device,
                 nullif(lower(trim(location, ' ')), '') AS location
          FROM (FROM {sql.TOPIC_PAYMENTS} UNION ALL BY NAME FROM transactions)
          WHERE user_id IS NOT NULL)
    QUALIFY msg_offset IS NOT NULL AND (new_device OR new_location)"""
