"""Queries on the payment topic's contents, data quality and late-arriving messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch import schemas
from tillwatch.jobs import archive
from tillwatch.jobs.replay import Deliveries
from tillwatch.operators import lateness, messages
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import Dataset, load, get_table_path
from tillwatch.sources.files import read_parquet
from tillwatch.sources.topics import BACKLOG, LIVE, Intake
from tillwatch.sources.workspace import new_scratch_path
from tillwatch.streaming.archive import (
    ARCHIVED_PAYMENT,
    start_dead_letter_stream,
    start_payment_archive,
)
from tillwatch.streaming.monitoring import (
    read_latest_heavy_hitters,
    start_heavy_user_stream,
)
from tillwatch.streaming.runner import running

_WITH_PRIOR_MAX_TIME_SQL = f"""(
    SELECT *, max(event_time) OVER (
        ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM {sql.TOPIC_PAYMENTS} WHERE event_time IS NOT NULL)"""


def parse_transactions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Parse each topic message into a typed transaction, with nulls for unparseable fields."""
    messages_df = load(spark, data_dir, "transaction_events")
    return messages.parse_transactions(messages_df.select("msg_offset", "value"))


PARSE_TRANSACTIONS_SQL = (
    f"SELECT msg_offset, {sql.PAYMENT_FIELDS} FROM {sql.TOPIC_PAYMENTS}"
)


def stream_archive_from_latest(
    spark: SparkSession,
    data_dir: Dataset,
    subscribed_at: datetime = datetime(2026, 9, 22, tzinfo=UTC),
    stopped_at: datetime = datetime(2026, 9, 23, tzinfo=UTC),
) -> DataFrame:
    """Archive the topic from the latest offset, stopping once and resuming from the checkpoint."""
    received_at = col("received_at")
    phase = when(received_at < subscribed_at, "before").when(
        received_at < stopped_at, "running"
    )
    topic = Deliveries(
        load(spark, data_dir, "transaction_events"), phase.otherwise("stopped")
    )
    run_dir = new_scratch_path(spark, "archive")
    stream_paths = (topic.inbox, f"{run_dir}/archive", f"{run_dir}/checkpoint")

    topic.deliver("before")
    archive_query = start_payment_archive(spark, *stream_paths, intake=LIVE)
    with running(archive_query):
        topic.deliver("running")
        archive_query.processAllAvailable()
    topic.deliver("stopped")
    start_payment_archive(
        spark, *stream_paths, intake=Intake("latest", drain=True)
    ).awaitTermination()
    archived_df = read_parquet(spark, f"{run_dir}/archive", ARCHIVED_PAYMENT)
    return archived_df.select("msg_offset", *schemas.TRANSACTION.names, "event_day")


STREAM_ARCHIVE_FROM_LATEST_SQL = f"""
    SELECT msg_offset, {sql.PAYMENT_FIELDS}, event_time::DATE AS event_day
    FROM {sql.TOPIC_PAYMENTS} WHERE received_at >= TIMESTAMPTZ '2026-09-22 00:00:00+00'"""


def message_dead_letters(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the messages that the streams would drop or miscount, with the reason for each."""
    dead_letters_df = read_parquet(
        spark, _store_dead_letters(spark, data_dir), schemas.DEAD_LETTER
    )
    return dead_letters_df.drop("msg_partition", "value")


MESSAGE_DEAD_LETTERS_SQL = f"""
    SELECT msg_offset, received_at,
           CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
                WHEN coalesce(event_id, user_id, device, location) IS NULL
                     AND amount IS NULL AND event_time IS NULL THEN 'unreadable'
                WHEN event_time IS NULL THEN 'no_event_time' WHEN user_id IS NULL THEN 'no_user'
                WHEN amount IS NULL THEN 'no_amount' END AS reason,
           coalesce(octet_length(value), 0) AS value_bytes
    FROM {sql.TOPIC_PAYMENTS} WHERE reason IS NOT NULL"""


def repair_dead_letters(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Recover payments that were dead-lettered only for a nonstandard amount or time format."""
    dead_letter_path = _store_dead_letters(spark, data_dir)
    output_path = new_scratch_path(spark, "repaired")
    return archive.repair_dead_letters(spark, dead_letter_path, output_path).drop(
        "msg_partition"
    )


_LENIENT_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?"
)

REPAIR_DEAD_LETTERS_SQL = f"""
    SELECT msg_offset, received_at, reason, {sql.PAYMENT_FIELDS}
    FROM (SELECT * REPLACE ({sql.number("(body ->> '$.amount')", sql.DECIMAL_PATTERN)} AS amount, CASE
                 WHEN regexp_full_match(spelt, '{_LENIENT_TIMESTAMP_PATTERN}') THEN try_cast(spelt AS TIMESTAMPTZ)
                 WHEN regexp_full_match(spelt, '[0-9]{{13}}') THEN epoch_ms(spelt::BIGINT)
                 END AS event_time)
          FROM (SELECT *, body ->> '$.event_time' AS spelt FROM {sql.TOPIC_PAYMENTS}))
    JOIN ({MESSAGE_DEAD_LETTERS_SQL}) USING (msg_offset, received_at)
    WHERE user_id IS NOT NULL AND isfinite(amount) AND event_time IS NOT NULL"""


def message_schema_drift(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Detect schema drift by listing the fields and JSON types that producers sent each day."""
    return messages.detect_schema_drift(load(spark, data_dir, "transaction_events"))


MESSAGE_SCHEMA_DRIFT_SQL = f"""
    SELECT *, CASE WHEN field_name = 'amount' THEN json_type IN ('number', 'null')
                   ELSE field_name IN ('event_id', 'user_id', 'device', 'location', 'event_time')
                        AND json_type IN ('string', 'null') END AS expected
    FROM (SELECT received_at::DATE AS received_day, field_name,
                 CASE WHEN kind = 'VARCHAR' THEN 'string'
                      WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                      ELSE lower(kind) END AS json_type,
                 count(*) AS message_count, min(msg_offset) AS first_offset
          FROM (SELECT received_at, msg_offset, unnest(json_keys(body)) AS field_name,
                       unnest(json_type(body, '$.*')) AS kind
                FROM {sql.with_json("transaction_events")})
          GROUP BY ALL)"""


def late_message_audit(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the messages that arrive after their 5-minute window may have closed."""
    late_df = lateness.late_messages(load(spark, data_dir, "transaction_events"))
    return late_df.select(
        "msg_offset", "event_id", "user_id", "amount", "event_time", "newest_before"
    )


LATE_MESSAGE_AUDIT_SQL = f"""
    SELECT msg_offset, event_id, user_id, amount, event_time, newest_before
    FROM {_WITH_PRIOR_MAX_TIME_SQL}
    WHERE {sql.window_start("event_time", 300)} + INTERVAL 15 MINUTE <= newest_before"""


def watermark_delay_sweep(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Measure the messages and spend that could be dropped at each watermark delay."""
    return lateness.sweep_watermark_delays(load(spark, data_dir, "transaction_events"))


WATERMARK_DELAY_SWEEP_SQL = f"""
    WITH timed AS MATERIALIZED {_WITH_PRIOR_MAX_TIME_SQL}
    SELECT window_seconds, delay_minutes, count(msg_offset) AS late_messages,
           coalesce(sum(amount) FILTER ({sql.HAS_VALID_AMOUNT}), 0) AS late_spend,
           count(msg_offset) / (SELECT nullif(count(*), 0) FROM timed) AS late_share
    FROM (SELECT *, unnest([0, 1, 5, 10, 30, 60, 1440]) AS delay_minutes
          FROM (SELECT unnest([30, 300]) AS window_seconds))
    LEFT JOIN timed ON {sql.window_start("event_time", "window_seconds")}
                       + to_seconds(window_seconds + 60 * delay_minutes) <= newest_before
    GROUP BY window_seconds, delay_minutes"""


def fast_clock_impact(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Count the messages per day that are late only because another producer's clock is ahead."""
    return lateness.fast_clock_impact(load(spark, data_dir, "transaction_events"))


FAST_CLOCK_IMPACT_SQL = f"""
    SELECT received_at::DATE AS received_day, count(*) AS timed_messages,
           count(*) FILTER (is_fast) AS fast_messages, count(*) FILTER (is_late) AS late_messages,
           count(*) FILTER (is_avoidable) AS avoidable_messages,
           coalesce(sum(amount) FILTER (is_avoidable AND {sql.HAS_VALID_AMOUNT}), 0) AS avoidable_spend
    FROM (SELECT *, closes_at <= max(event_time) OVER earlier AS is_late,
                 is_late AND NOT is_fast AND coalesce(
                     closes_at > max(event_time) FILTER (NOT is_fast) OVER earlier, true)
                     AS is_avoidable
          FROM (SELECT *, event_time > received_at + INTERVAL 1 MINUTE AS is_fast,
                       {sql.window_start("event_time", 300)} + INTERVAL 15 MINUTE AS closes_at
                FROM {sql.TOPIC_PAYMENTS} WHERE event_time IS NOT NULL)
          WINDOW earlier AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY received_day"""


def prediction_latency(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compute hourly latency statistics from payment arrival until the scoring window closes."""
    return lateness.prediction_latency(load(spark, data_dir, "transaction_events"))


PREDICTION_LATENCY_SQL = f"""
    WITH timed AS (
        SELECT *, {sql.window_start("event_time", 30)} + INTERVAL 630 SECOND AS closes_at
        FROM {_WITH_PRIOR_MAX_TIME_SQL}),
    record_times AS (FROM timed WHERE newest_before IS NULL OR event_time > newest_before),
    waits AS (
        SELECT {sql.window_start("timed.received_at", 3600)} AS hour_start,
               closer.msg_offset < timed.msg_offset AS is_late,
               CASE WHEN NOT is_late
                    THEN (epoch_us(closer.received_at) - epoch_us(timed.received_at)) / 1e6
               END AS wait
        FROM timed ASOF LEFT JOIN record_times AS closer ON timed.closes_at <= closer.event_time)
    SELECT hour_start, count(wait) AS answered_count, count(*) FILTER (is_late) AS late_count,
           count(*) FILTER (is_late IS NULL) AS pending_count,
           list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS median_wait,
           list(wait ORDER BY wait)[(99 * count(wait) + 99) // 100] AS p99_wait,
           max(wait) AS max_wait
    FROM waits GROUP BY hour_start"""


def stream_heavy_users(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Find the topic's heavy-hitter accounts using a sketch with 1,000 counters."""
    topic = get_table_path(data_dir, "transaction_events")
    run_dir = new_scratch_path(spark, "heavy-users")
    start_heavy_user_stream(
        spark, topic, f"{run_dir}/users", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return read_latest_heavy_hitters(spark, f"{run_dir}/users")


def _store_dead_letters(spark: SparkSession, data_dir: Dataset) -> str:
    topic = get_table_path(data_dir, "transaction_events")
    run_dir = new_scratch_path(spark, "dead-letters")
    start_dead_letter_stream(
        spark, topic, f"{run_dir}/letters", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return f"{run_dir}/letters"
