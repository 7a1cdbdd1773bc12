"""Queries that run the feature streams over recorded traffic and return their output."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.jobs.replay import FaultInjectingTable, Deliveries, delivery_day, replay
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import Dataset, load, get_table_path
from tillwatch.sources.files import read_parquet
from tillwatch.sources.topics import ARCHIVE_PREFIX, BACKLOG, Intake
from tillwatch.sources.workspace import new_scratch_path
from tillwatch.streaming import features as streams
from tillwatch.streaming.metrics import MetricsTable


def job_feature_stream(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Run the feature stream over the topic backlog and return the closed 5-minute windows."""
    topic_path = get_table_path(data_dir, "transaction_events")
    run_dir = new_scratch_path(spark, "features")
    streams.start_feature_stream(
        spark, topic_path, f"{run_dir}/store", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return streams.feature_store(spark, f"{run_dir}/store").read().drop("batch_id")


JOB_FEATURE_STREAM_SQL = f"""
    WITH payments AS {sql.TOPIC_PAYMENTS}
    SELECT * FROM {sql.windows("payments", 300)} WHERE window_end <= {sql.watermark("payments")}"""


def job_feature_stream_restart(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Exercise feature stream recovery with a restart per daily batch and one injected failure."""
    daily_batches = Deliveries.by_day(load(spark, data_dir, "transaction_events"))
    run_dir = new_scratch_path(spark, "features")
    store = FaultInjectingTable(
        spark, f"{run_dir}/store", schemas.FEATURE_ROW, dated_by="window_start"
    )
    stream_args = (daily_batches.inbox, store, f"{run_dir}/checkpoint")
    start_query = partial(
        streams.start_feature_stream, spark, *stream_args, intake=BACKLOG
    )
    last_batch_ids = replay(daily_batches, lambda: store.recovering(start_query))
    return (
        store.read()
        .withColumn("closed_on", delivery_day(last_batch_ids))
        .drop("batch_id")
    )


_WINDOWS_BY_DELIVERY_SQL = f"""
    WITH payments AS (SELECT *, received_at::DATE AS delivery FROM arrivals),
    marks AS (
        SELECT delivery, mark, lag(mark) OVER (ORDER BY delivery) AS earlier_mark
        FROM (SELECT delivery,
                     max(max(event_time)) OVER (ORDER BY delivery) - INTERVAL 10 MINUTE AS mark
              FROM payments GROUP BY delivery)),
    in_time AS (
        SELECT * FROM payments JOIN marks USING (delivery) WHERE earlier_mark IS NULL
            OR {sql.window_start("event_time", 300)} + INTERVAL 5 MINUTE > earlier_mark)
    SELECT closed.*, min(delivery) AS closed_on
    FROM {sql.windows("in_time", 300)} AS closed JOIN marks ON window_end <= mark GROUP BY ALL"""

JOB_FEATURE_STREAM_RESTART_SQL = f"""
    WITH arrivals AS {sql.TOPIC_PAYMENTS} SELECT * FROM ({_WINDOWS_BY_DELIVERY_SQL})"""


def stream_guarded_features(
    spark: SparkSession,
    data_dir: Dataset,
    max_clock_skew: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Stream daily batches into features, dropping events dated too far after their receipt."""
    daily_batches = Deliveries.by_day(load(spark, data_dir, "transaction_events"))
    run_dir = new_scratch_path(spark, "features")
    read_options = Intake("earliest", drain=True, clock_tolerance=max_clock_skew)
    stream_args = (daily_batches.inbox, f"{run_dir}/store", f"{run_dir}/checkpoint")
    start_query = partial(
        streams.start_feature_stream, spark, *stream_args, intake=read_options
    )
    closed_on = delivery_day(replay(daily_batches, start_query))
    store_df = streams.feature_store(spark, f"{run_dir}/store").read()
    return store_df.withColumn("closed_on", closed_on).drop("batch_id")


STREAM_GUARDED_FEATURES_SQL = f"""
    WITH arrivals AS (FROM {sql.TOPIC_PAYMENTS} WHERE event_time <= received_at + INTERVAL 1 MINUTE)
    SELECT * FROM ({_WINDOWS_BY_DELIVERY_SQL})"""


def feature_stream_metrics(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the feature stream's metrics for each daily batch of messages."""
    daily_batches = Deliveries.by_day(load(spark, data_dir, "transaction_events"))
    run_dir = new_scratch_path(spark, "features")
    metrics = MetricsTable(spark, f"{run_dir}/metrics")
    stream_args = (daily_batches.inbox, f"{run_dir}/store", f"{run_dir}/checkpoint")
    options = {"intake": BACKLOG, "metrics": metrics.path, "count_messages": True}
    start_query = partial(streams.start_feature_stream, spark, *stream_args, **options)
    return metrics.totals(delivery_day=delivery_day(replay(daily_batches, start_query)))


FEATURE_STREAM_METRICS_SQL = f"""
    SELECT delivery_day, unnest(['ingestion', 'ingestion', 'features']) AS stage,
           unnest(['messages_read', 'records_ingested', 'avg_total_spend']) AS metric,
           unnest([messages, coalesce(emitted, 0), coalesce(spend, 0)]) AS metric_value
    FROM (SELECT received_at::DATE AS delivery_day, count(*) AS messages
          FROM transaction_events GROUP BY ALL)
    LEFT JOIN (SELECT closed_on AS delivery_day, count(*) AS emitted, avg(total_spend) AS spend
               FROM ({JOB_FEATURE_STREAM_RESTART_SQL}) GROUP BY ALL) USING (delivery_day)"""


def stream_late_data_upsert(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Upsert features from each daily batch into the store, accepting arbitrarily late data."""
    daily_batches = Deliveries.by_day(load(spark, data_dir, "transaction_events"))
    run_dir = new_scratch_path(spark, "revised-features")
    stream_args = (daily_batches.inbox, f"{run_dir}/store", f"{run_dir}/checkpoint")
    replay(
        daily_batches,
        partial(
            streams.start_revising_feature_stream, spark, *stream_args, intake=BACKLOG
        ),
    )
    store_df = streams.open_revised_feature_store(spark, f"{run_dir}/store").read()
    return store_df.select(*schemas.FEATURE_ROW.names, "deliveries")


STREAM_LATE_DATA_UPSERT_SQL = f"""
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, user_id, {sql.SPEND_AGGREGATES},
           count(DISTINCT received_at::DATE) AS deliveries
    FROM (SELECT *, {sql.window_start("event_time", 300)} AS window_start
          FROM {sql.TOPIC_PAYMENTS} WHERE event_time IS NOT NULL)
    GROUP BY window_start, user_id"""


def stream_deduplicated_features(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Stream the archive and compute features from valid, deduplicated payments."""
    source = ARCHIVE_PREFIX + get_table_path(data_dir, "transactions")
    run_dir = new_scratch_path(spark, "features")
    streams.start_deduplicated_feature_stream(
        spark, source, f"{run_dir}/store", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return streams.feature_store(spark, f"{run_dir}/store").read().drop("batch_id")


STREAM_DEDUPLICATED_FEATURES_SQL = f"""
    WITH payments AS (
        SELECT * FROM {sql.VALID_PAYMENTS} QUALIFY event_id IS NULL
            OR row_number() OVER (PARTITION BY event_id, user_id, amount, event_time) = 1)
    SELECT * FROM {sql.windows("payments", 300)} WHERE window_end <= {sql.watermark("payments")}"""


def stream_spend_sessions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Stream the archive and compute spend features for each user's closed session windows."""
    source = ARCHIVE_PREFIX + get_table_path(data_dir, "transactions")
    run_dir = new_scratch_path(spark, "sessions")
    streams.start_session_stream(
        spark, source, f"{run_dir}/sessions", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return read_parquet(spark, f"{run_dir}/sessions", streams.SESSION)


STREAM_SPEND_SESSIONS_SQL = f"""
    WITH payments AS {sql.VALID_PAYMENTS},
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER in_order AS session_no
        FROM (SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                                     + INTERVAL 5 MINUTE AS after_pause
              FROM payments)
        WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time))
    SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, {sql.SPEND_AGGREGATES}
    FROM numbered GROUP BY user_id, session_no
    HAVING last_time + INTERVAL 5 MINUTE <= date_trunc('millisecond', {sql.watermark("payments")})"""
