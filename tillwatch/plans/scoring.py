"""Batch and streaming queries that apply fraud models."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillwatch import schemas
from tillwatch.functions.times import utc_day, window_start
from tillwatch.jobs import end_to_end
from tillwatch.jobs.corrections import apply_corrections
from tillwatch.jobs.replay import Deliveries, feed_round_robin
from tillwatch.jobs.scoring import read_predictions, score_archive, score_store
from tillwatch.jobs.training import rows_if_trainable
from tillwatch.models.store import load_model, save_model
from tillwatch.plans import shared_sql as sql
from tillwatch.plans.archive import MERGE_TRANSACTIONS_SQL
from tillwatch.sources.dataset import Dataset, load, get_table_path
from tillwatch.sources.topics import (
    ARCHIVE_PREFIX,
    BACKLOG,
    CATCH_UP,
    JSONL_PREFIX,
    Intake,
)
from tillwatch.sources.workspace import write_temp_text_files, new_scratch_path
from tillwatch.streaming import scoring as streams
from tillwatch.streaming.holds import open_held_payment_table, start_payment_holds
from tillwatch.streaming.learning import start_model_updates
from tillwatch.streaming.metrics import MetricsTable
from tillwatch.streaming.runner import await_all, running

_SCORE_COLUMNS = (
    *schemas.WINDOW_KEY,
    *schemas.FEATURES,
    "prediction",
    "fraud_probability",
)
_SCORE_COLUMNS_SQL = ", ".join(_SCORE_COLUMNS)

_CLOSED_WINDOWS_SQL = f"""(
    SELECT * FROM {sql.scoring_windows("payments")} WHERE window_end <= {sql.watermark("payments")})"""


def batch_fraud_scoring(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Score the full archive with the current model, using the 30-second scoring features."""
    archive_path = get_table_path(data_dir, "transactions")
    model_path = get_table_path(data_dir, "fraud_models")
    return score_archive(
        spark, archive_path, model_path, new_scratch_path(spark, "scores")
    ).select(*_SCORE_COLUMNS)


BATCH_FRAUD_SCORING_SQL = f"""
    SELECT {_SCORE_COLUMNS_SQL} FROM {sql.scored(sql.scoring_windows("transactions"))}"""


def score_feature_store(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Score every usable window in the feature store with the current model."""
    store_path = get_table_path(data_dir, "feature_store")
    model_path = get_table_path(data_dir, "fraud_models")
    return score_store(
        spark, store_path, model_path, new_scratch_path(spark, "scores")
    ).select(*_SCORE_COLUMNS)


SCORE_FEATURE_STORE_SQL = (
    f"SELECT {_SCORE_COLUMNS_SQL} FROM {sql.scored('feature_store')}"
)


def job_scoring_stream(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Run the scoring stream to score and publish the topic's closed 30-second windows."""
    topic_path = get_table_path(data_dir, "transaction_events")
    model_path = get_table_path(data_dir, "fraud_models")
    paths = _make_scorer_paths(spark)
    streams.start_scoring_stream(
        spark, topic_path, model_path, **paths, intake=BACKLOG
    ).awaitTermination()
    return (
        streams.open_score_table(spark, paths["scores"]).read().select(*_SCORE_COLUMNS)
    )


JOB_SCORING_STREAM_SQL = f"""
    WITH payments AS {sql.TOPIC_PAYMENTS} SELECT {_SCORE_COLUMNS_SQL} FROM {sql.scored(_CLOSED_WINDOWS_SQL)}"""


def job_replay_recording(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Replay the recorded JSON Lines through the scoring stream."""
    source = JSONL_PREFIX + write_temp_text_files(
        load(spark, data_dir, "transaction_lines").select("line")
    )
    model_path = get_table_path(data_dir, "fraud_models")
    paths = _make_scorer_paths(spark)
    streams.start_scoring_stream(
        spark, source, model_path, **paths, intake=BACKLOG
    ).awaitTermination()
    return (
        streams.open_score_table(spark, paths["scores"]).read().select(*_SCORE_COLUMNS)
    )


JOB_REPLAY_RECORDING_SQL = f"""
    WITH payments AS {sql.payments(sql.with_json("transaction_lines", "line"))}
    SELECT {_SCORE_COLUMNS_SQL} FROM {sql.scored(_CLOSED_WINDOWS_SQL)}"""


def job_scoring_stream_restart(
    spark: SparkSession,
    data_dir: Dataset,
    rollout_at: datetime = datetime(2026, 9, 23, tzinfo=UTC),
) -> DataFrame:
    """Simulate a rollout: score with the oldest model, then restart the stream with the latest."""
    phase_col = when(col("received_at") < rollout_at, "before").otherwise("after")
    batches = Deliveries(load(spark, data_dir, "transaction_events"), phase_col)
    registry_path = get_table_path(data_dir, "fraud_models")
    deployed_model_path = new_scratch_path(spark, "model")
    paths = _make_scorer_paths(spark)
    for phase in ("before", "after"):
        save_model(
            spark,
            load_model(spark, registry_path, oldest=phase == "before"),
            deployed_model_path,
        )
        batches.deliver(phase)
        streams.start_scoring_stream(
            spark, batches.inbox, deployed_model_path, **paths, intake=BACKLOG
        ).awaitTermination()
    return (
        streams.open_score_table(spark, paths["scores"])
        .read()
        .select(*_SCORE_COLUMNS, "model_version")
    )


JOB_SCORING_STREAM_RESTART_SQL = f"""
    WITH arrivals AS (SELECT *, received_at < TIMESTAMPTZ '2026-09-23 00:00:00+00' AS is_early
                      FROM {sql.TOPIC_PAYMENTS}),
    first_mark AS (SELECT coalesce({sql.watermark("arrivals WHERE is_early")}, '-infinity')),
    payments AS (
        SELECT * FROM arrivals WHERE is_early
            OR {sql.window_start("event_time", 30)} + INTERVAL 30 SECOND > (FROM first_mark)),
    oldest_model AS (SELECT * FROM fraud_models ORDER BY model_version LIMIT 1)
    SELECT {_SCORE_COLUMNS_SQL}, model_version FROM {sql.scored(_CLOSED_WINDOWS_SQL, "oldest_model")}
    WHERE window_end <= (FROM first_mark)
    UNION ALL
    SELECT {_SCORE_COLUMNS_SQL}, model_version FROM {sql.scored(_CLOSED_WINDOWS_SQL)}
    WHERE window_end > (FROM first_mark)"""


def scoring_stream_metrics(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the scoring stream's metrics, summed across micro-batches."""
    topic_path = get_table_path(data_dir, "transaction_events")
    model_path = get_table_path(data_dir, "fraud_models")
    paths = _make_scorer_paths(spark)
    streams.start_scoring_stream(
        spark, topic_path, model_path, **paths, intake=BACKLOG, count_messages=True
    ).awaitTermination()
    totals_df = MetricsTable(spark, paths["metrics"]).totals()
    return totals_df.withColumn("metric_value", col("metric_value").cast("long"))


SCORING_STREAM_METRICS_SQL = f"""
    WITH payments AS {sql.TOPIC_PAYMENTS}, closed AS {_CLOSED_WINDOWS_SQL}
    SELECT 'ingestion' AS stage, 'messages_read' AS metric, count(*) AS metric_value FROM payments
    UNION ALL SELECT 'ingestion', 'records_ingested', count(*) FROM closed WHERE {sql.HAS_USABLE_FEATURES}
    UNION ALL SELECT 'features', 'windows_unscored', count(*) FROM closed WHERE NOT {sql.HAS_USABLE_FEATURES}
    UNION ALL SELECT 'prediction', 'frauds_detected', count(*)
              FROM {sql.scored("closed")} WHERE prediction = 1"""


def stream_sliding_scoring(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Stream the archive and return the flagged 5-minute sliding windows (30-second slide)."""
    source = ARCHIVE_PREFIX + get_table_path(data_dir, "transactions")
    model_path = get_table_path(data_dir, "fraud_models")
    paths = _make_scorer_paths(spark)
    streams.start_sliding_scoring_stream(
        spark, source, model_path, **paths, intake=BACKLOG
    ).awaitTermination()
    return (
        streams.open_score_table(spark, paths["scores"])
        .read()
        .select(*_SCORE_COLUMNS)
        .drop("prediction")
    )


STREAM_SLIDING_SCORING_SQL = f"""
    WITH slid AS (
        SELECT window_start, user_id, {sql.SPEND_AGGREGATES}
        FROM (SELECT *, {sql.window_start("event_time", 30)}
                        - to_seconds(unnest(range(0, 300, 30))) AS window_start
              FROM transactions)
        WHERE window_start + INTERVAL 5 MINUTE <= {sql.watermark("transactions")} GROUP BY ALL)
    SELECT window_start, user_id, {sql.FEATURES}, fraud_probability
    FROM {sql.scored("slid")} WHERE prediction = 1"""


def stream_flagged_transactions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the transaction messages in each window flagged by the scoring stream."""
    topic_path = get_table_path(data_dir, "transaction_events")
    model_path = get_table_path(data_dir, "fraud_models")
    run_dir = new_scratch_path(spark, "flagged-payments")
    streams.start_flagged_payment_stream(
        spark,
        topic_path,
        model_path,
        f"{run_dir}/payments",
        f"{run_dir}/checkpoint",
        intake=BACKLOG,
    ).awaitTermination()
    flagged_df = streams.open_flagged_payment_table(spark, f"{run_dir}/payments").read()
    return flagged_df.drop("msg_partition", "batch_id")


STREAM_FLAGGED_TRANSACTIONS_SQL = f"""
    WITH payments AS {sql.TOPIC_PAYMENTS}
    SELECT msg_offset, event_id, payments.user_id, amount, device, location, event_time,
           window_start, fraud_probability
    FROM payments JOIN {sql.scored(_CLOSED_WINDOWS_SQL)} AS flagged
        ON payments.user_id IS NOT DISTINCT FROM flagged.user_id
        AND {sql.window_start("event_time", 30)} = window_start
    WHERE prediction = 1"""


def job_flush_open_windows(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Drain the topic, then score the remaining open windows using only checkpointed state."""
    topic_path = get_table_path(data_dir, "transaction_events")
    model_path = get_table_path(data_dir, "fraud_models")
    paths = _make_scorer_paths(spark)
    streams.start_scoring_stream(
        spark, topic_path, model_path, **paths, intake=BACKLOG
    ).awaitTermination()
    return streams.flush_open_windows(spark, model=model_path, **paths).select(
        *_SCORE_COLUMNS
    )


_OPEN_WINDOWS_SQL = f"""(
    SELECT * FROM {sql.scoring_windows("payments")} WHERE window_end > {sql.watermark("payments")})"""

JOB_FLUSH_OPEN_WINDOWS_SQL = f"""
    WITH payments AS {sql.TOPIC_PAYMENTS} SELECT {_SCORE_COLUMNS_SQL} FROM {sql.scored(_OPEN_WINDOWS_SQL)}"""


def job_hold_payments(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the topic's payments held because their user was flagged in the previous 24 hours."""
    topic_path = get_table_path(data_dir, "transaction_events")
    model_path = get_table_path(data_dir, "fraud_models")
    run_dir = new_scratch_path(spark, "holds")
    output_paths = (
        f"{run_dir}/{name}" for name in ("predictions", "held", "checkpoint")
    )
    start_payment_holds(
        spark, topic_path, model_path, *output_paths, intake=BACKLOG
    ).awaitTermination()
    return (
        open_held_payment_table(spark, f"{run_dir}/held").read().drop("msg_partition")
    )


JOB_HOLD_PAYMENTS_SQL = f"""
    WITH payments AS {sql.TOPIC_PAYMENTS}
    SELECT msg_offset, event_id, user_id, amount, event_time, count(*) AS alert_count,
           max(window_start) AS alert_window_start,
           arg_max(fraud_probability, window_start) AS fraud_probability
    FROM payments JOIN {sql.scored(_CLOSED_WINDOWS_SQL)} USING (user_id)
    WHERE prediction = 1 AND event_time >= window_end + INTERVAL 10 MINUTE
                         AND event_time < window_end + INTERVAL 1450 MINUTE
    GROUP BY msg_offset, event_id, user_id, amount, event_time"""


def job_apply_corrections(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Merge the raw exports and return the affected windows with their previous and new scores."""
    table_names = ("transactions", "raw_transactions", "fraud_models")
    input_paths = (get_table_path(data_dir, name) for name in table_names)
    return apply_corrections(
        spark, *input_paths, new_scratch_path(spark, "corrections")
    ).drop("window_end")


JOB_APPLY_CORRECTIONS_SQL = f"""
    WITH merged AS ({MERGE_TRANSACTIONS_SQL}),
    changed AS (SELECT {sql.PAYMENT_FIELDS} FROM merged WHERE merge_action <> 'kept'),
    versions AS (FROM changed UNION ALL FROM transactions SEMI JOIN changed USING (event_id))
    SELECT touched.window_start, touched.user_id, now.total_spend, now.transaction_count,
           now.avg_amount, now.fraud_probability, was.fraud_probability AS previous_probability,
           CASE sign(coalesce(now.prediction, 0) - coalesce(was.prediction, 0))
               WHEN 1 THEN 'raised' WHEN -1 THEN 'withdrawn' ELSE 'unchanged' END AS alert_change
    FROM {sql.scoring_windows("versions")} AS touched
    LEFT JOIN {sql.scored(sql.scoring_windows("merged"))} AS now
        ON touched.window_start = now.window_start
        AND touched.user_id IS NOT DISTINCT FROM now.user_id
    LEFT JOIN {sql.scored(sql.scoring_windows("transactions"))} AS was
        ON touched.window_start = was.window_start
        AND touched.user_id IS NOT DISTINCT FROM was.user_id"""


def job_features_train_score(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Train on the topic's features and score the topic; return no rows if no model can be fit."""
    topic_path = get_table_path(data_dir, "transaction_events")
    run_dir = new_scratch_path(spark, "end-to-end")
    return rows_if_trainable(
        spark,
        lambda: end_to_end.features_train_score(
            spark, topic_path, f"{run_dir}/predictions", run_dir
        ),
    ).select(*_SCORE_COLUMNS)


def job_live_topics(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Replay recorded messages after the live streams subscribe and return their predictions.

    Directories simulate the broker's topics. To use a real broker, pass `kafka://` URIs to
    `start_live_streams`.
    """
    batches = Deliveries(load(spark, data_dir, "transaction_events"), lit("all"))
    model_path = get_table_path(data_dir, "fraud_models")
    run_dir = new_scratch_path(spark, "live")
    stream_args = (
        batches.inbox,
        f"{run_dir}/store",
        model_path,
        f"{run_dir}/predictions",
        f"{run_dir}/checkpoints",
    )
    read_options = Intake("latest", drain=True)
    # Write the messages while the streams are stopped, so they see all of them at once on any storage.
    await_all(*end_to_end.start_live_streams(spark, *stream_args, intake=read_options))
    batches.deliver("all")
    await_all(*end_to_end.start_live_streams(spark, *stream_args, intake=read_options))
    return read_predictions(spark, f"{run_dir}/predictions")


JOB_LIVE_TOPICS_SQL = f"SELECT * EXCLUDE (window_start) FROM ({JOB_SCORING_STREAM_SQL})"


def stream_online_model_update(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Score the topic with a running stream while its model is updated online from reviews.

    Daily payment batches are interleaved with weekly review batches. Each row records the model
    version that was current when its window closed.
    """
    store_path = get_table_path(data_dir, "feature_store")
    model_path = get_table_path(data_dir, "fraud_models")
    review_week = utc_day(window_start(col("reviewed_at"), timedelta(weeks=1)))
    review_batches = Deliveries(load(spark, data_dir, "window_reviews"), review_week)
    payment_batches = Deliveries.by_day(load(spark, data_dir, "transaction_events"))
    registry_path = new_scratch_path(spark, "models")
    paths = _make_scorer_paths(spark)

    training_query = start_model_updates(
        spark,
        review_batches.inbox,
        store_path,
        model_path,
        registry_path,
        new_scratch_path(spark, "learning"),
    )
    with running(training_query):
        scoring_query = streams.start_scoring_stream(
            spark,
            payment_batches.inbox,
            registry_path,
            **paths,
            intake=CATCH_UP,
            follow_model=True,
        )
        with running(scoring_query):
            feed_round_robin(
                (payment_batches, scoring_query), (review_batches, training_query)
            )
    return (
        streams.open_score_table(spark, paths["scores"])
        .read()
        .select(*_SCORE_COLUMNS, "model_version")
    )


def _make_scorer_paths(spark: SparkSession) -> dict[str, str]:
    run_dir = new_scratch_path(spark, "scoring")
    return {
        name: f"{run_dir}/{name}"
        for name in ("output", "checkpoint", "scores", "metrics")
    }
