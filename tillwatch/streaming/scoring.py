"""Streaming jobs that apply a saved fraud model to payment windows as they close."""

import functools
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.defaults import (
    ALLOWED_LATENESS,
    FEATURE_WINDOW,
    PREDICTION_TOPIC,
    SCORING_WINDOW,
)
from tillwatch.errors import TillwatchError
from tillwatch.functions.fraud import has_usable_features, is_flagged
from tillwatch.functions.times import add_duration, window_start
from tillwatch.models.scoring import FraudModel, score
from tillwatch.models.store import load_model
from tillwatch.operators import features
from tillwatch.operators.keyed import join_lookup
from tillwatch.operators.messages import encode_json, project_predictions
from tillwatch.operators.predictions import compute_prediction_stats
from tillwatch.session import apply_default_settings
from tillwatch.sources.files import create_empty_df, coalesce_for_write
from tillwatch.sources.tables import BatchTable
from tillwatch.sources.topics import LIVE, Intake, open_topic
from tillwatch.sources.workspace import materialize
from tillwatch.streaming.ledger import (
    Ledger,
    arrivals,
    multiplex_streams,
    demultiplex_batch,
    with_arrival_time,
)
from tillwatch.streaming.metrics import (
    MetricsTable,
    compute_batch_metrics,
    with_count_markers,
)
from tillwatch.streaming.runner import StreamJob, build_window_settings

# Windows close only at this interval, so more frequent triggers would have nothing more to emit.
SCORING_READ_OPTIONS = Intake(interval=SCORING_WINDOW)

# Sliding windows are stored as sessions that never merge, so a pre-shuffle sort has no benefit.
_NO_LOCAL_MERGE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "false"
}

_TRACED_PAYMENT = schemas.schema(
    schemas.MESSAGE_POSITION, schemas.TRANSACTION, window_start=schemas.TIMESTAMP
)

FLAGGED_PAYMENT = schemas.schema(_TRACED_PAYMENT, fraud_probability=schemas.DOUBLE)


def open_score_table(spark: SparkSession, path: str) -> BatchTable:
    """Open a scoring stream's table of scored windows, with their bounds and model versions."""
    return BatchTable(spark, path, schemas.SCORED_WINDOW)


def open_flagged_payment_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the table of payments written by `start_flagged_payment_stream`."""
    return BatchTable(spark, path, FLAGGED_PAYMENT)


def start_scoring_stream(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
    window: timedelta = SCORING_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    scores: str | None = None,
    metrics: str | None = None,
    count_messages: bool = False,
    follow_model: bool = False,
) -> StreamingQuery:
    """Score each user's closed windows and publish the predictions to the `output` topic.

    The model is loaded once at startup. With `follow_model`, each micro-batch uses the latest
    registry version instead. Messages omit window bounds; set `scores` to write a table that
    includes them. Windows without a finite total are counted in `metrics` and skipped.
    """
    job = StreamJob(spark, "scoring", checkpoint, intake, build_window_settings(window))
    fraud_model = load_model(spark, model)
    sink = PredictionSink(spark, output, scores, metrics or f"{checkpoint}/metrics")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.score(
            batch_df,
            lambda: load_model(spark, model) if follow_model else fraud_model,
            batch_id,
        )

    records_df = job.records(source)
    payments_df = job.parsed(records_df)
    windows_df = features.aggregate_with_watermark(
        payments_df, features.scoring_features, window, lateness
    )
    stream_df = (
        with_count_markers(windows_df, records_df) if count_messages else windows_df
    )
    return job.for_each_batch(stream_df, process_batch, sink.outputs)


def flush_open_windows(
    spark: SparkSession,
    checkpoint: str,
    model: str,
    output: str,
    *,
    window: timedelta = SCORING_WINDOW,
    scores: str | None = None,
    metrics: str | None = None,
) -> DataFrame:
    """Permanently retire a stopped scoring stream, scoring and publishing its open windows.

    The windows are read from the checkpointed state, so the source topic is not needed. They form
    the stream's final micro-batch, which a second flush does not duplicate, and the stream can no
    longer be resumed. Returns the scored windows.
    """
    job = StreamJob(spark, "scoring", checkpoint, LIVE, build_window_settings(window))
    fraud_model = load_model(spark, model)
    sink = PredictionSink(spark, output, scores, metrics or f"{checkpoint}/metrics")
    state_df, batch_id = job.retire(sink.outputs)
    windows_df = create_empty_df(spark, schemas.FEATURE_ROW)
    if state_df is not None:
        time_shift = features.get_event_time_shift(window)
        bounds = (
            add_duration(col("key.window")[bound], -time_shift)
            for bound in ("start", "end")
        )
        totals_df = state_df.select(*bounds, "key.user_id", "value.sum", "value.count")
        renamed_df = totals_df.toDF(*schemas.WINDOW.names, *schemas.USER_SPEND.names)
        windows_df = materialize(features.with_mean_per_row(renamed_df), "open-windows")
    sink.score(windows_df, lambda: fraud_model, batch_id)
    return score(windows_df, fraud_model)


def start_sliding_scoring_stream(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = SCORING_READ_OPTIONS,
    window: timedelta = FEATURE_WINDOW,
    slide: timedelta = SCORING_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    scores: str | None = None,
    metrics: str | None = None,
) -> StreamingQuery:
    """Every `slide`, score each user's trailing `window` and publish the flagged windows.

    This gives the model the same features it was trained on. Since the windows overlap, their
    messages include `window_start` and `window_end`. A payment is dropped as late from all windows
    once the `slide` interval containing it has closed.
    """
    if window % slide:
        raise TillwatchError("The window must be a multiple of the slide.")
    job = StreamJob(
        spark,
        "sliding score",
        checkpoint,
        intake,
        build_window_settings(window, slide=slide),
    )
    metrics = metrics or f"{checkpoint}/metrics"
    sink = PredictionSink(spark, output, scores, metrics, keep_window=True)
    aggregate_fn = functools.partial(features.sliding_features, slide=slide)
    windows_df = features.aggregate_with_watermark(
        job.transactions(source), aggregate_fn, window, lateness
    )
    flagged_df = score(windows_df, load_model(spark, model)).where(is_flagged())
    applied_settings = apply_default_settings(spark, _NO_LOCAL_MERGE)
    try:
        return job.for_each_batch(flagged_df, sink.emit, sink.outputs)
    finally:
        for name in applied_settings:
            spark.conf.unset(name)


def start_flagged_payment_stream(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = SCORING_READ_OPTIONS,
    window: timedelta = SCORING_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """When a closed window is flagged as fraud, append its payments to a table for investigators.

    Spark's state holds only the window aggregates. The payments go to a `Ledger` in
    `<checkpoint>/payments`, and are read back only when a window is flagged.
    """
    job = StreamJob(
        spark, "flagged payment", checkpoint, intake, build_window_settings(window)
    )
    buffer = Ledger(spark, f"{checkpoint}/payments", _TRACED_PAYMENT)
    fraud_model = load_model(spark, model)
    table = open_flagged_payment_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_payments_df, flagged_df = demultiplex_batch(batch_df)
        arrival, fraud_count = batch_df.agg(
            F.max("payment.arrival"), count("flagged")
        ).first()
        if arrival:
            buffer.append(new_payments_df, arrival)
        if fraud_count:
            table.append(
                join_lookup(buffer.behind(flagged_df), flagged_df, schemas.WINDOW_KEY),
                batch_id,
            )

    payments_df = with_arrival_time(
        job.parsed(job.messages(source)).where(col("event_time").isNotNull())
    )
    aggregate_fn = functools.partial(features.scoring_features, arrivals=arrivals())
    windows_df = features.aggregate_with_watermark(
        payments_df, aggregate_fn, window, lateness
    )
    stream_df = multiplex_streams(
        payment=payments_df.withColumn(
            "window_start", window_start(col("event_time"), window)
        ),
        flagged=score(windows_df, fraud_model).where(is_flagged()),
    )
    return job.for_each_batch(stream_df, process_batch, [output])


class PredictionSink:
    """Publishes a micro-batch's scored windows, if any, and always records its metrics."""

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        scores: str | None,
        metrics: str,
        keep_window: bool = False,
    ):
        self.topic = open_topic(topic, PREDICTION_TOPIC)
        self.scores = open_score_table(spark, scores) if scores else None
        self.metrics = MetricsTable(spark, metrics)
        self.keep_window = keep_window
        self.outputs = [topic, scores, metrics]

    def score(
        self, batch_df: DataFrame, model: Callable[[], FraudModel], batch_id: int
    ) -> None:
        """Score and emit closed windows. The model is fetched only if a window is scorable."""
        scorable_count = count_if(has_usable_features())
        windows_df, batch_metrics = compute_batch_metrics(
            batch_df,
            scorable=scorable_count,
            windows_unscored=count("window_start") - scorable_count,
        )
        scored = score(windows_df, model()) if batch_metrics.pop("scorable") else None
        self.emit(scored, batch_id, **batch_metrics)

    def emit(
        self, scored: DataFrame | None, batch_id: int, **batch_metrics: int
    ) -> None:
        """Write and publish scored windows, and record their counts along with `batch_metrics`."""
        if self.scores and self.scores.has_batch(batch_id):
            # A retry reuses the stored predictions, even if the model has changed since.
            scored = self.scores.read_batch(batch_id)
        row_count, fraud_count = (
            (0, 0) if scored is None else compute_prediction_stats(scored).first()
        )
        if row_count:
            scored = coalesce_for_write(scored, row_count)
            if self.scores:
                self.scores.append(scored, batch_id)
            self.topic.publish(
                encode_json(project_predictions(scored, self.keep_window)), batch_id
            )
        self.metrics.record(
            batch_id,
            **batch_metrics,
            records_ingested=row_count,
            frauds_detected=fraud_count,
        )
