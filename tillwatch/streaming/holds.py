"""Streaming job that scores payments for fraud and holds flagged users' subsequent payments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.defaults import ALLOWED_LATENESS, SCORING_WINDOW
from tillwatch.functions import times
from tillwatch.functions.fraud import is_flagged
from tillwatch.models.scoring import score
from tillwatch.models.store import load_model
from tillwatch.operators.features import scoring_features, aggregate_with_watermark
from tillwatch.operators.holds import held_payments, hold_periods
from tillwatch.operators.keyed import days_in
from tillwatch.sources import storage
from tillwatch.sources.files import coalesce_for_write
from tillwatch.sources.tables import BatchTable, KeyedTable
from tillwatch.sources.topics import Intake
from tillwatch.streaming.ledger import multiplex_streams, demultiplex_batch
from tillwatch.streaming.runner import StreamJob, cached, build_window_settings
from tillwatch.streaming.scoring import SCORING_READ_OPTIONS, PredictionSink

_PAYMENT = schemas.schema(
    schemas.MESSAGE_POSITION,
    event_id=schemas.STRING,
    user_id=schemas.STRING,
    amount=schemas.DOUBLE,
    event_time=schemas.TIMESTAMP,
)

HELD_PAYMENT = schemas.schema(
    _PAYMENT,
    alert_count=schemas.LONG,
    alert_window_start=schemas.TIMESTAMP,
    fraud_probability=schemas.DOUBLE,
)

_ALERT = schemas.schema(
    window_start=schemas.TIMESTAMP,
    user_id=schemas.STRING,
    fraud_probability=schemas.DOUBLE,
    hold_start=schemas.TIMESTAMP,
)


def open_held_payment_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of payments held by `start_payment_holds`, with one row per message."""
    return KeyedTable(spark, path, HELD_PAYMENT, schemas.MESSAGE_POSITION.names)


def start_payment_holds(
    spark: SparkSession,
    source: str,
    model: str,
    predictions: str,
    output: str,
    checkpoint: str,
    *,
    hold: timedelta = times.DAY,
    intake: Intake = SCORING_READ_OPTIONS,
    window: timedelta = SCORING_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Publish predictions like the scoring stream, and hold flagged users' payments for `hold`.

    A hold starts when its window can close, `lateness` after the window ends. Any payment in the
    hold period advances the watermark enough to close that window, so the alert is available at
    most one micro-batch after the payment. Payments are therefore checked on arrival, and again
    if the next micro-batch produces alerts.
    """
    job = StreamJob(
        spark,
        "payment hold",
        checkpoint,
        intake,
        build_window_settings(window, hold=hold),
    )
    fraud_model = load_model(spark, model)
    held_table = open_held_payment_table(spark, output)
    sink = PredictionSink(spark, predictions, None, f"{checkpoint}/metrics")
    payment_table = BatchTable(spark, f"{checkpoint}/payments", _PAYMENT)
    alert_table = job.journal("alerts", _ALERT, dated_by="window_start")
    event_time = col("event_time")
    hold_start = times.add_duration(col("window_end"), lateness)
    latest_start = times.add_duration(event_time, -(window + lateness))
    alert_days = sequence(
        *map(times.utc_day, (times.add_duration(latest_start, -hold), latest_start))
    )
    # Cache the previous micro-batch's alert days. A restart recomputes them from stored payments.
    alert_days_by_batch: dict[int, list] = {}

    def collect_alert_days(payments_df: DataFrame) -> list:
        return days_in(payments_df.select(explode(alert_days).alias("day")), "day")

    def write_alerts(windows_df: DataFrame, batch_id: int) -> int:
        flagged_df = score(windows_df, fraud_model).where(
            is_flagged() & col("user_id").isNotNull()
        )
        with cached(
            flagged_df.withColumn("hold_start", hold_start).select(*_ALERT.names)
        ) as alerts_df:
            if count := alerts_df.count():
                alert_table.append(coalesce_for_write(alerts_df, count), batch_id)
        return count

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments_df, windows_df = demultiplex_batch(batch_df)
        sink.score(windows_df, lambda: fraud_model, batch_id)
        previous_days = alert_days_by_batch.pop(batch_id - 1, None)
        days = alert_days_by_batch[batch_id] = collect_alert_days(payments_df)
        if days:
            payment_table.append(payments_df, batch_id)
        if write_alerts(windows_df, batch_id):
            previous_df = payment_table.read_batch(batch_id - 1)
            payments_df = payments_df.unionByName(previous_df)
            days = sorted({*days, *(previous_days or collect_alert_days(previous_df))})
        if not (days and storage.exists(spark, alert_table.path)):
            return
        periods_df = hold_periods(alert_table.read_days(days), hold)
        with cached(held_payments(payments_df, periods_df)) as held_df:
            if count := held_df.count():
                held_table.upsert(coalesce_for_write(held_df, count), batch_id)

    parsed_df = job.parsed(job.topic(source))
    stream_df = multiplex_streams(
        payment=parsed_df.select(*_PAYMENT.names).dropna(
            subset=["user_id", "event_time"]
        ),
        closed=aggregate_with_watermark(parsed_df, scoring_features, window, lateness),
    )
    return job.for_each_batch(stream_df, process_batch, [*sink.outputs, output])
