"""Streaming jobs that alert immediately on suspicious payments and once per predicted incident."""

import functools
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
    SPEND_THRESHOLD,
)
from tillwatch.functions import times
from tillwatch.operators.cleaning import filter_valid_payments
from tillwatch.operators.features import scoring_features, aggregate_with_watermark
from tillwatch.operators.habits import (
    USER_ATTRIBUTE_SCHEMA,
    find_first_seen_attributes,
    extract_user_attributes,
    get_unfamiliar_payments,
)
from tillwatch.operators.keyed import filter_by_keys, join_lookup
from tillwatch.operators.messages import parse_predictions, parse_transactions
from tillwatch.operators.predictions import CASE_GAP, build_alert_cases
from tillwatch.operators.signals import (
    filter_above_baseline,
    compute_spend_baselines,
    threshold_crossings,
)
from tillwatch.sources.files import coalesce_for_write
from tillwatch.sources.tables import BatchTable, read_table
from tillwatch.sources.topics import LIVE, Intake
from tillwatch.sources.workspace import materialize
from tillwatch.streaming.ledger import (
    Ledger,
    arrivals,
    multiplex_streams,
    demultiplex_batch,
    with_arrival_time,
)
from tillwatch.streaming.runner import StreamJob, cached, build_window_settings

EARLY_ALERT = schemas.schema(
    window_start=schemas.TIMESTAMP,
    user_id=schemas.STRING,
    crossed_at=schemas.TIMESTAMP,
    spend_at_alert=schemas.DOUBLE,
    count_at_alert=schemas.LONG,
)

BASELINE_ALERT = schemas.schema(
    schemas.ENVELOPE,
    schemas.TRANSACTION,
    baseline_mean=schemas.DOUBLE,
    baseline_stddev=schemas.DOUBLE,
    z_score=schemas.DOUBLE,
)

UNFAMILIAR_PAYMENT = schemas.schema(
    schemas.MESSAGE_POSITION,
    event_id=schemas.STRING,
    user_id=schemas.STRING,
    device=schemas.STRING,
    location=schemas.STRING,
    new_device=schemas.BOOLEAN,
    new_location=schemas.BOOLEAN,
)

_WINDOW_KEY = schemas.schema(window_start=schemas.TIMESTAMP, user_id=schemas.STRING)
_TIMED_AMOUNT = schemas.schema(
    _WINDOW_KEY, event_time=schemas.TIMESTAMP, amount=schemas.DOUBLE
)


def open_early_alert_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the alert table written by `start_early_alerts`."""
    return BatchTable(spark, path, EARLY_ALERT)


def start_early_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
    threshold: float = SPEND_THRESHOLD,
    window: timedelta = FEATURE_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Alert once per user and window, in the micro-batch where spend first exceeds the threshold.

    Spark's state store holds each open window's running total. Finding the exact crossing time
    requires the individual payments, which are written to a `Ledger` in
    `<checkpoint>/payments` and read back only when a window crosses the threshold.
    """
    job = StreamJob(
        spark, "threshold alert", checkpoint, intake, build_window_settings(window)
    )
    payment_buffer = Ledger(spark, f"{checkpoint}/payments", _TIMED_AMOUNT)
    alerted_buffer = Ledger(spark, f"{checkpoint}/alerted", _WINDOW_KEY)
    alert_table = open_early_alert_table(spark, output)
    key_cols = schemas.WINDOW_KEY

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_payments_df, breaches_df = demultiplex_batch(batch_df)
        arrival_time, breach_count = batch_df.agg(
            F.max("payment.arrival"), count("above")
        ).first()
        if arrival_time:
            payment_buffer.append(new_payments_df, arrival_time)
        if not breach_count:
            return
        with cached(
            join_lookup(
                breaches_df,
                alerted_buffer.behind(breaches_df, arrival_time),
                key_cols,
                "left_anti",
            )
        ) as pending_df:
            if pending_df.count():
                window_payments_df = filter_by_keys(
                    payment_buffer.behind(pending_df), pending_df, key_cols
                )
                alert_table.append(
                    threshold_crossings(window_payments_df, threshold), batch_id
                )
                alerted_buffer.append(alert_table.read_batch(batch_id), arrival_time)

    valid_df = filter_valid_payments(job.transactions(source))
    payments_df = with_arrival_time(valid_df.select("user_id", "amount", "event_time"))
    aggregate_fn = functools.partial(scoring_features, arrivals=arrivals())
    updated_totals_df = aggregate_with_watermark(
        payments_df, aggregate_fn, window, lateness
    )
    window_start = times.window_start(col("event_time"), window)
    stream_df = multiplex_streams(
        payment=payments_df.withColumn("window_start", window_start),
        above=updated_totals_df.where(col("total_spend") > threshold).select(
            *key_cols, "arrivals"
        ),
    )
    return job.for_each_batch(stream_df, process_batch, [output], mode="update")


def open_unfamiliar_payment_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the alert table written by `start_unfamiliar_payment_alerts`."""
    return BatchTable(spark, path, UNFAMILIAR_PAYMENT)


def start_unfamiliar_payment_alerts(
    spark: SparkSession,
    source: str,
    history: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
) -> StreamingQuery:
    """Append an alert for each payment from a device or location that is new for a known user.

    A user's known devices and locations come from the `history` archive, read once at startup,
    and from their earlier messages. Newly seen values are stored in `<checkpoint>/habits` and
    never expire.
    """
    job = StreamJob(spark, "unfamiliar payment", checkpoint, intake)
    historical_df = materialize(
        extract_user_attributes(read_table(spark, history, schemas.TRANSACTION)),
        "habits",
    )
    attribute_table = job.journal("habits", USER_ATTRIBUTE_SCHEMA)
    alert_table = open_unfamiliar_payment_table(spark, output)

    def process_batch(payments_df: DataFrame, batch_id: int) -> None:
        # A retry must not treat attributes written by its first attempt as already known.
        previous_df = (
            attribute_table.read().where(col("batch_id") < batch_id).drop("batch_id")
        )
        known_df = filter_by_keys(
            historical_df.unionByName(previous_df), payments_df, ["user_id"]
        )
        with cached(find_first_seen_attributes(payments_df, known_df)) as first_seen_df:
            new_count, unfamiliar_count = first_seen_df.agg(
                count("*"), count_if("is_unfamiliar")
            ).first()
            if unfamiliar_count:
                alert_table.append(get_unfamiliar_payments(first_seen_df), batch_id)
            if new_count:
                attribute_table.append(
                    coalesce_for_write(first_seen_df, new_count), batch_id
                )

    return job.for_each_batch(
        parse_transactions(job.topic(source)), process_batch, [output]
    )


def start_baseline_alerts(
    spark: SparkSession,
    source: str,
    history: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
    cutoff: float = 3.0,
) -> StreamingQuery:
    """Append an alert for each payment far above the user's spend baseline.

    `cutoff` is the z-score threshold. Baselines are computed from the `history` archive once at
    startup, so micro-batches never read the archive.
    """
    job = StreamJob(spark, "baseline alert", checkpoint, intake)
    history_df = read_table(spark, history, schemas.TRANSACTION)
    baselines_df = materialize(compute_spend_baselines(history_df), "baselines")
    payments_df = parse_transactions(job.messages(source))
    return job.append_to(
        output, filter_above_baseline(payments_df, baselines_df, cutoff)
    )


def start_alert_cases(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
    gap: timedelta = CASE_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append one case per incident in the predictions topic, once its alerts have stopped.

    All messages advance the watermark, so a case closes even if no further fraud is predicted.
    """
    job = StreamJob(spark, "alert case", checkpoint, intake)
    messages_df = job.messages(source, PREDICTION_TOPIC)
    watermarked_df = messages_df.withWatermark("received_at", times.interval(lateness))
    return job.append_to(
        output, build_alert_cases(parse_predictions(watermarked_df), gap)
    )
