"""Streaming jobs that archive a topic to a table with exactly-once semantics."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.defaults import PREDICTION_TOPIC
from tillwatch.functions.times import utc_day
from tillwatch.operators.messages import (
    dead_letters,
    parse_predictions,
    parse_transactions,
)
from tillwatch.sources.topics import LIVE, Intake
from tillwatch.streaming.runner import StreamJob

ARCHIVED_PAYMENT = schemas.schema(
    schemas.ENVELOPE, schemas.TRANSACTION, event_day=schemas.DATE
)

ARCHIVED_PREDICTION = schemas.schema(
    schemas.ENVELOPE,
    schemas.USER_FEATURES,
    prediction=schemas.DOUBLE,
    fraud_probability=schemas.DOUBLE,
)


def start_payment_archive(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE
) -> StreamingQuery:
    """Archive every payment message as a typed row, partitioned by `event_day`.

    Late, duplicate and malformed messages are all retained.
    """
    job = StreamJob(spark, "payment archive", checkpoint, intake)
    payments_df = parse_transactions(job.messages(source))
    with_day_df = payments_df.withColumn("event_day", utc_day(col("event_time")))
    return job.append_to(output, with_day_df, "event_day")


def start_dead_letter_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE
) -> StreamingQuery:
    """Archive messages that other streams drop or miscount, with the raw payload and reason."""
    job = StreamJob(spark, "dead letter", checkpoint, intake)
    dead_letters_df = dead_letters(job.messages(source))
    return job.append_to(output, dead_letters_df)


def start_prediction_archive(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE
) -> StreamingQuery:
    """Archive every message from the predictions topic as a typed row."""
    job = StreamJob(spark, "prediction archive", checkpoint, intake)
    messages_df = job.messages(source, PREDICTION_TOPIC)
    return job.append_to(output, parse_predictions(messages_df))
