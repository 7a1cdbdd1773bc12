"""Streaming jobs that compute and store spend features from payments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.defaults import ALLOWED_LATENESS, FEATURE_WINDOW
from tillwatch.functions import times
from tillwatch.functions.amounts import mean_or_zero
from tillwatch.operators import features
from tillwatch.operators.cleaning import filter_valid_payments
from tillwatch.sources.files import coalesce_for_write
from tillwatch.sources.tables import BatchTable, KeyedTable
from tillwatch.sources.topics import LIVE, Intake
from tillwatch.streaming.metrics import (
    MetricsTable,
    compute_batch_metrics,
    with_count_markers,
)
from tillwatch.streaming.runner import StreamJob, build_window_settings

SESSION = schemas.schema(
    schemas.schema(
        user_id=schemas.STRING,
        first_time=schemas.TIMESTAMP,
        last_time=schemas.TIMESTAMP,
    ),
    schemas.FEATURE_VALUES,
)

REVISED_FEATURE_ROW = schemas.schema(
    schemas.FEATURE_ROW,
    known_amounts=schemas.LONG,
    deliveries=schemas.LONG,
    window_day=schemas.DATE,
)


def feature_store(spark: SparkSession, path: str) -> BatchTable:
    """Open the append-only feature store, where each batch is partitioned by `window_day`."""
    return BatchTable(spark, path, schemas.FEATURE_ROW, dated_by="window_start")


def open_revised_feature_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the feature store maintained by `start_revising_feature_stream`."""
    return KeyedTable(
        spark, path, REVISED_FEATURE_ROW, schemas.WINDOW_KEY, "window_day"
    )


def start_feature_stream(
    spark: SparkSession,
    source: str,
    store: str | BatchTable,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
    window: timedelta = FEATURE_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    metrics: str | None = None,
    count_messages: bool = False,
) -> StreamingQuery:
    """Append each user's spend features to the feature store as their windows close.

    Late messages for a closed window are dropped. Every micro-batch records its output row count
    and mean spend in `metrics`, which defaults to `<checkpoint>/metrics`. If `count_messages` is
    True, it also records its input message count.
    """
    job = StreamJob(spark, "feature", checkpoint, intake, build_window_settings(window))
    records_df = job.records(source)
    payments_df = job.parsed(records_df)
    features_df = features.aggregate_with_watermark(
        payments_df, features.window_features, window, lateness
    )
    stream_df = (
        with_count_markers(features_df, records_df) if count_messages else features_df
    )
    sink = _FeatureSink(spark, store, metrics or f"{checkpoint}/metrics")
    return job.for_each_batch(stream_df, sink, sink.outputs)


def start_deduplicated_feature_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
    window: timedelta = FEATURE_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    metrics: str | None = None,
) -> StreamingQuery:
    """Append features computed from valid, deduplicated payments to a feature store.

    Each payment is kept in state until its window closes, including across restarts.
    """
    job = StreamJob(
        spark, "deduplicated feature", checkpoint, intake, build_window_settings(window)
    )
    payments_df = filter_valid_payments(job.transactions(source))
    payment_copies_df = features.aggregate_with_watermark(
        payments_df, features.payment_copies, window, lateness
    )
    sink = _FeatureSink(spark, store, metrics or f"{checkpoint}/metrics")
    # A window's payments are all emitted in the same batch, so the final aggregation is stateless.
    return job.for_each_batch(
        payment_copies_df, sink, sink.outputs, prepare=features.features_without_resends
    )


def start_session_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
    gap: timedelta = features.SESSION_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Sessionize each user's valid payments and append a session's features once it closes."""
    job = StreamJob(spark, "session", checkpoint, intake, build_window_settings(gap))
    payments_df = filter_valid_payments(job.transactions(source))
    sessions_df = features.aggregate_with_watermark(
        payments_df, features.session_features, gap, lateness
    )
    return job.append_to(output, sessions_df)


def start_revising_feature_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
    window: timedelta = FEATURE_WINDOW,
) -> StreamingQuery:
    """Upsert window features into a feature store, so that late payments are never dropped.

    The store itself holds the state: a micro-batch reads only the affected day partitions and
    writes only the changed windows. `deliveries` counts the micro-batches that added to a window.
    """
    job = StreamJob(spark, "revised feature", checkpoint, intake, {"window": window})
    table = open_revised_feature_store(spark, store)
    aggregations = features.merge_partial_aggregates()
    aggregations |= {
        "window_end": F.max("window_end"),
        "deliveries": F.sum("deliveries"),
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        totals_df = batch_df.groupBy(
            times.tumbling_window(col("event_time"), window), "user_id"
        ).agg(*features.partial_aggregates(), lit(1).alias("deliveries"))
        window_day = times.utc_day(col("window_start"))
        return features.flatten_window(totals_df).withColumn("window_day", window_day)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not updates_df.isEmpty():
            table.upsert(table.combined_with(updates_df, aggregations), batch_id)

    transactions_df = job.transactions(source).select("user_id", "amount", "event_time")
    return job.for_each_batch(
        transactions_df, upsert_batch, [store], prepare=aggregate_batch
    )


class _FeatureSink:
    """Sink that writes a micro-batch's closed windows, if any, and always records its metrics."""

    def __init__(self, spark: SparkSession, store: str | BatchTable, metrics: str):
        self.store = feature_store(spark, store) if isinstance(store, str) else store
        self.metrics = MetricsTable(spark, metrics)
        self.outputs = [self.store.path, metrics]

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        features_df, batch_metrics = compute_batch_metrics(
            rows,
            records_ingested=count("window_start"),
            avg_total_spend=mean_or_zero(col("total_spend")),
            avg_total_spend_weight=count("total_spend"),
        )
        if row_count := batch_metrics["records_ingested"]:
            self.store.append(coalesce_for_write(features_df, row_count), batch_id)
        self.metrics.record(batch_id, **batch_metrics)
