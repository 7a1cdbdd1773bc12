"""Aggregate model predictions into cases, rankings and breakdowns for investigators."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    session_window,
)

from tillwatch import schemas
from tillwatch.defaults import SCORING_WINDOW
from tillwatch.functions import times
from tillwatch.functions.amounts import sum_if
from tillwatch.functions.fraud import is_flagged
from tillwatch.functions.text import normalized_name
from tillwatch.operators.cleaning import filter_valid_payments
from tillwatch.operators.keyed import join_lookup, alias_columns
from tillwatch.operators.messages import parse_predictions
from tillwatch.operators.runs import sessionize_by_user
from tillwatch.operators.spend import get_top_n
from tillwatch.schemas import WINDOW_KEY

# Maximum gap between consecutive alerts in the same case.
CASE_GAP = timedelta(minutes=30)

ALERT_CASE_SCHEMA = schemas.schema(
    user_id=schemas.STRING,
    opened_at=schemas.TIMESTAMP,
    last_alert_at=schemas.TIMESTAMP,
    alert_count=schemas.LONG,
    peak_spend=schemas.DOUBLE,
    peak_probability=schemas.DOUBLE,
)


def compute_prediction_stats(scored: DataFrame) -> DataFrame:
    """Return a single row with the total and fraud prediction counts."""
    return scored.agg(
        count("*").alias("prediction_count"),
        count_if(is_flagged()).alias("fraud_count"),
    )


def build_alert_cases(predictions: DataFrame, gap: timedelta = CASE_GAP) -> DataFrame:
    """Sessionize each non-null user's fraud predictions into cases, with session timeout `gap`.

    Streaming input needs a watermark on `received_at`; each case is emitted once it closes.
    """
    alerts = predictions.where(is_flagged() & col("user_id").isNotNull())
    max_aggs = {"total_spend": F.max, "fraud_probability": F.max}
    time_col = "received_at"
    if predictions.isStreaming:
        sessions = alerts.groupBy(
            "user_id", session_window(time_col, times.interval(gap))
        )
        session_aggs = F.min(time_col), F.max(time_col), count("*")
        cases = sessions.agg(*session_aggs, *map(F.max, max_aggs)).drop(
            "session_window"
        )
    else:
        cases = sessionize_by_user(alerts, time_col, gap, **max_aggs)
    return cases.toDF(*ALERT_CASE_SCHEMA.names)


def riskiest_users(messages: DataFrame, limit: int = 100) -> DataFrame:
    """Return the users with the most fraud predictions, deduplicating republished messages."""
    predictions = parse_predictions(messages.select("value").distinct())
    flagged_users = (
        predictions.dropna(subset=["user_id", "prediction"])
        .groupBy("user_id")
        .agg(
            count_if(is_flagged()).alias("fraud_count"),
            count("*").alias("prediction_count"),
            F.max("fraud_probability").alias("peak_probability"),
        )
        .where(col("fraud_count") > 0)
    )
    order_cols = [
        desc("fraud_count"),
        desc_nulls_last("peak_probability"),
        asc("user_id"),
    ]
    return get_top_n(flagged_users, limit, order_cols, "risk_rank")


def with_fraud_flags(
    transactions: DataFrame,
    scored: DataFrame,
    window_duration: timedelta = SCORING_WINDOW,
) -> DataFrame:
    """Add `window_start`, plus `prediction` and `fraud_probability` for flagged windows.

    The latter two are null for other payments, since only the few flagged windows are joined.
    """
    flagged = scored.where(is_flagged()).select(
        *WINDOW_KEY, "prediction", "fraud_probability"
    )
    start = times.window_start(col("event_time"), window_duration)
    return join_lookup(
        transactions.withColumn("window_start", start), flagged, WINDOW_KEY, "left"
    )


def fraud_by_device_location(
    transactions: DataFrame,
    scored: DataFrame,
    window_duration: timedelta = SCORING_WINDOW,
) -> DataFrame:
    """Aggregate valid and flagged payments by device and location. Nulls mark subtotal rows.

    A payment is flagged if `scored` predicts fraud for its user and window of `window_duration`.
    """
    measures = {
        "transaction_count": count("*"),
        "total_spend": F.sum("amount"),
        "flagged_count": count_if(is_flagged()),
        "flagged_spend": sum_if(is_flagged(), col("amount")),
    }
    dimensions = {
        name: coalesce(normalized_name(col(name)), lit("unknown"))
        for name in ("device", "location")
    }
    # Pre-aggregate on the raw names so normalization and the cube run per group, not per payment.
    return (
        with_fraud_flags(filter_valid_payments(transactions), scored, window_duration)
        .groupBy(*dimensions)
        .agg(*alias_columns(measures))
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
