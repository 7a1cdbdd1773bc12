"""Spend features per user and time window. The window operators support batch and streaming.

Unless documented otherwise, rows with a null event time are ignored and all others are counted,
including duplicates and null, zero or negative amounts.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    session_window,
    struct,
    unix_micros,
    when,
    window_time,
)

from tillwatch import schemas
from tillwatch.defaults import (
    ALLOWED_LATENESS,
    FEATURE_WINDOW,
    SCORING_WINDOW,
    SPEND_THRESHOLD,
)
from tillwatch.functions import times
from tillwatch.functions.amounts import average_amount, is_finite, is_spend, sum_if
from tillwatch.functions.fraud import spend_label
from tillwatch.operators.cleaning import filter_valid_payments
from tillwatch.operators.keyed import alias_columns
from tillwatch.operators.spend import aggregate_spend

# Maximum gap between consecutive payments in a session.
SESSION_GAP = timedelta(minutes=5)

# Large enough to shift a timestamp in year 1 past the Unix epoch.
_MIN_EVENT_TIME_SHIFT = timedelta(days=730_000)

_ADDITIVE_COLUMNS = ("total_spend", "transaction_count", "known_amounts")


def spend_aggregates() -> list[Column]:
    """Return aggregate expressions for the three features. The mean ignores null amounts."""
    return [
        F.sum("amount").alias("total_spend"),
        F.count("*").alias("transaction_count"),
        avg("amount").alias("avg_amount"),
    ]


def partial_aggregates() -> list[Column]:
    """Return additive aggregates for part of a window, for use with `merge_partial_aggregates`."""
    total, count, _ = spend_aggregates()
    return [total, count, F.count("amount").alias("known_amounts")]


def merge_partial_aggregates() -> dict[str, Column]:
    """Return expressions that sum `partial_aggregates` results and derive the overall mean."""
    sums = {name: F.sum(name) for name in _ADDITIVE_COLUMNS}
    return sums | {
        "avg_amount": average_amount(sums["total_spend"], sums["known_amounts"])
    }


def with_mean_per_row(totals: DataFrame) -> DataFrame:
    """Add `avg_amount` as total spend divided by row count, so null amounts lower the mean."""
    mean = average_amount(col("total_spend"), col("transaction_count"))
    return totals.withColumn("avg_amount", mean)


def aggregate_with_watermark(
    payments: DataFrame,
    aggregate_fn: Callable[[DataFrame, timedelta], DataFrame],
    length: timedelta,
    watermark_delay: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Apply `aggregate_fn` to a stream, closing windows `watermark_delay` after they end.

    Spark's watermark starts at the Unix epoch and would drop earlier events as late. Event times
    are therefore shifted forward by a whole number of windows, then shifted back in the result.
    """
    shift = get_event_time_shift(length)
    shifted = payments.withColumn(
        "event_time", times.add_duration(col("event_time"), shift)
    )
    result = aggregate_fn(
        shifted.withWatermark("event_time", times.interval(watermark_delay)), length
    )
    timestamp_cols = (name for name, dtype in result.dtypes if dtype == "timestamp")
    return result.withColumns(
        {name: times.add_duration(col(name), -shift) for name in timestamp_cols}
    )


def get_event_time_shift(length: timedelta) -> timedelta:
    """Return how far timestamps in streaming state are shifted forward for this window length."""
    return -(-_MIN_EVENT_TIME_SHIFT // length) * length


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with leading `window_start` and `window_end` columns."""
    bounds = (
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    )
    return df.select(*bounds, "*").drop("window")


def window_features(
    transactions: DataFrame, length: timedelta = FEATURE_WINDOW
) -> DataFrame:
    """Compute training features per user and window; `avg_amount` ignores null amounts."""
    window = times.tumbling_window(col("event_time"), length)
    return flatten_window(
        transactions.groupBy(window, "user_id").agg(*spend_aggregates())
    )


def scoring_features(
    transactions: DataFrame, length: timedelta = SCORING_WINDOW, **measures: Column
) -> DataFrame:
    """Compute scoring features per user and window; null amounts lower `avg_amount`."""
    window = times.tumbling_window(col("event_time"), length)
    totals = aggregate_spend(transactions, window, "user_id", **measures)
    return flatten_window(with_mean_per_row(totals))


def sliding_features(
    transactions: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Compute training features over sliding windows. `length` must be a multiple of `slide`.

    Payments are pre-aggregated into panes of one slide, so only panes are replicated per window.

    Replicated panes differ only in their timestamps, so they compress well if the shuffle
    co-locates them. Streaming aggregations partition by time window but not by session window, so
    each window is aggregated as a session on its last instant, which closes exactly when the
    window would. Grouping by day as well spreads high-volume users across partitions.
    """
    pane = times.tumbling_window(col("event_time"), slide)
    panes = transactions.groupBy(pane, "user_id").agg(*partial_aggregates())
    window = F.window("window", times.interval(length), times.interval(slide))
    replicated = panes.withColumn("window", window).withColumn(
        "last_moment", window_time("window")
    )
    replicated = replicated.withColumn("day", times.utc_day(col("last_moment")))
    session = session_window("last_moment", times.interval(timedelta.resolution))
    totals = replicated.groupBy("user_id", "day", session).agg(
        *alias_columns(merge_partial_aggregates())
    )
    start = times.add_duration(col("session_window.end"), -length)
    windows = totals.withColumn(
        "window", col("session_window").withField("start", start)
    )
    return flatten_window(windows).select(*schemas.FEATURE_ROW.names)


def session_features(payments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute features per user and session window, with `gap` as the inactivity timeout."""
    session = session_window("event_time", times.interval(gap))
    time_bounds = F.min("event_time").alias("first_time"), F.max("event_time").alias(
        "last_time"
    )
    return (
        payments.groupBy("user_id", session)
        .agg(*time_bounds, *spend_aggregates())
        .drop("session_window")
    )


def payment_copies(
    payments: DataFrame, length: timedelta = FEATURE_WINDOW
) -> DataFrame:
    """Return one row per window and distinct payment, with the number of `copies` received.

    Unlike dropping duplicates, counting them combines large numbers of resends before the shuffle.
    In streaming, a payment stays in state exactly as long as its window is open.
    """
    copies = payments.groupBy(
        times.tumbling_window(col("event_time"), length),
        "event_id",
        "user_id",
        "amount",
        unix_micros("event_time").alias("event_micros"),
    ).agg(F.count("*").alias("copies"))
    return flatten_window(copies).drop("event_micros")


def features_without_resends(copies: DataFrame) -> DataFrame:
    """Compute window features from `payment_copies`, deduplicating only rows with an event ID."""
    weight = when(col("event_id").isNull(), col("copies")).otherwise(1)
    totals = copies.groupBy(*schemas.WINDOW.names, "user_id").agg(
        F.sum(col("amount") * weight).alias("total_spend"),
        F.sum(weight).alias("transaction_count"),
    )
    return with_mean_per_row(totals)


def compute_multi_duration_features(
    transactions: DataFrame,
    lengths: Sequence[timedelta] = (
        SCORING_WINDOW,
        FEATURE_WINDOW,
        times.HOUR,
        times.DAY,
    ),
) -> DataFrame:
    """Compute features of valid payments for several window lengths in one scan and one shuffle."""
    windows = (
        struct(
            lit(int(length.total_seconds())).alias("window_seconds"),
            times.window_start(col("event_time"), length).alias("window_start"),
        )
        for length in lengths
    )
    return (
        filter_valid_payments(transactions)
        .select(inline(array(*windows)), "user_id", "amount")
        .groupBy("window_seconds", *schemas.WINDOW_KEY)
        .agg(*spend_aggregates())
    )


def train_serve_skew(
    transactions: DataFrame, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Report daily training-serving skew between training windows and the shorter scoring windows.

    A positively labelled window is *hidden* if none of its scoring windows exceeds the threshold
    on its own. A *mixed null* window has both null and non-null amounts, so the training and
    scoring means use different denominators. Non-finite amounts are ignored.
    """
    amount = col("amount")
    event_time = col("event_time")
    num_subwindows = FEATURE_WINDOW // SCORING_WINDOW
    subwindow_spends = (
        F.sum(when(col("part") == index, amount)) for index in range(num_subwindows)
    )
    windows = (
        transactions.where(
            event_time.isNotNull() & (amount.isNull() | is_finite(amount))
        )
        .withColumn(
            "part",
            pmod(times.window_index(event_time, SCORING_WINDOW), lit(num_subwindows)),
        )
        .groupBy(
            times.window_start(event_time, FEATURE_WINDOW).alias("window_start"),
            "user_id",
        )
        .agg(
            F.sum(amount).alias("spend"),
            greatest(*subwindow_spends).alias("peak"),
            bool_or(amount.isNull()).alias("has_null"),
        )
    )
    is_positive = col("spend") > threshold
    return windows.groupBy(times.utc_day(col("window_start")).alias("window_day")).agg(
        F.count("*").alias("window_count"),
        count_if(is_positive).alias("labelled_windows"),
        count_if(is_positive & (col("peak") <= threshold)).alias("hidden_windows"),
        count_if(col("has_null") & col("spend").isNotNull()).alias(
            "mixed_null_windows"
        ),
    )


def compute_cleaning_impact(
    transactions: DataFrame, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Return the windows that change after deduplicating rows and removing invalid amounts."""
    amount = col("amount")
    distinct_rows = (
        transactions.where(col("event_time").isNotNull())
        .groupBy(*schemas.TRANSACTION.names)
        .agg(F.count("*").alias("copies"))
    )
    changed_windows = (
        distinct_rows.groupBy(
            times.window_start(col("event_time"), FEATURE_WINDOW).alias("window_start"),
            "user_id",
        )
        .agg(
            F.sum(amount * col("copies")).alias("raw_total"),
            F.sum("copies").alias("raw_count"),
            sum_if(is_spend(amount), amount).alias("clean_total"),
            count_if(is_spend(amount)).alias("clean_count"),
        )
        .where(col("raw_count") != col("clean_count"))
    )
    return changed_windows.select(
        *schemas.WINDOW_KEY,
        "raw_total",
        "raw_count",
        spend_label(col("raw_total"), threshold).alias("raw_label"),
        "clean_total",
        "clean_count",
        spend_label(col("clean_total"), threshold).alias("clean_label"),
    )
