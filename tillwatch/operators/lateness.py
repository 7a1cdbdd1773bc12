"""Late data analysis: which messages a stream may drop or delay, based on topic arrival order.

Results are worst cases that treat every message as its own micro-batch. Offsets only order
messages within a topic partition, so each partition is analysed independently.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tillwatch import schemas
from tillwatch.defaults import ALLOWED_LATENESS, FEATURE_WINDOW, SCORING_WINDOW
from tillwatch.functions import times
from tillwatch.functions.amounts import is_spend, sum_if
from tillwatch.operators.keyed import join_lookup, alias_columns, group_by_param_grid
from tillwatch.operators.medians import compute_percentiles
from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.ordered import with_preceding_max, with_quantile_slices
from tillwatch.sources.workspace import materialize

CANDIDATE_DELAY_MINUTES = (0, 1, 5, 10, 30, 60, 1440)


def late_messages(
    messages: DataFrame,
    length: timedelta = FEATURE_WINDOW,
    delay: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the payments whose window may already have been closed by earlier messages."""
    is_late = _is_late(lit(times.micros(length)), lit(times.micros(delay)))
    return _with_prior_max_event_time(messages).where(is_late)


def sweep_watermark_delays(
    messages: DataFrame,
    lengths: Sequence[timedelta] = (SCORING_WINDOW, FEATURE_WINDOW),
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
) -> DataFrame:
    """Report the messages and spend that may be dropped per window length and watermark delay."""
    window_micros = col("window_seconds").cast("long") * times.micros(
        timedelta(seconds=1)
    )
    delay_micros = col("delay_minutes").cast("long") * times.micros(
        timedelta(minutes=1)
    )
    is_late = _is_late(window_micros, delay_micros)
    amount = col("amount")
    return group_by_param_grid(
        _with_prior_max_event_time(messages).select(
            "event_time", "newest_before", "amount"
        ),
        window_seconds=[int(length.total_seconds()) for length in lengths],
        delay_minutes=delay_minutes,
    ).agg(
        count_if(is_late).alias("late_messages"),
        sum_if(is_late & is_spend(amount), amount).alias("late_spend"),
        try_divide(count_if(is_late), count("event_time")).alias("late_share"),
    )


def fast_clock_impact(
    messages: DataFrame, tolerance: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Report the data loss that producer clock skew causes for other producers, per arrival day.

    `fast_messages` have an event time more than `tolerance` after their arrival.
    `avoidable_messages` are the feature stream's `late_messages` that would be on time if the
    watermark ignored those event times.
    """
    event_time = col("event_time")
    amount = col("amount")
    is_future_dated = event_time > times.add_duration(col("received_at"), tolerance)
    payments = _with_prior_max_event_time(
        messages, newest_trusted=when(~is_future_dated, event_time)
    )
    lateness_args = lit(times.micros(FEATURE_WINDOW)), lit(
        times.micros(ALLOWED_LATENESS)
    )
    is_avoidable = (
        _is_late(*lateness_args)
        & ~_is_late(*lateness_args, "newest_trusted")
        & ~is_future_dated
    )
    return payments.groupBy(
        times.utc_day(col("received_at")).alias("received_day")
    ).agg(
        count("*").alias("timed_messages"),
        count_if(is_future_dated).alias("fast_messages"),
        count_if(_is_late(*lateness_args)).alias("late_messages"),
        count_if(is_avoidable).alias("avoidable_messages"),
        sum_if(is_avoidable & is_spend(amount), amount).alias("avoidable_spend"),
    )


def prediction_latency(
    messages: DataFrame,
    length: timedelta = SCORING_WINDOW,
    delay: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Report the latency in seconds from payment arrival to window close, per arrival hour.

    A payment is *late* if the message that closes its window arrived before it, and *pending* if
    no such message has arrived yet.
    """
    event_time = col("event_time")
    received_hour = times.window_start(col("received_at"), times.HOUR)
    timestamped = parse_transactions(messages).where(event_time.isNotNull())
    payments = materialize(
        timestamped.select(*schemas.ENVELOPE.names, event_time), "timed-messages"
    )
    windowed = payments.withColumn("window_no", times.window_index(event_time, length))
    is_late = col("closer_offset") < col("msg_offset")
    latency_seconds = (unix_micros("closed_at") - unix_micros("received_at")) / 1e6
    outcomes = join_lookup(
        windowed,
        _find_window_closing_messages(payments, length, delay),
        ["msg_partition", "window_no"],
    )
    columns = {
        "hour_start": received_hour,
        "is_late": is_late,
        "wait": when(~is_late, latency_seconds),
    }
    outcomes = materialize(outcomes.select(*alias_columns(columns)), "waits")

    counts = outcomes.groupBy("hour_start").agg(
        count("wait").alias("answered_count"),
        count_if("is_late").alias("late_count"),
        count_if(col("is_late").isNull()).alias("pending_count"),
    )
    latencies = outcomes.where(col("wait").isNotNull())
    percentiles = compute_percentiles(
        latencies, "hour_start", "wait", median_wait=50, p99_wait=99, max_wait=100
    )
    return join_lookup(counts, percentiles, ["hour_start"], "left")


def _find_window_closing_messages(
    payments: DataFrame, length: timedelta, delay: timedelta
) -> DataFrame:
    """Return the offset and arrival time of the first message to close each non-empty window.

    Windows and messages are interleaved on one sort key in descending time order, with each
    message positioned by the latest window it closes. A window's closing message is then the one
    with the lowest offset among those sorted before it.
    """
    event_time = col("event_time")
    event_window, first_open_window = (
        times.window_index(ts, length)
        for ts in (event_time, times.add_duration(event_time, -delay))
    )
    arrival_priority = struct(
        bitwise_not("msg_offset").alias("earliness"), "received_at"
    )
    timeline = (
        payments.withColumn(
            "place", explode(array(-2 * event_window, 1 - 2 * first_open_window))
        )
        .groupBy("msg_partition", "place")
        .agg(F.max(when(col("place") % 2 != 0, arrival_priority)).alias("first"))
    )
    sliced = with_quantile_slices(materialize(timeline, "closing-line"), "place")
    with_closing_message = with_preceding_max(
        sliced, ["msg_partition"], "place", {"closer": "first"}
    )
    return with_closing_message.where(col("first").isNull()).select(
        "msg_partition",
        shiftright(-col("place"), 1).alias("window_no"),
        bitwise_not("closer.earliness").alias("closer_offset"),
        col("closer.received_at").alias("closed_at"),
    )


def _with_prior_max_event_time(
    messages: DataFrame, **extra_time_cols: Column
) -> DataFrame:
    """Return timestamped payments with the maximum event time, and extra times, at lower offsets."""
    payments = parse_transactions(messages).drop("device", "location")
    # The running maximum reads its input twice, and materializing is cheaper than parsing again.
    timestamped = materialize(
        payments.where(col("event_time").isNotNull()), "timed-messages"
    )
    time_cols = {"newest_before": col("event_time"), **extra_time_cols}
    sliced = with_quantile_slices(timestamped, "msg_offset").withColumn(
        "clocks", struct(*alias_columns(time_cols))
    )
    max_cols = {name: f"clocks.{name}" for name in time_cols}
    return with_preceding_max(sliced, ["msg_partition"], "msg_offset", max_cols).drop(
        "clocks"
    )


def _is_late(
    window_micros: Column, delay_micros: Column, max_time_col: str = "newest_before"
) -> Column:
    event_micros = unix_micros("event_time")
    window_end = event_micros - pmod(event_micros, window_micros) + window_micros
    return col(max_time_col).isNotNull() & (
        window_end + delay_micros <= unix_micros(max_time_col)
    )
