"""What was known about a user at the moment of each payment."""

from collections.abc import Iterator, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from tillwatch import schemas
from tillwatch.defaults import ALLOWED_LATENESS
from tillwatch.functions import times
from tillwatch.operators.busy import MAX_ROWS_PER_TASK, apply_with_skew_split
from tillwatch.operators.cleaning import filter_valid_payments
from tillwatch.operators.keyed import join_lookup, alias_columns
from tillwatch.operators.ordered import (
    SLICE_COLUMN,
    join_per_slice,
    with_preceding_max,
    with_time_slices,
)
from tillwatch.sources.workspace import materialize

# Each trailing span, under the suffix of its columns.
TRAILING_SPANS = {"5m": timedelta(minutes=5), "24h": timedelta(hours=24)}

# A sliding frame is added up anew for every payment, so it suits only this many per span.
MAX_ROWS_IN_FRAME = 500

_MEASURES = ("spend", "count")
_BUCKET_KEY = ("user_id", "slot")


def with_trailing_spend(
    transactions: DataFrame,
    spans: Mapping[str, timedelta] = TRAILING_SPANS,
    busy_above: int = MAX_ROWS_IN_FRAME,
) -> DataFrame:
    """Give each valid payment `spend_<span>` and `count_<span>` over `(time - span, time]`.

    Ordinary users take one shuffle and a sliding frame. Busy users, for whom that would be
    quadratic and confined to one task, are summed slot by slot. Neither way subtracts, so a huge
    amount cannot spoil later sums. The shortest span must divide the others.
    """
    if any(span % min(spans.values()) for span in spans.values()):
        raise ValueError("Every span must be a multiple of the shortest.")
    return apply_with_skew_split(
        filter_valid_payments(transactions),
        "user_id",
        busy_above,
        per=times.window_index(col("event_time"), max(spans.values())),
        ordinary=lambda payments: _sum_by_sliding_frame(payments, spans),
        busy=lambda payments: _sum_by_time_buckets(payments, spans),
    )


def _sum_by_sliding_frame(
    payments: DataFrame, spans: Mapping[str, timedelta]
) -> DataFrame:
    timeline = Window.partitionBy("user_id").orderBy("micros")
    trailing = {}
    for name, span in spans.items():
        frame = timeline.rangeBetween(1 - times.micros(span), Window.currentRow)
        trailing[f"spend_{name}"] = F.sum("amount").over(frame)
        trailing[f"count_{name}"] = count("*").over(frame)
    timed = payments.withColumn("micros", unix_micros("event_time"))
    return timed.select(*payments.columns, *alias_columns(trailing))


def _sum_by_time_buckets(
    payments: DataFrame, spans: Mapping[str, timedelta]
) -> DataFrame:
    """Trailing sums in linear time, sorting no more than one slice of a slot in a task.

    Time is cut into slots as long as the shortest span. A span then consists of the head of the
    payment's slot, some whole slots, and the tail of the slot in which it begins. Each instant is
    echoed to the time at which it leaves a span, so that tail is the later echoes in the payment's
    own slot. What lies outside the payment's slice is added from one total per slice.
    """
    moment = ["user_id", "event_time"]
    sums = {"spend": F.sum("amount"), "count": count("*")}
    instants = materialize(
        payments.groupBy(*moment).agg(*alias_columns(sums)), "instants"
    )
    events = with_time_slices(
        _with_expiry_events(instants, spans), "event_time"
    ).withColumn("slot", times.window_index(col("event_time"), min(spans.values())))
    in_slice = Window.partitionBy("slice_key")
    micros = unix_micros("event_time")
    until_now = in_slice.orderBy(micros)
    after_now = _preceding_frame(in_slice, micros.desc())
    trailing = {
        name: col(name)
        + _sum_over_frame(measure, 0, until_now)
        + _sum_over_frame(measure, echo, after_now)
        for name, measure, echo, _ in _iter_column_specs(spans)
    }
    totals = (
        join_per_slice(events, _compute_cross_slice_sums(events, spans), _BUCKET_KEY)
        .select(*moment, "echo", *alias_columns(trailing))
        .where(col("echo") == 0)
    )
    return payments.join(totals, moment).select(*payments.columns, *trailing)


def _with_expiry_events(
    instants: DataFrame, spans: Mapping[str, timedelta]
) -> DataFrame:
    """Each instant with `echo` 0, and once more after each span, with that span's number."""
    time = col("event_time")
    echoes = (
        struct(
            lit(echo).alias("echo"), times.add_duration(time, delay).alias("event_time")
        )
        for echo, delay in enumerate([timedelta(0), *spans.values()])
    )
    return instants.select("user_id", *_MEASURES, inline(array(*echoes)))


def _compute_cross_slice_sums(
    events: DataFrame, spans: Mapping[str, timedelta]
) -> DataFrame:
    """For each slice with a payment, the part of the trailing sums that other slices hold."""
    slot = min(spans.values())
    in_slot = Window.partitionBy(*_BUCKET_KEY)
    earlier = _preceding_frame(in_slot, asc(SLICE_COLUMN))
    later = _preceding_frame(in_slot, desc(SLICE_COLUMN))
    partly_covered, with_whole_slots = {}, {}
    for name, measure, echo, span in _iter_column_specs(spans):
        partly_covered[name] = _sum_over_frame(measure, 0, earlier) + _sum_over_frame(
            measure, echo, later
        )
        if span > slot:
            whole = (
                Window.partitionBy("user_id")
                .orderBy("slot")
                .rangeBetween(1 - span // slot, -1)
            )
            with_whole_slots[name] = col(name) + _sum_over_frame(measure, 0, whole)
    return (
        events.groupBy(*_BUCKET_KEY, SLICE_COLUMN, "echo")
        .agg(*(F.sum(measure).alias(measure) for measure in _MEASURES))
        .repartition("user_id")
        .withColumns(partly_covered)
        .where(col("echo") == 0)
        .withColumns(with_whole_slots)
        .select(*_BUCKET_KEY, SLICE_COLUMN, *partly_covered)
    )


def _iter_column_specs(
    spans: Mapping[str, timedelta],
) -> Iterator[tuple[str, str, int, timedelta]]:
    """The name of each added column, with its measure and the number and length of its span."""
    for echo, (suffix, span) in enumerate(spans.items(), start=1):
        for measure in _MEASURES:
            yield f"{measure}_{suffix}", measure, echo, span


def _preceding_frame(group: WindowSpec, order: Column) -> WindowSpec:
    # Later rows are found by descending order, since a shrinking frame is summed anew for each row.
    return group.orderBy(order).rangeBetween(Window.unboundedPreceding, -1)


def _sum_over_frame(measure: str, echo: int, frame: WindowSpec) -> Column:
    return coalesce(F.sum(when(col("echo") == echo, col(measure))).over(frame), lit(0))


def with_features_as_of(
    transactions: DataFrame,
    store: DataFrame,
    delay: timedelta = ALLOWED_LATENESS,
    busy_above: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Give every transaction its user's newest stored window that had closed when it happened.

    A window is available `delay` after its end; the added columns are null if none is. Payments
    and windows are merged into one timeline per user, on which the answer is a running maximum,
    so no payment is ever paired with more than one window.
    """
    windows = store.where(col("user_id").isNotNull()).select(
        "user_id",
        times.add_duration(col("window_end"), delay).alias("event_time"),
        struct("window_end", "transaction_count", "total_spend", "avg_amount").alias(
            "stored"
        ),
    )
    timeline = transactions.unionByName(windows, allowMissingColumns=True)
    informed = apply_with_skew_split(
        timeline,
        "user_id",
        busy_above,
        ordinary=_with_latest_by_sort,
        busy=_with_latest_by_slices,
    )
    added = (f"newest.{name}" for name in ("window_end", *schemas.FEATURES))
    return informed.where(col("stored").isNull()).select(*transactions.columns, *added)


def _with_latest_by_sort(timeline: DataFrame) -> DataFrame:
    so_far = Window.partitionBy("user_id").orderBy("event_time")
    return timeline.withColumn("newest", F.max("stored").over(so_far))


def _with_latest_by_slices(timeline: DataFrame) -> DataFrame:
    moment = ["user_id", "event_time"]
    instants = timeline.groupBy(*moment).agg(F.max("stored").alias("stored"))
    sliced = with_time_slices(materialize(instants, "instants"), "event_time")
    newest = with_preceding_max(
        sliced, ["user_id"], "event_time", {"earlier": "stored"}
    ).select(*moment, greatest("earlier", "stored").alias("newest"))
    return join_lookup(timeline, newest, moment)
