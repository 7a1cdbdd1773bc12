"""Rule-based and statistical fraud signals that need no trained model."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    stddev_samp,
    struct,
    trim,
    try_divide,
    unix_seconds,
    xxhash64,
)

from tillwatch.defaults import SCORING_WINDOW, SPEND_THRESHOLD
from tillwatch.functions import times
from tillwatch.functions.amounts import is_finite, is_spend
from tillwatch.functions.text import normalized_name
from tillwatch.operators.busy import MAX_ROWS_PER_TASK, apply_with_skew_split
from tillwatch.operators.cleaning import filter_valid_payments
from tillwatch.operators.components import connected_components
from tillwatch.operators.keyed import join_lookup
from tillwatch.operators.medians import with_median_and_deviation
from tillwatch.operators.ordered import with_previous_row, with_time_slices
from tillwatch.operators.runs import sessionize_by_user
from tillwatch.schemas import WINDOW_KEY
from tillwatch.sources.workspace import materialize

# Minimum number of payments needed for a reliable per-user baseline.
MIN_HISTORY_SIZE = 5

# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_STANDARD_NORMAL_MAD = 0.6745


def detect_amount_outliers(transactions: DataFrame, cutoff: float = 3.5) -> DataFrame:
    """Return valid payments whose amount has a per-user modified z-score above the cutoff.

    The score uses medians, so a user's earlier fraud does not mask later outliers.
    """
    payments = filter_valid_payments(transactions).select(
        "event_id", "user_id", "amount", "event_time"
    )
    scaled_deviation = _STANDARD_NORMAL_MAD * (col("amount") - col("median"))
    return (
        with_median_and_deviation(payments, "user_id", "amount")
        .withColumn("outlier_score", try_divide(scaled_deviation, "median_deviation"))
        .where(
            (col("group_size") >= MIN_HISTORY_SIZE) & (col("outlier_score") > cutoff)
        )
        .withColumnRenamed("median", "median_amount")
        .drop("group_size")
    )


def compute_spend_baselines(transactions: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each user's amounts.

    Users with fewer than `MIN_HISTORY_SIZE` payments or zero variance are excluded.
    """
    is_eligible = (count("*") >= MIN_HISTORY_SIZE) & (F.min("amount") < F.max("amount"))
    return (
        transactions.where(col("user_id").isNotNull() & is_spend(col("amount")))
        .groupBy("user_id")
        .agg(
            avg("amount").alias("baseline_mean"),
            stddev_samp("amount").alias("baseline_stddev"),
            is_eligible.alias("is_varied"),
        )
        .where("is_varied")
        .drop("is_varied")
    )


def filter_above_baseline(
    transactions: DataFrame, baselines: DataFrame, cutoff: float = 3.0
) -> DataFrame:
    """Return transactions whose `z_score` exceeds the cutoff, for batch or streaming input."""
    z_score = try_divide(col("amount") - col("baseline_mean"), "baseline_stddev")
    return (
        transactions.where(is_finite(col("amount")))
        .join(baselines, "user_id")
        .withColumn("z_score", z_score)
        .where(col("z_score") > cutoff)
    )


def threshold_crossings(
    payments: DataFrame, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Find when cumulative spend first exceeds the threshold for each user and `window_start`.

    Amounts must be positive. Per-second totals identify the second of the crossing, so only the
    payments within that second need to be sorted.
    """
    initial_totals = {"spend_before": lit(0.0), "count_before": lit(0)}
    bucketed = payments.withColumn("second", unix_seconds("event_time"))
    crossing_seconds = _compute_step_totals(
        bucketed.withColumns(initial_totals), "second"
    ).where((col("spend_before") <= threshold) & (col("spend") > threshold))
    candidates = join_lookup(
        bucketed,
        crossing_seconds.drop("spend", "count", "is_last"),
        [*WINDOW_KEY, "second"],
    )
    # Floating-point addition is order-dependent, so the recomputed total can fall just short.
    has_crossed = (col("spend") > threshold) | col("is_last")
    return (
        _compute_step_totals(candidates, "event_time")
        .where((col("spend_before") <= threshold) & has_crossed)
        .select(*WINDOW_KEY, "event_time", "spend", "count")
        .toDF(*WINDOW_KEY, "crossed_at", "spend_at_alert", "count_at_alert")
    )


def _compute_step_totals(payments: DataFrame, step_col: str) -> DataFrame:
    """Compute each window's running `spend` and `count` before and after each step.

    The input's `*_before` columns provide the initial values.
    """
    step_window = Window.partitionBy(*WINDOW_KEY).orderBy(step_col)
    before_cols = {"spend": "spend_before", "count": "count_before"}
    running = {
        name: col(before) + F.sum(name).over(step_window)
        for name, before in before_cols.items()
    }
    lagged = {
        before: coalesce(lag(name).over(step_window), before)
        for name, before in before_cols.items()
    }
    return (
        payments.groupBy(*WINDOW_KEY, step_col, *before_cols.values())
        .agg(F.sum("amount").alias("spend"), count("*").alias("count"))
        .withColumns(running)
        .withColumns(lagged)
        .withColumn("is_last", lead(step_col).over(step_window).isNull())
    )


def detect_card_testing(
    transactions: DataFrame,
    amount_threshold: float = 10.0,
    gap: timedelta = timedelta(minutes=2),
    least_payments: int = 8,
) -> DataFrame:
    """Find sessions of many small payments in quick succession, typical of stolen-card testing.

    Their total is far too low to trigger the spend threshold.
    """
    small_payments = filter_valid_payments(transactions).where(
        col("amount") < amount_threshold
    )
    sessions = sessionize_by_user(small_payments, "event_time", gap, amount=F.sum)
    return sessions.where(col("row_count") >= least_payments).withColumnsRenamed(
        {"row_count": "transaction_count", "amount": "total_spend"}
    )


def detect_rapid_location_changes(
    transactions: DataFrame,
    max_gap: timedelta = timedelta(minutes=5),
    busy_above: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return events where a user's location changed within `max_gap` of their previous event.

    A duplicate event follows its own copy, which has the same location, so it produces no row.
    """
    event_time = col("event_time")
    previous = col("previous")
    order_cols = ["event_time", "location"]
    location = normalized_name(col("location")).alias("location")
    events = transactions.where(trim("location") != "").select(
        "user_id", event_time, location
    )

    def lag_by_user(df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy(*order_cols)
        return df.withColumn("previous", lag(struct(*order_cols)).over(user_window))

    def lag_by_slice(df: DataFrame) -> DataFrame:
        sliced = with_time_slices(materialize(df.distinct(), "sightings"), "event_time")
        return with_previous_row(sliced, ["user_id"], order_cols)

    valid_events = events.where(col("user_id").isNotNull() & event_time.isNotNull())
    return (
        apply_with_skew_split(
            valid_events, "user_id", busy_above, ordinary=lag_by_user, busy=lag_by_slice
        )
        .where(col("location") != previous["location"])
        .where(event_time <= times.add_duration(previous["event_time"], max_gap))
        .select(
            *events.columns,
            previous["event_time"].alias("previous_time"),
            previous["location"].alias("previous_location"),
        )
    )


def detect_coordinated_groups(
    transactions: DataFrame, window_duration: timedelta = SCORING_WINDOW
) -> DataFrame:
    """Find connected components of users linked by the same amount, device, location and window.

    Each user is linked only to the minimum `user_id` with the same payment signature. This gives
    the same components as linking all pairs, with at most one edge per row. Nearly all signatures
    are unique; counting their hashes filters those out before any string comparison.
    """
    signature_cols = ["amount", "device", "location", "window_no"]
    payments = (
        filter_valid_payments(transactions)
        .withColumn("window_no", times.window_index(col("event_time"), window_duration))
        .select("user_id", *signature_cols)
        .dropna()
        .withColumn("hash", xxhash64(*signature_cols))
    )
    duplicate_hashes = payments.groupBy("hash").count().where(col("count") > 1)
    candidates = materialize(
        join_lookup(payments, duplicate_hashes, ["hash"], "left_semi"),
        "similar-payments",
    )
    shared_signatures = (
        candidates.groupBy(*signature_cols)
        .agg(
            F.min("user_id").alias("least_user"),
            F.max("user_id").alias("greatest_user"),
        )
        .where(col("least_user") != col("greatest_user"))
    )
    edges = join_lookup(candidates, shared_signatures, signature_cols)
    members = connected_components(edges, "user_id", "least_user").toDF(
        "user_id", "group_id"
    )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_lookup(members, sizes, ["group_id"])
