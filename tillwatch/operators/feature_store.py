"""Maintaining, summarising and monitoring stored window features."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    ln,
    percentile_approx,
    struct,
    when,
    zip_with,
)

from tillwatch.defaults import FEATURE_WINDOW, SPEND_THRESHOLD
from tillwatch.functions.amounts import average_amount, is_finite, mean_or_zero, sum_if
from tillwatch.functions.fraud import has_usable_features, spend_label
from tillwatch.functions.times import utc_day, window_start
from tillwatch.operators.keyed import get_max_row_per_key
from tillwatch.schemas import FEATURES, WINDOW_KEY

# Among rows for the same window, the one with the highest transaction count is the most complete.
COMPLETENESS_ORDER = ("transaction_count", "total_spend", "avg_amount", "window_end")

# Histogram bin edges for measuring drift. A value on an edge falls into the upper bin.
DRIFT_BIN_EDGES = (2, 4, 8, 32, 128, 512, 2048, 10_000)

# Lower bound on bin fractions, which keeps the stability index finite when a bin is empty.
_MIN_BIN_FRACTION = 0.0001

_AMOUNT_TOLERANCE = 0.005


def deduplicate_windows(store: DataFrame) -> DataFrame:
    """Return the most complete row per user and window, with the stored row count as `copies`."""
    return get_max_row_per_key(store, WINDOW_KEY, COMPLETENESS_ORDER, copies=count("*"))


def get_latest_per_user(store: DataFrame) -> DataFrame:
    """Return the latest row with usable features for each non-null user."""
    usable_rows = store.where(col("user_id").isNotNull() & has_usable_features())
    return get_max_row_per_key(
        usable_rows, ["user_id"], ["window_start", *COMPLETENESS_ORDER]
    )


def compute_feature_stats(features: DataFrame) -> DataFrame:
    """Return a single row with the row count and mean spend (0.0 for empty input)."""
    mean_spend = mean_or_zero(col("total_spend"))
    return features.agg(
        count("*").alias("row_count"), mean_spend.alias("avg_total_spend")
    )


def compute_daily_rollup(store: DataFrame) -> DataFrame:
    """Aggregate spend per user and UTC day over deduplicated windows with finite totals."""
    total_spend = F.sum("total_spend")
    transaction_count = F.sum("transaction_count")
    return (
        deduplicate_windows(store)
        .where(is_finite(col("total_spend")))
        .groupBy(_window_day(), "user_id")
        .agg(
            count("*").alias("active_windows"),
            total_spend.alias("total_spend"),
            transaction_count.alias("transaction_count"),
            average_amount(total_spend, transaction_count).alias("avg_amount"),
            F.max("total_spend").alias("peak_window_spend"),
        )
    )


def audit(store: DataFrame, threshold: float = SPEND_THRESHOLD) -> DataFrame:
    """Report duplicates, conflicts, unusable rows, class balance and mean spend per UTC day."""
    spend = col("total_spend")
    is_usable = has_usable_features()
    values = struct(*COMPLETENESS_ORDER)
    key_stats = store.groupBy(*WINDOW_KEY).agg(
        count("*").alias("rows"),
        (F.min(values) != F.max(values)).alias("conflicts"),
        count_if(is_usable).alias("usable"),
        count_if(is_usable & (spend > threshold)).alias("positive"),
        sum_if(is_usable, spend).alias("spend"),
    )
    mean_spend = average_amount(F.sum("spend"), F.sum("usable"))
    return key_stats.groupBy(_window_day()).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("key_count"),
        count_if("conflicts").alias("conflicting_keys"),
        (F.sum("rows") - F.sum("usable")).alias("unusable_rows"),
        F.sum("positive").alias("positive_rows"),
        coalesce(mean_spend, lit(0.0)).alias("avg_total_spend"),
    )


def reconcile(
    store: DataFrame, transactions: DataFrame, length: timedelta = FEATURE_WINDOW
) -> DataFrame:
    """Compare the deduplicated store with features recomputed from the archive, per UTC day.

    This shows what a backfill would change. A window is *missing* if it is only in the archive,
    *unbacked* if it is only in the store, and *stale* if the counts differ or the totals differ by
    more than half a cent. The tables are unioned and aggregated together to avoid a join.
    """
    payments = transactions.where(col("event_time").isNotNull()).withColumn(
        "window_start", window_start(col("event_time"), length)
    )
    windows = (
        store.select(*WINDOW_KEY, struct(*COMPLETENESS_ORDER).alias("stored"))
        .unionByName(payments, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max("stored").alias("stored"),
            F.sum("amount").alias("spend"),
            count("event_time").alias("payments"),
        )
    )
    stored_spend = col("stored.total_spend")
    archive_spend = col("spend")
    in_store = col("stored").isNotNull()
    in_archive = col("payments") > 0
    spend_matches = stored_spend.eqNullSafe(archive_spend) | coalesce(
        F.abs(stored_spend - archive_spend) <= _AMOUNT_TOLERANCE, lit(False)
    )
    is_match = spend_matches & (col("stored.transaction_count") == col("payments"))
    is_stale = in_store & in_archive & ~is_match
    return windows.groupBy(_window_day()).agg(
        count("*").alias("window_count"),
        count_if(~in_store).alias("missing_windows"),
        count_if(~in_archive).alias("unbacked_windows"),
        count_if(is_stale).alias("stale_windows"),
        count_if(
            is_stale & (spend_label(stored_spend) != spend_label(archive_spend))
        ).alias("changed_labels"),
    )


def compute_spend_quantiles(
    store: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily quantiles of finite window spend, with a rank error of about `1 / accuracy`."""
    estimates = percentile_approx(
        "total_spend", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        store.where(is_finite(col("total_spend")))
        .groupBy(_window_day())
        .agg(
            count("*").alias("window_count"),
            *(
                estimates[index].alias(f"spend_p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def compute_drift(
    store: DataFrame,
    baseline_end: datetime,
    bin_edges: Sequence[float] = DRIFT_BIN_EDGES,
) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) from `baseline_end` onwards.

    The baseline is the usable windows that start before `baseline_end`. PSI is null if it is empty.
    """
    start = col("window_start")
    feature_bins = (
        struct(
            lit(feature).alias("feature_name"),
            sum((col(feature) >= edge).cast("int") for edge in bin_edges).alias("bin"),
        )
        for feature in FEATURES
    )
    bin_fractions = (
        greatest(count_if(col("bin") == bin_index) / count("*"), lit(_MIN_BIN_FRACTION))
        for bin_index in range(len(bin_edges) + 1)
    )
    # Each feature's baseline is its histogram with a null `window_day`.
    histograms = (
        store.where(has_usable_features())
        .withColumn("window_day", when(start >= baseline_end, utc_day(start)))
        .select("window_day", inline(array(*feature_bins)))
        .groupBy("window_day", "feature_name")
        .agg(count("*").alias("row_count"), array(*bin_fractions).alias("shares"))
    )
    is_baseline = col("window_day").isNull()
    baseline = F.max(when(is_baseline, col("shares"))).over(
        Window.partitionBy("feature_name")
    )
    psi_terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return (
        histograms.withColumn("baseline", baseline)
        .where(~is_baseline)
        .select("window_day", "feature_name", "row_count", psi.alias("stability_index"))
    )


def _window_day() -> Column:
    return utc_day(col("window_start")).alias("window_day")
