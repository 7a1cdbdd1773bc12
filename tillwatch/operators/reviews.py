"""Manual labelling: the analyst review queue and reviewer agreement metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    unix_micros,
    when,
)

from tillwatch.functions.times import HOUR, micros, utc_day
from tillwatch.schemas import FEATURES, WINDOW_KEY


def review_queue(
    scored: DataFrame, reviews: DataFrame, daily_limit: int = 20
) -> DataFrame:
    """Return each day's unlabelled windows with the highest expected loss.

    `scored` must have one row per window. `expected_loss` is spend times fraud probability.
    Windows with a null user are excluded, since they cannot be joined to a review.
    """
    labelled_keys = (
        reviews.where(col("label").isin(0, 1)).select(*WINDOW_KEY).distinct()
    )
    expected_loss = col("fraud_probability") * col("total_spend")
    rank_window = Window.partitionBy("window_day").orderBy(
        desc("expected_loss"), *WINDOW_KEY
    )
    output_cols = (*WINDOW_KEY, *FEATURES, "fraud_probability", "expected_loss")
    return (
        scored.where(col("user_id").isNotNull() & (col("total_spend") > 0))
        .join(labelled_keys, list(WINDOW_KEY), "left_anti")
        .withColumns(
            {"window_day": utc_day(col("window_start")), "expected_loss": expected_loss}
        )
        .select(
            "window_day",
            row_number().over(rank_window).alias("queue_rank"),
            *output_cols
        )
        .where(col("queue_rank") <= daily_limit)
    )


def review_agreement(reviews: DataFrame) -> DataFrame:
    """Compute analyst agreement and mean time to first verdict for each window day.

    A window is *disputed* if it has conflicting verdicts, and *overturned* if its last verdict
    differs from its first.
    """
    label = when(col("label").isin(0, 1), col("label"))
    verdict = when(label.isNotNull(), struct("reviewed_at", "review_id", "label"))
    window_stats = (
        reviews.where(col("user_id").isNotNull())
        .groupBy(*WINDOW_KEY)
        .agg(
            count(label).alias("verdicts"),
            (F.min(label) != F.max(label)).alias("is_disputed"),
            F.min(verdict).alias("first"),
            F.max(verdict).alias("last"),
        )
    )
    latency_hours = (
        unix_micros("first.reviewed_at") - unix_micros("window_start")
    ) / micros(HOUR)
    return window_stats.groupBy(utc_day(col("window_start")).alias("window_day")).agg(
        count("*").alias("reviewed_windows"),
        count_if(col("verdicts") == 0).alias("undecided_windows"),
        count_if(col("verdicts") > 1).alias("rechecked_windows"),
        count_if("is_disputed").alias("disputed_windows"),
        count_if(col("first.label") != col("last.label")).alias("overturned_windows"),
        avg(latency_hours).alias("hours_to_verdict"),
    )
