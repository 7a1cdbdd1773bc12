"""Exact medians and percentiles per key, including hot keys too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, when

from tillwatch.operators.busy import MAX_ROWS_PER_TASK, apply_with_skew_split
from tillwatch.operators.keyed import join_lookup, alias_columns
from tillwatch.operators.ordered import with_running_sums, with_quantile_slices
from tillwatch.sources.workspace import materialize


def with_median_and_deviation(
    df: DataFrame, key: str, value_col: str, busy_above: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Add each key's `group_size`, `median` and `median_deviation` (median absolute deviation).

    Non-skewed keys need one shuffle. Hot keys are never shuffled into a single partition: their
    medians are computed from value counts ranked across many tasks.
    """
    return apply_with_skew_split(
        df,
        key,
        busy_above,
        ordinary=lambda subset: _with_window_medians(subset, key, value_col),
        busy=lambda subset: join_lookup(
            df, _compute_distributed_medians(subset, key, value_col), [key]
        ),
    )


def _with_window_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    key_window = Window.partitionBy(key)
    deviation = F.abs(col(value_col) - col("median"))
    return df.withColumns(
        {
            "group_size": count("*").over(key_window),
            "median": median(value_col).over(key_window),
        }
    ).withColumn("median_deviation", median(deviation).over(key_window))


def _compute_distributed_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the group size, median and median absolute deviation for each key."""
    counts = materialize(df.groupBy(key, value_col).count(), "value-counts")
    sizes = counts.groupBy(key).agg(F.sum("count").alias("group_size"))
    medians = _with_weighted_median(sizes, counts, key, value_col, "median")
    deviations = (
        join_lookup(counts, medians, [key])
        .groupBy(key, F.abs(col(value_col) - col("median")).alias(value_col))
        .agg(F.sum("count").alias("count"))
    )
    return _with_weighted_median(
        medians, deviations, key, value_col, "median_deviation"
    )


def _with_weighted_median(
    groups: DataFrame, counts: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the median of each group's distinct values, weighted by `count`."""
    ranked = with_running_sums(
        with_quantile_slices(counts, value_col), [key], value_col, {"rank": "count"}
    )
    midpoint = col("group_size") / 2
    lower = F.min(when(col("rank") >= midpoint, col(value_col)))
    upper = F.min(when(col("rank") > midpoint, col(value_col)))
    grouped = join_lookup(ranked, groups, [key]).groupBy(*groups.columns)
    return materialize(
        grouped.agg((lower / 2 + upper / 2).alias(output_col)), output_col
    )


def compute_percentiles(
    df: DataFrame, key: str, value_col: str, **percentiles: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key, each given as `output_column=percent`."""
    counts = materialize(df.groupBy(key, value_col).count(), "value-counts")
    sizes = counts.groupBy(key).agg(F.sum("count").alias("group_size"))
    ranked = with_running_sums(
        with_quantile_slices(counts, value_col), [key], value_col, {"rank": "count"}
    )
    percentile_exprs = {
        name: F.min(
            when(100 * col("rank") >= percent * col("group_size"), col(value_col))
        )
        for name, percent in percentiles.items()
    }
    return (
        join_lookup(ranked, sizes, [key])
        .groupBy(key)
        .agg(*alias_columns(percentile_exprs))
    )
