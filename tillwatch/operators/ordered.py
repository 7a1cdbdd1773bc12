"""Running aggregates and lag values for keys too large for a single task.

A window function sorts each key's rows in a single task. These operators instead range-partition
the rows into slices, process the slices in parallel, and pass only one or two rows per slice
through the per-key window. The input must hold each row's slice number in `SLICE_COLUMN`, which
must be non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
)

from tillwatch.operators.keyed import alias_columns

SLICE_COLUMN = "slice_no"

_SLICES_PER_PARTITION = 4

# More slices would need a quantile summary too large to merge cheaply.
_MAX_SLICES = 10_000


def with_quantile_slices(df: DataFrame, order_col: str) -> DataFrame:
    """Add `SLICE_COLUMN` by bucketing a numeric column into quantile slices of similar size.

    Computing the quantiles scans the column once, so pass a materialized DataFrame.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = df.approxQuantile(order_col, probabilities, 0.25 / num_slices)
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    bucketizer = Bucketizer(
        splits=splits, inputCol=order_col, outputCol=SLICE_COLUMN, handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn(
        SLICE_COLUMN, col(SLICE_COLUMN).cast("int")
    )


def with_time_slices(df: DataFrame, time_col: str) -> DataFrame:
    """Apply `with_quantile_slices` to a timestamp column, so bursts get narrower time ranges."""
    with_micros = df.withColumn("elapsed", unix_micros(time_col))
    return with_quantile_slices(with_micros, "elapsed").drop("elapsed")


def join_per_slice(
    df: DataFrame, slice_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join to one row of totals per key and slice, adding `slice_key` for later windows."""
    # A struct join key is null-safe and lets the join and the following window share a shuffle.
    slice_key = struct(*keys, SLICE_COLUMN).alias("slice_key")
    left, right = (
        side.select("*", slice_key).drop(SLICE_COLUMN) for side in (df, slice_totals)
    )
    return left.join(right.drop(*keys), "slice_key", "left")


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add running sums per key, including the current row and its ties in `order_col`.

    `sum_cols` maps each output column to its source column.
    """
    running_window = Window.partitionBy("slice_key").orderBy(order_col)
    totals = {
        name: F.sum(source).over(running_window) + coalesce(col(name), lit(0))
        for name, source in sum_cols.items()
    }
    return (
        _with_preceding_slice_aggregates(df, keys, F.sum, sum_cols)
        .withColumns(totals)
        .drop("slice_key")
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_col: str, max_cols: Mapping[str, str]
) -> DataFrame:
    """Add running maxima per key, excluding the current row. `order_col` must have no ties.

    `max_cols` maps each output column to its source column.
    """
    preceding_window = (
        Window.partitionBy("slice_key")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    maxima = {
        name: greatest(F.max(source).over(preceding_window), name)
        for name, source in max_cols.items()
    }
    return (
        _with_preceding_slice_aggregates(df, keys, F.max, max_cols)
        .withColumns(maxima)
        .drop("slice_key")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `order_cols` from the preceding row with the same key.

    Only the first and last row of each slice go through the per-key window.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_cols)
    key_window = Window.partitionBy(*keys).orderBy(*order_cols)
    previous_row = lag(struct(*order_cols))
    lagged = df.withColumns(
        {
            "previous": previous_row.over(slice_window),
            "ends_slice": lead(SLICE_COLUMN).over(slice_window).isNull(),
        }
    )
    is_boundary = col("previous").isNull() | col("ends_slice")
    boundary_rows = lagged.where(is_boundary).withColumn(
        "previous", coalesce("previous", previous_row.over(key_window))
    )
    return (
        lagged.where(~is_boundary)
        .unionByName(boundary_rows)
        .drop("ends_slice", SLICE_COLUMN)
    )


def _with_preceding_slice_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add aggregates over each key's preceding slices, replacing `SLICE_COLUMN` with `slice_key`."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggregates = (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(
            *alias_columns({name: agg_func(source) for name, source in columns.items()})
        )
        .withColumns({name: agg_func(name).over(preceding_window) for name in columns})
    )
    return join_per_slice(df, preceding_aggregates, keys)
