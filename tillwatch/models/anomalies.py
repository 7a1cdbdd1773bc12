"""Unsupervised anomaly scoring for feature windows.

The model is a joint histogram of the three features on a logarithmic grid. It is fitted in one
pass, is non-parametric, and detects unusual combinations, such as many tiny payments, that no
single feature reveals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, log2, signum, when

from tillwatch.functions.amounts import is_finite
from tillwatch.operators.keyed import join_lookup
from tillwatch.schemas import FEATURES

BIN_COLUMNS = tuple(f"{feature}_bin" for feature in FEATURES)

# Bins double in width, so the largest double falls in bin 1024.
_MISSING_BIN = 1025


def fit_grid(features: DataFrame) -> DataFrame:
    """Fit the histogram: one row per non-empty cell, with its `windows` count and `rarity`.

    `rarity` is the fraction of all windows in cells whose count is at most this cell's.
    `learnt_windows` is the total number of training windows.
    """
    cell_counts = (
        _with_feature_bins(features)
        .groupBy(*BIN_COLUMNS)
        .agg(count("*").alias("windows"))
    )
    # n windows give fewer than sqrt(2n) distinct cell sizes, so a single task can rank them.
    size_totals = cell_counts.groupBy("windows").agg(F.sum("windows").alias("held"))
    by_size = Window.orderBy("windows")
    unbounded = by_size.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_windows = F.sum("held").over(unbounded)
    rarity_cols = {
        "rarity": F.sum("held").over(by_size) / total_windows,
        "learnt_windows": total_windows,
    }
    grid = join_lookup(cell_counts, size_totals.withColumns(rarity_cols), ["windows"])
    return grid.select(*cell_counts.columns, *rarity_cols)


def score_anomalies(
    features: DataFrame, grid: DataFrame, rarity_threshold: float = 0.01
) -> DataFrame:
    """Add `anomaly_score` and `is_anomaly` to every window, even those with unusable features.

    The score is `-log10(rarity)`: 3 means that one window in a thousand is as unusual. A window
    in an unseen cell is treated as rarer than every training window.
    """
    total_windows = grid.agg(F.max("learnt_windows")).first()[0] or 0
    rarity = coalesce("rarity", lit(1 / (total_windows + 1)))
    return (
        _with_feature_bins(features)
        .join(grid, list(BIN_COLUMNS), "left")
        .select(
            *features.columns,
            log10(1 / rarity).alias("anomaly_score"),
            (rarity <= rarity_threshold).alias("is_anomaly"),
        )
    )


def _with_feature_bins(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {name: _bin(col(f)) for name, f in zip(BIN_COLUMNS, FEATURES)}
    )


def _bin(value: Column) -> Column:
    number = value.cast("double")
    magnitude = log2(1 + F.abs(number)) + 0.5
    signed_bin = (signum(number) * magnitude).cast("int")
    return when(is_finite(number), signed_bin).otherwise(_MISSING_BIN)
