"""Skew-tolerant helpers for selecting, joining and replacing rows by key."""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    nvl,
    octet_length,
    struct,
)

from tillwatch.functions.times import date_literal

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 64


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Return the columns, each aliased to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def days_in(rows: DataFrame, date_col: str) -> list[date | None]:
    """Return a column's distinct dates, sorted. Their low cardinality makes them safe to collect."""
    days = [day for (day,) in rows.select(date_col).distinct().collect()]
    return sorted(days, key=lambda day: day or date.min)


def filter_by_days(
    rows: DataFrame, date_col: str, days: Sequence[date | None]
) -> DataFrame:
    """Filter rows to the given dates, which may include null. Other partitions are pruned."""
    matches_day = col(date_col).isin([date_literal(day) for day in days if day])
    return rows.where(
        matches_day | col(date_col).isNull() if None in days else matches_day
    )


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Return each key's maximum row by `order_cols`, with null sorting lowest and NaN highest.

    `measures` are additional aggregates over all of a key's rows. Using an aggregation instead of
    a ranking window shuffles only one candidate row per key and task.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_cols)]
    max_row = F.max(struct(*order_cols, *other_cols)).alias("best")
    aggregated = rows.groupBy(*keys).agg(max_row, *alias_columns(measures))
    return aggregated.select(*keys, "best.*", *measures).select(
        *rows.columns, *measures
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join possibly skewed rows to a lookup table with one or a few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle, which a table just aggregated by the same keys does not. Null-safe join keys hash
    differently from grouping keys, so the table is reshuffled and the split always applies.
    """
    aliases = {key: f"lookup_{key}" for key in keys}
    key_conditions = (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    join_condition = functools.reduce(operator.and_, key_conditions)
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the rows are small enough to broadcast, estimating their size in one scan."""
    column_sizes = (
        nvl(octet_length(col(name).cast("string")), lit(0)) for name in rows.columns
    )
    total_bytes = rows.agg(F.sum(sum(column_sizes, lit(_ROW_OVERHEAD_BYTES)))).first()[
        0
    ]
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join rows to a stored table's keys, broadcasting small key sets to avoid a shuffle."""
    keys_df = keys_df.select(*keys)
    if can_broadcast(keys_df):
        keys_df = broadcast(keys_df)
    return join_lookup(rows, keys_df, keys, "left_semi")


def with_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that fixed groups are reported even for empty input."""
    null_row = rows.sparkSession.range(0, 1, numPartitions=1).drop("id")
    return rows.unionByName(null_row, allowMissingColumns=True)


def group_by_param_grid(
    rows: DataFrame, *keys: str, **param_grid: Iterable[int]
) -> GroupedData:
    """Replicate rows for each combination in a small grid, and group by the keys and parameters.

    An all-null row is included as well. Use `count_if` or count a column to exclude it.
    """
    expanded = with_null_row(rows)
    for name, values in param_grid.items():
        expanded = expanded.withColumn(name, explode(lit(list(values))))
    return expanded.groupBy(*keys, *param_grid)
