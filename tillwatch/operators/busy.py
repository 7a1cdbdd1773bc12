"""Handling data skew by processing hot keys separately.

A window function partitioned by key is the cheapest plan, one shuffle and one sort, as long as
each key's rows fit in one task. Plans that distribute a key across many tasks cost several
shuffles, so they are used only for hot keys.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tillwatch.operators.keyed import join_lookup
from tillwatch.sources.workspace import materialize

# Maximum number of rows per key to sort in a single task.
MAX_ROWS_PER_TASK = 50_000

Transform = Callable[[DataFrame], DataFrame]


def apply_with_skew_split(
    df: DataFrame,
    key: str,
    limit: int,
    *,
    ordinary: Transform,
    busy: Transform,
    per: Column | None = None,
) -> DataFrame:
    """Apply `busy` to the rows of hot keys (more than `limit` rows) and `ordinary` to the rest.

    If `per` is given, the limit applies per value of that column, such as a day. Keys are counted
    eagerly, in a pass that shuffles only the counts.
    """
    key_counts = df.groupBy(key, *([] if per is None else [per])).agg(
        count("*").alias("load")
    )
    hot_keys = materialize(
        key_counts.where(col("load") > limit).select(key).distinct(), "busy-keys"
    )
    if hot_keys.isEmpty():
        return ordinary(df)
    regular_df, hot_df = (
        join_lookup(df, hot_keys, [key], how) for how in ("left_anti", "left_semi")
    )
    return ordinary(regular_df).unionByName(busy(hot_df))
