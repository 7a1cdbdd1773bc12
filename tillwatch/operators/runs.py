"""Gap-based sessionization of user events, such as grouping alerts into incidents."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit

from tillwatch.functions import times

Aggregate = Callable[[str], Column]


def sessionize_by_user(
    rows: DataFrame, time: str, gap: timedelta, **extra_aggs: Aggregate
) -> DataFrame:
    """Return one row per user session, in which consecutive rows are at most `gap` apart.

    Each session has `first_time`, `last_time`, `row_count` and the columns in `extra_aggs`. Each
    aggregate must also be able to merge its own partial results, as sum and max can. Rows in the
    same epoch-aligned bucket of length `gap` always share a session, so they are pre-aggregated,
    leaving only one row per bucket to sort even for a hot key.
    """
    initial_cols = {
        "first_time": col(time),
        "last_time": col(time),
        "row_count": lit(1),
    }
    aggregates = {
        "first_time": F.min,
        "last_time": F.max,
        "row_count": F.sum,
        **extra_aggs,
    }
    buckets = _merge(
        rows.withColumns(initial_cols), times.window_index(col(time), gap), aggregates
    )
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    is_new_session = col("first_time") > times.add_duration(
        lag("last_time").over(user_window), gap
    )
    with_boundaries = buckets.withColumn("after_pause", is_new_session)
    return _merge(
        with_boundaries, count_if("after_pause").over(user_window), aggregates
    )


def _merge(
    df: DataFrame, group_key: Column, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    return (
        df.withColumn("group_no", group_key)
        .groupBy("user_id", "group_no")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
        .drop("group_no")
    )
