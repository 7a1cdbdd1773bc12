"""Upsert changes into a day-partitioned table while keeping it readable throughout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from tillwatch import schemas
from tillwatch.functions.times import utc_day
from tillwatch.operators.keyed import (
    days_in,
    can_broadcast,
    filter_by_keys,
    join_lookup,
    filter_by_days,
)
from tillwatch.sources import storage
from tillwatch.sources.tables import VersionedTable, read_table
from tillwatch.sources.workspace import materialize


def merge_into(
    target: str,
    output: str,
    changes: DataFrame,
    keys: Sequence[str],
    time: str,
    matching: DataFrame | None = None,
) -> DataFrame:
    """Upsert `changes` into `target` as the next version of `output`, and return the full table.

    `changes` must have one row per key. It is read several times, so materialize it first.
    `merge_action` indicates whether a row replaced all target rows with its key (`updated`), is
    new (`inserted`) or is unchanged (`kept`). Full target rows are shuffled at most once.

    The first merge copies an unversioned target into the versioned `output`, partitioned by the
    UTC date of `time`. Later merges can use `output` itself as the target, in which case only
    partitions that gain or lose a row are rewritten.

    If the target rows matching the changed keys are already known, pass their key and `time`
    columns as `matching` to avoid an extra scan of the target.
    """
    spark = changes.sparkSession
    day_col = schemas.DAY_COLUMNS[time]
    table = VersionedTable(spark, output)
    schema = changes.schema
    day_expr = utc_day(col(time))
    is_in_place = storage.qualify_path(spark, target) == storage.qualify_path(
        spark, output
    )
    if not is_in_place:
        storage.require_no_path_overlap(spark, output, target)
    target_df = (
        table.read()
        if is_in_place
        else read_table(spark, target, schema).withColumn(day_col, day_expr)
    )
    target_df, changes, affected_days = (
        target_df.select(*schema.names, day_col),
        changes.withColumn(day_col, day_expr),
        None,
    )

    if matching is None:
        matching = filter_by_keys(target_df.select(*keys, day_col), changes, keys)
    else:
        matching = matching.select(*keys, day_expr.alias(day_col))
    # Most changes are inserts, so the matched keys can often be broadcast when the changes cannot.
    matched_keys = materialize(matching.distinct(), "replaced-keys")
    if is_in_place:
        affected_days = days_in(
            matched_keys.select(day_col).unionByName(changes.select(day_col)), day_col
        )
        target_df = filter_by_days(target_df, day_col, affected_days)
    if use_broadcast := can_broadcast(matched_keys):
        matched_keys = broadcast(matched_keys)
    unchanged, updated, inserted = (
        join_lookup(df, matched_keys.select(*keys), keys, join_type).withColumn(
            "merge_action", lit(action)
        )
        for df, join_type, action in (
            (target_df, "left_anti", "kept"),
            (changes, "left_semi", "updated"),
            (changes, "left_anti", "inserted"),
        )
    )
    if use_broadcast and not is_in_place:
        merged = unchanged.union(updated).union(inserted).hint("rebalance", day_col)
    else:
        # Unchanged rows are either already partitioned by day or were just shuffled for the join.
        merged = unchanged.union(updated.union(inserted).hint("rebalance", day_col))
    version = table.publish(merged, day_col, affected_days, rebalance=False)

    action = when(col("table_version") == version, col("merge_action")).otherwise(
        "kept"
    )
    return table.read().select(*schema.names, action.alias("merge_action"))
