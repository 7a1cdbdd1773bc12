"""Validating, deduplicating and profiling payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillwatch import schemas
from tillwatch.functions.amounts import finite_amount, is_finite, is_spend
from tillwatch.functions.times import parse_event_time, utc_day
from tillwatch.operators.busy import apply_with_skew_split
from tillwatch.operators.keyed import get_max_row_per_key, join_lookup

# Sort columns for choosing between versions of a payment, in priority order.
_VERSION_ORDER = ("event_time", "amount", "user_id", "device", "location")


def filter_valid_payments(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a user id, an event time and a finite, positive amount."""
    has_user_and_time = col("user_id").isNotNull() & col("event_time").isNotNull()
    return transactions.where(has_user_and_time & is_spend(col("amount")))


def validate_exports(exports: DataFrame) -> DataFrame:
    """Parse raw exports into typed columns and add `reject_reason`, which is null for valid rows.

    The raw strings are preserved in `amount_text` and `event_time_text`.
    """
    parsed = struct(
        finite_amount(col("amount_text")).alias("amount"),
        parse_event_time(col("event_time_text")).alias("event_time"),
    )
    reason = (
        when(col("user_id").isNull(), "no_user")
        .when(col("amount").isNull(), "bad_amount")
        .when(col("amount") <= 0, "not_positive")
        .when(col("event_time").isNull(), "bad_time")
    )
    # The `inline` generator stops filters on `reject_reason` from re-parsing for every condition.
    return (
        exports.withColumnsRenamed(
            {"amount": "amount_text", "event_time": "event_time_text"}
        )
        .select("*", inline(array(parsed)))
        .select(
            *exports.columns,
            reason.alias("reject_reason"),
            "amount_text",
            "event_time_text",
        )
    )


def get_latest_corrections(validated_df: DataFrame) -> DataFrame:
    """Return the most recently loaded valid record for each event id.

    Rejected rows collapse to one row per `reject_reason`. `loads` counts each group's input rows.
    """
    reason = coalesce("reject_reason", when(col("event_id").isNull(), "no_event_id"))
    loads_df = validated_df.select(
        *schemas.TRANSACTION.names, "loaded_at", reason.alias("reject_reason")
    )
    keyed_df = loads_df.withColumn(
        "event_id", when(col("reject_reason").isNull(), col("event_id"))
    )
    key_cols = ["event_id", "reject_reason"]
    order_cols = ["loaded_at", *_VERSION_ORDER]
    return get_max_row_per_key(keyed_df, key_cols, order_cols, loads=count("*")).drop(
        "loaded_at"
    )


def deduplicate(transactions: DataFrame) -> DataFrame:
    """Return the earliest version of each event id, with counts of its `copies` and `versions`.

    Ties are broken by ascending amount, user, device and location, with nulls last. Rows with a
    null event id are dropped. Most payments arrive once, so duplicated ids are identified first
    and only their rows are compared.
    """
    one = lit(1).cast("long")
    return apply_with_skew_split(
        transactions.where(col("event_id").isNotNull()).select(
            *schemas.TRANSACTION.names
        ),
        "event_id",
        limit=1,
        ordinary=lambda unique_df: unique_df.withColumns(
            {"copies": one, "versions": one}
        ),
        busy=_get_earliest_versions,
    )


def _get_earliest_versions(resent: DataFrame) -> DataFrame:
    nulls_last_keys = (
        sort_key
        for name in _VERSION_ORDER
        for sort_key in (col(name).isNull().alias(f"lacks_{name}"), col(name))
    )
    return (
        resent.groupBy(*schemas.TRANSACTION.names)
        .count()
        .groupBy("event_id")
        .agg(
            F.min(struct(*nulls_last_keys)).alias("kept"),
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
        )
        .select("event_id", "kept.*", "copies", "versions")
        .select(*schemas.TRANSACTION.names, "copies", "versions")
    )


def profile_data_quality(transactions: DataFrame) -> DataFrame:
    """For each UTC day, count the data quality issues that distort spend features.

    `repeated_id_rows` counts rows whose event id occurs more than once across all days.
    """
    amount = col("amount")
    dated_df = transactions.withColumn("event_day", utc_day(col("event_time")))
    issue_counts = dated_df.groupBy("event_day").agg(
        count("*").alias("row_count"),
        count_if(col("event_id").isNull()).alias("null_event_ids"),
        count_if(col("user_id").isNull()).alias("null_users"),
        count_if(amount.isNull()).alias("null_amounts"),
        count_if(amount.isNotNull() & ~is_finite(amount)).alias("non_finite_amounts"),
        count_if(is_finite(amount) & (amount <= 0)).alias("non_positive_amounts"),
    )
    # An id that occurs once belongs to one day, so counting those avoids a join back to the rows.
    unique_id_counts = (
        dated_df.where(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(count("*").alias("copies"), F.max("event_day").alias("event_day"))
        .where(col("copies") == 1)
        .groupBy("event_day")
        .agg(count("*").alias("single_ids"))
    )
    duplicate_row_count = (
        col("row_count") - col("null_event_ids") - coalesce("single_ids", lit(0))
    )
    profile = join_lookup(issue_counts, unique_id_counts, ["event_day"], "left")
    return profile.withColumn("repeated_id_rows", duplicate_row_count).drop(
        "single_ids"
    )
