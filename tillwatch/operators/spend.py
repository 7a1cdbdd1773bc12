"""Per-user spend aggregations.

Two rule sets are in use. The *table rules* accept every positive number, including NaN, and
treat a null `user_id` as its own group. The *report rules* accept only plain decimals and
infinities, and require a non-null `user_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    lit,
    nanvl,
    row_number,
    when,
)
from pyspark.sql.types import StringType

from tillwatch.functions.amounts import lenient_amount, strict_amount
from tillwatch.functions.text import with_pushdown_barrier
from tillwatch.functions.times import utc_day
from tillwatch.operators.cleaning import filter_valid_payments
from tillwatch.operators.keyed import alias_columns


def coerce_amount(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Cast `amount` to double, or null if non-numeric. `strict` selects the report rules."""
    amount = _parse_amount(rows, strict)
    return rows.withColumn(
        "amount", with_pushdown_barrier(amount) if _has_text_amounts(rows) else amount
    )


def filter_valid_amounts(rows: DataFrame) -> DataFrame:
    """Keep rows with a positive amount, including NaN, which Spark treats as greater than zero."""
    return rows.where(col("amount") > 0)


def aggregate_spend(
    rows: DataFrame, *keys: Column | str, **measures: Column
) -> DataFrame:
    """Compute `total_spend`, `transaction_count` and any extra measures, grouped by `keys`."""
    totals = {"total_spend": F.sum("amount"), "transaction_count": count("*")}
    return rows.groupBy(*keys).agg(*alias_columns(totals | measures))


def user_spend(
    transactions: DataFrame, *extra_keys: Column | str, **measures: Column
) -> DataFrame:
    """Aggregate spend per user under the table rules, with optional extra keys and measures."""
    valid_rows = filter_valid_amounts(coerce_amount(transactions))
    return aggregate_spend(valid_rows, "user_id", *extra_keys, **measures)


def aggregate_known_user_spend(transactions: DataFrame) -> DataFrame:
    """Aggregate spend per user under the report rules."""
    known_user_rows = transactions.where(col("user_id").isNotNull())
    return aggregate_spend(
        filter_valid_amounts(coerce_amount(known_user_rows, strict=True)), "user_id"
    )


def reconcile_rules(transactions: DataFrame) -> DataFrame:
    """Return users whose row counts differ between the table rules and the report rules."""
    is_reported = (
        col("user_id").isNotNull()
        & _parse_amount(transactions, strict=True).isNotNull()
    )
    valid_rows = filter_valid_amounts(
        coerce_amount(transactions.withColumn("reported", is_reported))
    )
    return (
        valid_rows.groupBy("user_id")
        .agg(
            F.sum("amount").alias("table_total"),
            count("*").alias("table_count"),
            F.sum(when(col("reported"), col("amount"))).alias("report_total"),
            count_if("reported").alias("report_count"),
        )
        .where(col("table_count") != col("report_count"))
    )


def order_by_user(rows: DataFrame) -> DataFrame:
    """Sort rows in report order: by `user_id` as UTF-8 text, with nulls last."""
    return rows.orderBy(asc_nulls_last("user_id"))


def get_top_n(
    rows: DataFrame, limit: int, order_cols: Sequence[Column], rank_col: str
) -> DataFrame:
    """Return the top rows by `order_cols`, ranked from 1. Each task keeps only `limit` rows."""
    rank = row_number().over(Window.orderBy(*order_cols))
    return rows.orderBy(*order_cols).limit(limit).select(rank.alias(rank_col), "*")


def get_daily_top_spenders(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each UTC day's highest-spending users, with their share of the day's spend.

    Totals are rounded to cents for ranking, so floating-point summation order cannot break a tie.
    """
    payments = filter_valid_payments(transactions).withColumn(
        "event_day", utc_day(col("event_time"))
    )
    rank_window = Window.partitionBy("event_day").orderBy(
        F.round("total_spend", 2).desc(), "user_id"
    )
    # Spark applies the rank limit before the shuffle, so no task receives all of a day's users.
    top_spenders = (
        aggregate_spend(payments, "event_day", "user_id")
        .withColumn("spend_rank", row_number().over(rank_window))
        .where(col("spend_rank") <= limit)
    )
    daily_totals = payments.groupBy("event_day").agg(F.sum("amount").alias("day_spend"))
    return top_spenders.join(daily_totals, "event_day").select(
        "event_day",
        "spend_rank",
        "user_id",
        "total_spend",
        "transaction_count",
        (col("total_spend") / col("day_spend")).alias("spend_share"),
    )


def _has_text_amounts(rows: DataFrame) -> bool:
    return isinstance(rows.schema["amount"].dataType, StringType)


def _parse_amount(rows: DataFrame, strict: bool) -> Column:
    amount = col("amount")
    if _has_text_amounts(rows):
        return strict_amount(amount) if strict else lenient_amount(amount)
    numeric_amount = amount.cast("double")
    return nanvl(numeric_amount, lit(None)) if strict else numeric_amount
