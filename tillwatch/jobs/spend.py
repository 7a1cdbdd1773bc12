"""Jobs that aggregate spend per user."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillwatch import schemas
from tillwatch.errors import MissingInputError, UnsafeOutputError
from tillwatch.functions.times import DAY, micros, utc_day, utc_midnight
from tillwatch.operators.keyed import filter_by_days
from tillwatch.operators.spend import (
    get_top_n,
    aggregate_known_user_spend,
    order_by_user,
    user_spend,
)
from tillwatch.sources import files, storage
from tillwatch.sources.tables import KeyedTable, read_table
from tillwatch.sources.workspace import materialize

log = logging.getLogger(__name__)

INCREMENTAL_SPEND_SCHEMA = schemas.schema(
    schemas.USER_SPEND, load_days=schemas.LONG, last_load_day=schemas.DATE
)

# Batch ids cannot be negative, so they count microseconds from date ordinal 0 instead of 1970.
_EPOCH_BATCH_ID = date(1970, 1, 1).toordinal() * micros(DAY)

# Read amounts as strings so that JSON numbers and quoted numbers are parsed the same way.
_REPORT_INPUT_SCHEMA = schemas.schema(user_id=schemas.STRING, amount=schemas.STRING)


def total_user_spend(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Aggregate spend per user from raw Parquet transactions, overwriting `output`.

    Amounts may be numbers or strings. Non-numeric and non-positive amounts are dropped.
    """
    storage.require_no_path_overlap(spark, output, source)
    return files.replace_table(user_spend(_read_payments(spark, source)), output)


def write_spend_report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Aggregate JSON Lines transactions into a CSV report of spend per known user, sorted by user.

    Malformed lines and invalid amounts are skipped. A large report spans several files, each with
    a header. Reading them in file name order preserves the sort order.
    """
    storage.require_no_path_overlap(spark, output, source)
    totals = aggregate_known_user_spend(
        files.read_jsonl(spark, source, _REPORT_INPUT_SCHEMA)
    )
    files.write_csv(order_by_user(totals), output)
    return files.read_csv(spark, output, schemas.USER_SPEND)


def preview_user_spend(spark: SparkSession, table: str, count: int = 10) -> DataFrame:
    """Return the first `count` rows of a spend table, ordered by user id.

    If the table is missing, logs a warning and returns an empty DataFrame.
    """
    try:
        totals = read_table(spark, table, schemas.USER_SPEND)
    except MissingInputError:
        log.warning("There is no spend table at %s yet.", table)
        totals = files.create_empty_df(spark, schemas.USER_SPEND)
    return get_top_n(totals, count, [asc_nulls_last("user_id")], "row_no")


def get_incremental_spend_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `apply_spend_increments`.

    Each batch id encodes the timestamp of that batch's latest load.
    """
    return KeyedTable(spark, path, INCREMENTAL_SPEND_SCHEMA, ["user_id"])


def get_applied_load_days(spark: SparkSession, output: str) -> list[date]:
    """Return the dates of the loads already applied to an incremental spend table."""
    batch_ids = get_incremental_spend_table(spark, output).batch_ids()
    return sorted({date.fromordinal(batch_id // micros(DAY)) for batch_id in batch_ids})


def apply_spend_increments(
    spark: SparkSession, source: str, output: str, before: date | None = None
) -> DataFrame:
    """Incrementally add new raw loads to the stored spend totals, one UTC day at a time.

    Each upsert also commits its latest `loaded_at` as a high-water mark, and a run reads only
    later loads. The job can therefore run at any time, provided that each load lands atomically.
    `before` excludes loads on or after that date.
    """
    storage.require_no_path_overlap(spark, output, source)
    table = get_incremental_spend_table(spark, output)
    loaded_at = col("loaded_at")
    loads = _read_payments(spark, source, "loaded_at").where(loaded_at.isNotNull())
    if applied_ids := table.batch_ids():
        if applied_ids[-1] < micros(DAY):
            raise UnsafeOutputError(
                f"{output} does not record the time of its last load."
            )
        loads = loads.where(
            loaded_at > timestamp_micros(lit(applied_ids[-1] - _EPOCH_BATCH_ID))
        )
    if before:
        loads = loads.where(loaded_at < utc_midnight(before))
    load_day = utc_day(loaded_at).alias("last_load_day")
    daily_spend = user_spend(
        loads, load_day, load_days=lit(1), last_load=F.max(loaded_at)
    )
    daily_spend = materialize(daily_spend, "increments", "last_load_day")

    is_same_load_day = (F.count("*") > 1) & (
        F.min("last_load_day") == F.max("last_load_day")
    )
    aggregations = {
        "total_spend": F.sum("total_spend"),
        "transaction_count": F.sum("transaction_count"),
        "load_days": F.sum("load_days") - is_same_load_day.cast("int"),
        "last_load_day": F.max("last_load_day"),
    }
    batch_ids = daily_spend.groupBy("last_load_day").agg(
        unix_micros(F.max("last_load")) + _EPOCH_BATCH_ID
    )
    for day, batch_id in sorted(batch_ids.collect()):
        increment = filter_by_days(daily_spend, "last_load_day", [day]).drop(
            "last_load"
        )
        table.upsert(table.combined_with(increment, aggregations), batch_id)
        log.info("Applied the loads of %s to %s.", day, output)
    return table.read()


def _read_payments(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    """Read payments with the source's own schema, since amounts may be numbers or strings."""
    payments = read_table(spark, source)
    files.require_columns_present(
        payments.columns, source, ["user_id", "amount", *extra_columns]
    )
    return payments
