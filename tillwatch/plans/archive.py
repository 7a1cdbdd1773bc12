"""Queries that load, correct and profile the transaction archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch import schemas
from tillwatch.functions.text import decode_payload, parse_json_fields
from tillwatch.jobs import archive as jobs
from tillwatch.operators.cleaning import profile_data_quality
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import Dataset, load, get_table_path
from tillwatch.sources.topics import open_topic
from tillwatch.sources.workspace import new_scratch_path


def load_raw_transactions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Parse the raw exports into accepted rows and quarantined rows with reject reasons."""
    exports_path = get_table_path(data_dir, "raw_transactions")
    scratch_dir = new_scratch_path(spark, "load")
    return jobs.load_exports(
        spark, exports_path, f"{scratch_dir}/accepted", f"{scratch_dir}/quarantine"
    )


LOAD_RAW_TRANSACTIONS_SQL = f"""
    SELECT *, CASE WHEN user_id IS NULL THEN 'no_user' WHEN amount IS NULL THEN 'bad_amount'
                   WHEN amount <= 0 THEN 'not_positive' WHEN event_time IS NULL THEN 'bad_time'
              END AS reject_reason
    FROM (SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount)
          FROM (SELECT * REPLACE ({sql.number("amount", sql.DECIMAL_PATTERN)} AS amount,
                                  {sql.parse_wire_time("event_time")} AS event_time)
                FROM raw_transactions))"""


def dedup_transactions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Deduplicate transactions by event id, counting the copies and distinct versions of each."""
    archive_path = get_table_path(data_dir, "transactions")
    scratch_dir = new_scratch_path(spark, "deduplicate")
    return jobs.deduplicate_archive(
        spark, archive_path, f"{scratch_dir}/kept", f"{scratch_dir}/unidentified"
    )


DEDUP_TRANSACTIONS_SQL = f"""
    SELECT {sql.PAYMENT_FIELDS}, (sum(identical) OVER same_id)::BIGINT AS copies,
           count(*) OVER same_id AS versions
    FROM (SELECT *, count(*) AS identical FROM transactions WHERE event_id IS NOT NULL GROUP BY ALL)
    WINDOW same_id AS (PARTITION BY event_id)
    QUALIFY row_number() OVER (same_id ORDER BY event_time, amount, user_id, device, location) = 1
"""


def merge_transactions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the archive after upserting new and corrected payments from the raw exports."""
    archive_path, exports_path = (
        get_table_path(data_dir, name) for name in ("transactions", "raw_transactions")
    )
    return jobs.merge_exports(
        spark, archive_path, exports_path, new_scratch_path(spark, "archive")
    )


MERGE_TRANSACTIONS_SQL = f"""
    WITH changes AS (
        SELECT {sql.PAYMENT_FIELDS} FROM ({LOAD_RAW_TRANSACTIONS_SQL})
        WHERE reject_reason IS NULL AND event_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY event_id ORDER BY loaded_at DESC, event_time DESC, amount DESC,
            user_id DESC, device DESC NULLS LAST, location DESC NULLS LAST) = 1)
    SELECT *, 'kept' AS merge_action FROM transactions ANTI JOIN changes USING (event_id)
    UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN transactions USING (event_id)
    UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN transactions USING (event_id)"""


def transaction_quality_profile(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return daily counts of the data quality issues that distort spend features."""
    return profile_data_quality(load(spark, data_dir, "transactions"))


TRANSACTION_QUALITY_PROFILE_SQL = """
    SELECT event_time::DATE AS event_day, count(*) AS row_count,
           count(*) FILTER (event_id IS NULL) AS null_event_ids,
           count(*) FILTER (user_id IS NULL) AS null_users,
           count(*) FILTER (amount IS NULL) AS null_amounts,
           count(*) FILTER (NOT isfinite(amount)) AS non_finite_amounts,
           count(*) FILTER (isfinite(amount) AND amount <= 0) AS non_positive_amounts,
           count(*) FILTER (copies > 1) AS repeated_id_rows
    FROM (SELECT *, count(event_id) OVER (PARTITION BY event_id) AS copies FROM transactions)
    GROUP BY event_day"""


def approx_active_users(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Estimate active users per hour, per day and overall from stored hourly sketches."""
    archive_path = get_table_path(data_dir, "transactions")
    return jobs.summarize_active_users(
        spark, archive_path, new_scratch_path(spark, "user-sketches")
    )


def job_publish_transactions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Publish the archive to a payment topic and read back each message with its parsed fields."""
    topic_path = new_scratch_path(spark, "topic")
    jobs.publish_transactions(
        spark, get_table_path(data_dir, "transactions"), topic_path
    )
    published = (
        open_topic(topic_path)
        .read(spark)
        .withColumn("message", decode_payload(col("value")))
    )
    return published.select(
        parse_json_fields(col("message"), schemas.WIRE_TRANSACTION), "message"
    )
