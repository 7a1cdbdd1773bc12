"""Queries that aggregate spend per user."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import spend as jobs
from tillwatch.operators import spend
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import Dataset, load, get_table_path
from tillwatch.sources.topics import BACKLOG
from tillwatch.sources.workspace import write_temp_text_files, new_scratch_path
from tillwatch.streaming.monitoring import open_running_spend_table, start_running_spend

_VALID_EXPORTS_SQL = f"""(
    SELECT user_id, loaded_at, spelt, CASE
        WHEN regexp_full_match(spelt, '{sql.INFINITY_PATTERN}|nan') THEN try_cast(spelt AS DOUBLE)
        WHEN regexp_full_match(spelt, '{sql.DECIMAL_PATTERN}[df]?')
            THEN try_cast(rtrim(spelt, 'df') AS DOUBLE)
        WHEN hex.sign <> '-' AND hex.whole || hex.fraction <> ''
            THEN ('0x' || hex.whole || hex.fraction)::UBIGINT
                 * pow(2, hex.exponent::INT - 4 * length(hex.fraction))
        END AS amount
    FROM (SELECT user_id, loaded_at, {sql.normalize_text("amount")} AS spelt,
                 regexp_extract(spelt, '^{sql.HEX_FLOAT_PATTERN}$',
                                ['sign', 'whole', 'fraction', 'exponent']) AS hex
          FROM raw_transactions)
    WHERE amount > 0)"""


def user_spend(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Aggregate spend per user from the typed archive, using the spend table's rules."""
    return spend.user_spend(load(spark, data_dir, "transactions"))


USER_SPEND_SQL = """
    SELECT user_id, sum(amount) AS total_spend, count(*) AS transaction_count
    FROM transactions WHERE amount > 0 GROUP BY user_id"""


def known_user_spend(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Aggregate archived spend per non-null user using the report's rules, sorted by user."""
    return spend.order_by_user(
        spend.aggregate_known_user_spend(load(spark, data_dir, "transactions"))
    )


KNOWN_USER_SPEND_SQL = """
    SELECT user_id, sum(amount) AS total_spend, count(*) AS transaction_count FROM transactions
    WHERE user_id IS NOT NULL AND amount > 0 AND NOT isnan(amount) GROUP BY user_id"""


def job_user_spend(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Run the user spend batch job on the raw exports and return its output."""
    source_path = get_table_path(data_dir, "raw_transactions")
    return jobs.total_user_spend(
        spark, source_path, new_scratch_path(spark, "user-spend")
    )


JOB_USER_SPEND_SQL = f"""
    SELECT user_id, sum(amount) AS total_spend, count(*) AS transaction_count
    FROM {_VALID_EXPORTS_SQL} GROUP BY user_id"""


def user_spend_first_rows(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Write the spend table and return its first ten users in report order."""
    table_path = new_scratch_path(spark, "user-spend")
    jobs.total_user_spend(
        spark, get_table_path(data_dir, "raw_transactions"), table_path
    )
    return jobs.preview_user_spend(spark, table_path)


USER_SPEND_FIRST_ROWS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY user_id NULLS LAST))::INT AS row_no, *
    FROM ({JOB_USER_SPEND_SQL}) QUALIFY row_no <= 10"""


def job_spend_report(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Build the CSV report of spend per non-null user from the recorded JSON Lines."""
    jsonl_path = write_temp_text_files(
        load(spark, data_dir, "transaction_lines").select("line")
    )
    return jobs.write_spend_report(
        spark, jsonl_path, new_scratch_path(spark, "spend-report")
    )


JOB_SPEND_REPORT_SQL = f"""
    SELECT user_id, sum(amount) AS total_spend, count(*) AS transaction_count
    FROM (SELECT body ->> '$.user_id' AS user_id,
                 {sql.number("(body ->> '$.amount')", f"{sql.DECIMAL_PATTERN}|{sql.INFINITY_PATTERN}")} AS amount
          FROM {sql.with_json("transaction_lines", "line")})
    WHERE user_id IS NOT NULL AND amount > 0 GROUP BY user_id"""


def user_spend_incremental(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Build the spend table incrementally from the raw exports, one load day at a time."""
    source_path = get_table_path(data_dir, "raw_transactions")
    return jobs.apply_spend_increments(
        spark, source_path, new_scratch_path(spark, "user-spend")
    )


USER_SPEND_INCREMENTAL_SQL = f"""
    SELECT user_id, sum(amount) AS total_spend, count(*) AS transaction_count,
           count(DISTINCT loaded_at::DATE) AS load_days, max(loaded_at::DATE) AS last_load_day
    FROM {_VALID_EXPORTS_SQL} GROUP BY user_id"""


def spend_rules_reconcile(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the users whose results would differ between the spend table and the CSV report."""
    return spend.reconcile_rules(load(spark, data_dir, "raw_transactions"))


SPEND_RULES_RECONCILE_SQL = f"""
    SELECT user_id, sum(amount) AS table_total, count(*) AS table_count,
           sum(amount) FILTER (reported) AS report_total, count(*) FILTER (reported) AS report_count
    FROM (SELECT *, user_id IS NOT NULL
                    AND regexp_full_match(spelt, '{sql.DECIMAL_PATTERN}|{sql.INFINITY_PATTERN}') AS reported
          FROM {_VALID_EXPORTS_SQL})
    GROUP BY user_id HAVING table_count <> report_count"""


def top_spenders_daily(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the top ten spenders per day, with their share of that day's spend."""
    return spend.get_daily_top_spenders(load(spark, data_dir, "transactions"))


TOP_SPENDERS_DAILY_SQL = f"""
    SELECT event_day,
           (row_number() OVER (PARTITION BY event_day
                               ORDER BY round(total_spend, 2) DESC, user_id))::INT AS spend_rank,
           user_id, total_spend, transaction_count,
           total_spend / sum(total_spend) OVER (PARTITION BY event_day) AS spend_share
    FROM (SELECT event_time::DATE AS event_day, user_id, {sql.SPEND_AGGREGATES}
          FROM {sql.VALID_PAYMENTS} GROUP BY ALL)
    QUALIFY spend_rank <= 10"""


def stream_running_user_spend(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Stream the payment topic into a table of running spend totals per user."""
    topic = get_table_path(data_dir, "transaction_events")
    run_dir = new_scratch_path(spark, "running-spend")
    start_running_spend(
        spark, topic, f"{run_dir}/spend", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return open_running_spend_table(spark, f"{run_dir}/spend").read()


STREAM_RUNNING_USER_SPEND_SQL = f"""
    SELECT user_id, sum(amount) AS total_spend, count(*) AS transaction_count,
           max(event_time) AS last_event_time
    FROM {sql.TOPIC_PAYMENTS} WHERE {sql.HAS_VALID_AMOUNT} GROUP BY user_id"""
