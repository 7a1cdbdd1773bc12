"""Queries that validate, backfill, compact and summarise the feature store."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.fraud import has_usable_features
from tillwatch.jobs import feature_store as jobs
from tillwatch.operators import feature_store
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import Dataset, load, get_table_path
from tillwatch.sources.workspace import new_scratch_path


def feature_store_backfill(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the feature store after upserting features recomputed from the archive."""
    archive_path = get_table_path(data_dir, "transactions")
    store_path = get_table_path(data_dir, "feature_store")
    return jobs.backfill_store(
        spark, archive_path, store_path, new_scratch_path(spark, "feature-store")
    )


_BACKFILL_MERGE_SQL = """
    SELECT *, 'kept' AS merge_action FROM feature_store AS stale
    ANTI JOIN fresh ON stale.window_start = fresh.window_start
                   AND stale.user_id IS NOT DISTINCT FROM fresh.user_id
    UNION ALL
    SELECT *, CASE WHEN EXISTS (SELECT 1 FROM feature_store AS stale
                                WHERE stale.window_start = fresh.window_start
                                  AND stale.user_id IS NOT DISTINCT FROM fresh.user_id)
                   THEN 'updated' ELSE 'inserted' END
    FROM fresh"""

FEATURE_STORE_BACKFILL_SQL = f"""
    WITH fresh AS {sql.windows("transactions", 300)} {_BACKFILL_MERGE_SQL}"""


def feature_store_partial_backfill(
    spark: SparkSession, data_dir: Dataset, start_date: date = date(2026, 9, 8)
) -> DataFrame:
    """Backfill the feature store from `start_date` onward, leaving earlier partitions untouched."""
    archive_path = get_table_path(data_dir, "transactions")
    store_path = new_scratch_path(spark, "feature-store")
    jobs.divide_store(spark, get_table_path(data_dir, "feature_store"), store_path)
    return jobs.backfill_store(spark, archive_path, store_path, store_path, start_date)


FEATURE_STORE_PARTIAL_BACKFILL_SQL = f"""
    WITH fresh AS (FROM {sql.windows("transactions", 300)} WHERE window_start >= DATE '2026-09-08')
    {_BACKFILL_MERGE_SQL}"""


def feature_store_reconcile(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Reconcile stored windows with the archive to show what a backfill would change per day."""
    store_df = load(spark, data_dir, "feature_store")
    transactions_df = load(spark, data_dir, "transactions")
    return feature_store.reconcile(store_df, transactions_df)


FEATURE_STORE_RECONCILE_SQL = f"""
    SELECT window_day, count(*) AS window_count,
           count(*) FILTER (stored_count IS NULL) AS missing_windows,
           count(*) FILTER (fresh_count IS NULL) AS unbacked_windows,
           count(*) FILTER (is_stale) AS stale_windows,
           count(*) FILTER (is_stale AND coalesce(was > 10000, false)
                                         <> coalesce(now > 10000, false)) AS changed_labels
    FROM (SELECT coalesce(kept.window_start, fresh.window_start)::DATE AS window_day,
                 kept.transaction_count AS stored_count, fresh.transaction_count AS fresh_count,
                 kept.total_spend AS was, fresh.total_spend AS now,
                 stored_count <> fresh_count OR stored_count = fresh_count
                     AND was IS DISTINCT FROM now AND coalesce(abs(was - now) > 0.005, true)
                     AS is_stale
          FROM (FROM feature_store QUALIFY row_number() OVER (
                    PARTITION BY window_start, user_id ORDER BY {sql.COMPLETENESS_ORDER}) = 1) AS kept
          FULL JOIN {sql.windows("transactions", 300)} AS fresh
              ON kept.window_start = fresh.window_start
              AND kept.user_id IS NOT DISTINCT FROM fresh.user_id)
    GROUP BY window_day"""


def feature_store_compaction(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compact the feature store, deduplicating it to one row per user and window."""
    store_path = get_table_path(data_dir, "feature_store")
    return jobs.compact_store(
        spark, store_path, new_scratch_path(spark, "feature-store")
    ).drop("window_day")


FEATURE_STORE_COMPACTION_SQL = f"""
    SELECT *, count(*) OVER same_window AS copies FROM feature_store
    WINDOW same_window AS (PARTITION BY window_start, user_id)
    QUALIFY row_number() OVER (same_window ORDER BY {sql.COMPLETENESS_ORDER}) = 1"""


def feature_store_audit(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Report duplicates, conflicting keys, unusable rows, class balance and mean spend per day."""
    return feature_store.audit(load(spark, data_dir, "feature_store"))


FEATURE_STORE_AUDIT_SQL = f"""
    SELECT window_day, row_count, key_count, conflicting_keys, unusable_rows, positive_rows,
           avg_total_spend
    FROM (SELECT window_start::DATE AS window_day, count(*) AS row_count,
                 count(*) FILTER (NOT {sql.HAS_USABLE_FEATURES}) AS unusable_rows,
                 count(*) FILTER ({sql.HAS_USABLE_FEATURES} AND total_spend > 10000) AS positive_rows,
                 coalesce(avg(total_spend) FILTER ({sql.HAS_USABLE_FEATURES}), 0) AS avg_total_spend
          FROM feature_store GROUP BY window_day)
    JOIN (SELECT window_start::DATE AS window_day, count(*) AS key_count,
                 count(*) FILTER (variants > 1) AS conflicting_keys
          FROM (SELECT window_start, user_id, count(*) AS variants
                FROM (SELECT DISTINCT * FROM feature_store) GROUP BY ALL)
          GROUP BY window_day) USING (window_day)"""


def feature_stats(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compute the count and mean spend of all usable rows in the feature store."""
    store_df = load(spark, data_dir, "feature_store")
    return feature_store.compute_feature_stats(store_df.where(has_usable_features()))


FEATURE_STATS_SQL = f"""
    SELECT count(*) AS row_count, coalesce(avg(total_spend), 0) AS avg_total_spend
    FROM feature_store WHERE {sql.HAS_USABLE_FEATURES}"""


def feature_store_daily_rollup(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Deduplicate stored windows and roll them up into daily spend per user."""
    return feature_store.compute_daily_rollup(load(spark, data_dir, "feature_store"))


FEATURE_STORE_DAILY_ROLLUP_SQL = f"""
    SELECT window_start::DATE AS window_day, user_id, count(*) AS active_windows,
           sum(total_spend) AS total_spend, sum(transaction_count)::BIGINT AS transaction_count,
           sum(total_spend) / nullif(sum(transaction_count), 0) AS avg_amount,
           max(total_spend) AS peak_window_spend
    FROM ({FEATURE_STORE_COMPACTION_SQL}) WHERE isfinite(total_spend) GROUP BY window_day, user_id
"""


def latest_user_features(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Publish a lookup table of each user's latest usable features."""
    store_path = get_table_path(data_dir, "feature_store")
    return jobs.publish_latest_features(
        spark, store_path, new_scratch_path(spark, "latest-features")
    )


LATEST_USER_FEATURES_SQL = f"""
    SELECT * FROM feature_store WHERE user_id IS NOT NULL AND {sql.HAS_USABLE_FEATURES}
    QUALIFY row_number() OVER (PARTITION BY user_id
                               ORDER BY window_start DESC, {sql.COMPLETENESS_ORDER}) = 1"""


def approx_spend_quantiles(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of window spend per day."""
    return feature_store.compute_spend_quantiles(load(spark, data_dir, "feature_store"))


def feature_drift(
    spark: SparkSession,
    data_dir: Dataset,
    baseline_end: datetime = datetime(2026, 8, 31, tzinfo=UTC),
) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) against the baseline period."""
    return feature_store.compute_drift(
        load(spark, data_dir, "feature_store"), baseline_end
    )


FEATURE_DRIFT_SQL = f"""
    WITH binned AS (
        SELECT CASE WHEN window_start >= TIMESTAMPTZ '2026-08-31 00:00:00+00'
                    THEN window_start::DATE END AS window_day, feature_name,
               len([cut FOR cut IN [2, 4, 8, 32, 128, 512, 2048, 10000] IF x >= cut]) AS bin
        FROM (SELECT window_start, unnest([{sql.FEATURES}]) AS x,
                     unnest(['total_spend', 'transaction_count', 'avg_amount']) AS feature_name
              FROM feature_store WHERE {sql.HAS_USABLE_FEATURES})),
    shares AS (
        SELECT window_day, feature_name, each_bin, count(*) AS row_count,
               greatest(avg((bin = each_bin)::INT), 0.0001) AS part
        FROM (SELECT *, unnest(range(9)) AS each_bin FROM binned) GROUP BY ALL)
    SELECT today.window_day, feature_name, today.row_count,
           sum((today.part - baseline.part) * ln(today.part / baseline.part)) AS stability_index
    FROM shares AS today
    LEFT JOIN (FROM shares WHERE window_day IS NULL) AS baseline USING (feature_name, each_bin)
    WHERE today.window_day IS NOT NULL GROUP BY ALL"""
