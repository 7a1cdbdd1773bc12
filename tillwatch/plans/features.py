"""Queries that compute spend features from the transaction archive."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import features, history
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import Dataset, load

_PAYMENT_COLUMNS = ("event_id", "user_id", "amount", "event_time")


def window_features(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compute 5-minute features over the full archive using the feature stream's logic."""
    return features.window_features(load(spark, data_dir, "transactions"))


WINDOW_FEATURES_SQL = f"SELECT * FROM {sql.windows('transactions', 300)}"


def scoring_features(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compute 30-second features over the full archive using the scoring stream's logic."""
    return features.scoring_features(load(spark, data_dir, "transactions"))


SCORING_FEATURES_SQL = f"SELECT * FROM {sql.scoring_windows('transactions')}"


def multi_duration_features(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compute features from valid payments over 30-second, 5-minute, hourly and daily windows."""
    return features.compute_multi_duration_features(
        load(spark, data_dir, "transactions")
    )


MULTI_DURATION_FEATURES_SQL = f"""
    SELECT window_seconds, {sql.window_start("event_time", "window_seconds")} AS window_start,
           user_id, {sql.SPEND_AGGREGATES}
    FROM (SELECT *, unnest([30, 300, 3600, 86400]) AS window_seconds FROM {sql.VALID_PAYMENTS})
    GROUP BY ALL"""


def trailing_spend_features(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each valid payment with its user's trailing 5-minute and 24-hour spend."""
    return history.with_trailing_spend(
        load(spark, data_dir, "transactions").select(*_PAYMENT_COLUMNS)
    )


TRAILING_SPEND_FEATURES_SQL = f"""
    SELECT event_id, user_id, amount, event_time,
           sum(amount) OVER last_5m AS spend_5m, count(*) OVER last_5m AS count_5m,
           sum(amount) OVER last_24h AS spend_24h, count(*) OVER last_24h AS count_24h
    FROM {sql.VALID_PAYMENTS}
    WINDOW last_5m AS (PARTITION BY user_id ORDER BY epoch_us(event_time)
                       RANGE 299999999 PRECEDING),
           last_24h AS (PARTITION BY user_id ORDER BY epoch_us(event_time)
                        RANGE 86399999999 PRECEDING)"""


def features_as_of_transaction(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """As-of join each payment to its user's latest stored features available at event time."""
    payments_df = load(spark, data_dir, "transactions").select(*_PAYMENT_COLUMNS)
    return history.with_features_as_of(
        payments_df, load(spark, data_dir, "feature_store")
    )


FEATURES_AS_OF_TRANSACTION_SQL = f"""
    SELECT event_id, paid.user_id, amount, event_time, window_end, {sql.FEATURES}
    FROM transactions AS paid
    ASOF LEFT JOIN (
        SELECT *, window_end + INTERVAL 10 MINUTE AS available_at FROM feature_store
        QUALIFY row_number() OVER (PARTITION BY user_id, window_end
                                   ORDER BY {sql.COMPLETENESS_ORDER}) = 1) AS kept
    ON paid.user_id = kept.user_id AND event_time >= available_at"""


def train_serve_skew(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Measure daily skew between 5-minute training features and 30-second serving features."""
    return features.train_serve_skew(load(spark, data_dir, "transactions"))


TRAIN_SERVE_SKEW_SQL = f"""
    SELECT window_start::DATE AS window_day, count(*) AS window_count,
           count(*) FILTER (spend > 10000) AS labelled_windows,
           count(*) FILTER (spend > 10000 AND peak <= 10000) AS hidden_windows,
           count(*) FILTER (known BETWEEN 1 AND payments - 1) AS mixed_null_windows
    FROM (SELECT {sql.window_start("event_time", 300)} AS window_start, user_id,
                 sum(amount) AS spend, max(short_spend) AS peak, count(amount) AS known,
                 count(*) AS payments
          FROM (SELECT *, sum(amount) OVER (
                    PARTITION BY user_id, {sql.window_start("event_time", 30)}) AS short_spend
                FROM transactions WHERE event_time IS NOT NULL AND coalesce(isfinite(amount), true))
          GROUP BY ALL)
    GROUP BY window_day"""


def cleaning_label_impact(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the windows whose features change when duplicates and invalid amounts are removed."""
    return features.compute_cleaning_impact(load(spark, data_dir, "transactions"))


CLEANING_LABEL_IMPACT_SQL = f"""
    WITH cleaned AS (SELECT DISTINCT * FROM transactions WHERE {sql.HAS_VALID_AMOUNT})
    SELECT raw.window_start, raw.user_id,
           raw.total_spend AS raw_total, raw.transaction_count AS raw_count,
           coalesce(raw_total > 10000, false)::INT AS raw_label,
           coalesce(clean.total_spend, 0) AS clean_total,
           coalesce(clean.transaction_count, 0) AS clean_count,
           (clean_total > 10000)::INT AS clean_label
    FROM {sql.windows("transactions", 300)} AS raw
    LEFT JOIN {sql.windows("cleaned", 300)} AS clean
        ON raw.window_start = clean.window_start AND raw.user_id IS NOT DISTINCT FROM clean.user_id
    WHERE raw_count <> clean_count"""
