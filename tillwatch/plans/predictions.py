"""Queries that build dashboards, alert cases and rankings from predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.evaluation import flag_reasons
from tillwatch.models.scoring import score
from tillwatch.models.store import load_logistic, load_model
from tillwatch.operators import predictions, reviews
from tillwatch.operators.features import scoring_features
from tillwatch.operators.labels import get_usable_windows
from tillwatch.operators.messages import parse_predictions
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import Dataset, load, get_table_path
from tillwatch.sources.files import read_parquet
from tillwatch.sources.topics import BACKLOG
from tillwatch.sources.workspace import new_scratch_path
from tillwatch.streaming.alerts import start_alert_cases
from tillwatch.streaming.archive import ARCHIVED_PREDICTION, start_prediction_archive
from tillwatch.streaming.monitoring import open_dashboard_table, start_fraud_dashboard


def consume_predictions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Stream the predictions topic into a typed table."""
    topic_path = get_table_path(data_dir, "prediction_events")
    run_dir = new_scratch_path(spark, "predictions")
    start_prediction_archive(
        spark, topic_path, f"{run_dir}/table", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return read_parquet(spark, f"{run_dir}/table", ARCHIVED_PREDICTION).drop(
        "msg_partition"
    )


CONSUME_PREDICTIONS_SQL = f"SELECT * EXCLUDE (value) FROM {sql.PREDICTIONS}"


def stream_fraud_dashboard(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the dashboard's hourly prediction counts, fraud rate, and flagged spend and users."""
    topic_path = get_table_path(data_dir, "prediction_events")
    run_dir = new_scratch_path(spark, "dashboard")
    start_fraud_dashboard(
        spark, topic_path, f"{run_dir}/hours", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return open_dashboard_table(spark, f"{run_dir}/hours").read()


STREAM_FRAUD_DASHBOARD_SQL = f"""
    SELECT {sql.window_start("received_at", 3600)} AS hour_start, count(*) AS prediction_count,
           count(*) FILTER (prediction = 1) AS fraud_count,
           fraud_count / prediction_count AS fraud_rate,
           coalesce(sum(total_spend) FILTER (prediction = 1), 0) AS flagged_spend,
           count(DISTINCT user_id) FILTER (prediction = 1) AS flagged_users
    FROM {sql.PREDICTIONS} WHERE prediction IS NOT NULL GROUP BY hour_start"""


def fraud_alert_cases(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Sessionize each user's fraud predictions into alert cases, one per incident."""
    return predictions.build_alert_cases(
        parse_predictions(load(spark, data_dir, "prediction_events"))
    )


FRAUD_ALERT_CASES_SQL = f"""
    SELECT user_id, min(received_at) AS opened_at, max(received_at) AS last_alert_at,
           count(*) AS alert_count, max(total_spend) AS peak_spend,
           max(fraud_probability) AS peak_probability
    FROM (SELECT *, count(*) FILTER (after_pause)
                        OVER (PARTITION BY user_id ORDER BY received_at) AS case_no
          FROM (SELECT *, received_at - INTERVAL 30 MINUTE > lag(received_at)
                              OVER (PARTITION BY user_id ORDER BY received_at) AS after_pause
                FROM {sql.PREDICTIONS} WHERE prediction = 1 AND user_id IS NOT NULL))
    GROUP BY user_id, case_no"""


def stream_alert_cases(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Stream the predictions topic into alert cases, appending each once its session closes."""
    topic_path = get_table_path(data_dir, "prediction_events")
    run_dir = new_scratch_path(spark, "cases")
    start_alert_cases(
        spark, topic_path, f"{run_dir}/cases", f"{run_dir}/checkpoint", intake=BACKLOG
    ).awaitTermination()
    return read_parquet(spark, f"{run_dir}/cases", predictions.ALERT_CASE_SCHEMA)


STREAM_ALERT_CASES_SQL = f"""
    SELECT * FROM ({FRAUD_ALERT_CASES_SQL})
    WHERE last_alert_at + INTERVAL 40 MINUTE
          <= (SELECT date_trunc('millisecond', max(received_at)) FROM prediction_events)"""


def riskiest_users(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the top 100 users by number of fraud predictions."""
    return predictions.riskiest_users(load(spark, data_dir, "prediction_events"))


RISKIEST_USERS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY fraud_count DESC, peak_probability DESC NULLS LAST,
                                        user_id))::INT AS risk_rank, *
    FROM (SELECT user_id, count(*) FILTER (prediction = 1) AS fraud_count,
                 count(*) AS prediction_count, max(fraud_probability) AS peak_probability
          FROM (SELECT DISTINCT value, user_id, prediction, fraud_probability
                FROM {sql.PREDICTIONS} WHERE user_id IS NOT NULL AND prediction IS NOT NULL)
          GROUP BY user_id HAVING fraud_count > 0)
    QUALIFY risk_rank <= 100"""


def fraud_by_device_location(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Aggregate archived spend and flagged payments by device and location, with subtotals."""
    transactions_df = load(spark, data_dir, "transactions")
    model = load_model(spark, get_table_path(data_dir, "fraud_models"))
    scored_df = score(scoring_features(transactions_df), model)
    return predictions.fraud_by_device_location(transactions_df, scored_df)


FRAUD_BY_DEVICE_LOCATION_SQL = f"""
    SELECT device, location, count(*) AS transaction_count, sum(amount) AS total_spend,
           count(*) FILTER (prediction = 1) AS flagged_count,
           coalesce(sum(amount) FILTER (prediction = 1), 0) AS flagged_spend
    FROM (SELECT user_id, amount, {sql.window_start("event_time", 30)} AS window_start,
                 coalesce(nullif(lower(trim(device, ' ')), ''), 'unknown') AS device,
                 coalesce(nullif(lower(trim(location, ' ')), ''), 'unknown') AS location
          FROM {sql.VALID_PAYMENTS})
    LEFT JOIN {sql.scored(sql.scoring_windows("transactions"))} USING (window_start, user_id)
    GROUP BY CUBE (device, location) HAVING count(*) > 0"""


def prediction_stats(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Count the total and fraud predictions in the predictions topic."""
    predictions_df = parse_predictions(load(spark, data_dir, "prediction_events"))
    return predictions.compute_prediction_stats(
        predictions_df.dropna(subset="prediction")
    )


PREDICTION_STATS_SQL = f"""
    SELECT count(prediction) AS prediction_count, count(*) FILTER (prediction = 1) AS fraud_count
    FROM {sql.PREDICTIONS}"""


def prediction_reasons(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return deduplicated flagged windows for non-null users, with the top contributing feature."""
    model = load_logistic(spark, get_table_path(data_dir, "fraud_models"))
    return flag_reasons(
        get_usable_windows(load(spark, data_dir, "feature_store")), model
    )


PREDICTION_REASONS_SQL = f"""
    SELECT * EXCLUDE (prediction),
           CASE greatest(total_spend_effect, transaction_count_effect, avg_amount_effect)
               WHEN transaction_count_effect THEN 'transaction_count'
               WHEN total_spend_effect THEN 'total_spend' ELSE 'avg_amount' END AS main_reason
    FROM (SELECT window_start, user_id, prediction, fraud_probability,
                 (total_spend - avg(total_spend) OVER ()) * w_total_spend AS total_spend_effect,
                 (transaction_count - avg(transaction_count) OVER ()) * w_transaction_count
                     AS transaction_count_effect,
                 (avg_amount - avg(avg_amount) OVER ()) * w_avg_amount AS avg_amount_effect
          FROM {sql.scored(sql.USABLE_WINDOWS)})
    WHERE prediction = 1"""


def review_queue(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the top 20 unlabelled windows per day by expected loss, for analyst review."""
    model = load_model(spark, get_table_path(data_dir, "fraud_models"))
    scored_df = score(get_usable_windows(load(spark, data_dir, "feature_store")), model)
    return reviews.review_queue(scored_df, load(spark, data_dir, "window_reviews"))


REVIEW_QUEUE_SQL = f"""
    SELECT window_day,
           (row_number() OVER (PARTITION BY window_day ORDER BY expected_loss DESC, window_start,
                               user_id))::INT AS queue_rank,
           window_start, user_id, {sql.FEATURES}, fraud_probability, expected_loss
    FROM (SELECT *, window_start::DATE AS window_day,
                 fraud_probability * total_spend AS expected_loss
          FROM {sql.scored(sql.USABLE_WINDOWS)} WHERE total_spend > 0)
    ANTI JOIN (FROM window_reviews WHERE label IN (0, 1)) USING (window_start, user_id)
    QUALIFY queue_rank <= 20"""
