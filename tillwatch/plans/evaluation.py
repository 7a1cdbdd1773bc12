"""Queries that evaluate the spend rule, the saved models and the analyst labels behind both."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import evaluation
from tillwatch.models.scoring import score
from tillwatch.models.store import load_model, load_versions
from tillwatch.operators import reviews
from tillwatch.operators.features import scoring_features
from tillwatch.operators.labels import reviewed_windows
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import Dataset, load, get_table_path


def label_threshold_sweep(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compute the confusion matrix against analyst labels for each spend threshold."""
    return evaluation.threshold_sweep(_load_examples(spark, data_dir))


LABEL_THRESHOLD_SWEEP_SQL = f"""
    WITH examples AS {sql.EXAMPLES}
    SELECT spend_threshold,
           count(*) FILTER (label = 1) AS true_positives,
           count(*) FILTER (label = 0) AS false_positives,
           (SELECT count(*) FROM examples WHERE label = 1) - true_positives AS false_negatives,
           (SELECT count(*) FROM examples WHERE label = 0) - false_positives AS true_negatives
    FROM (SELECT unnest([1000, 2500, 5000, 7500, 10000, 15000, 25000, 50000]) AS spend_threshold)
    LEFT JOIN examples ON total_spend > spend_threshold GROUP BY spend_threshold"""


def model_cutoff_report(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Report the current model's precision, recall and missed fraud spend at each cutoff."""
    return evaluation.cutoff_report(_load_scored_examples(spark, data_dir))


MODEL_CUTOFF_REPORT_SQL = f"""
    WITH examples AS {sql.scored(sql.EXAMPLES)}
    SELECT cutoff_percent, count(label) AS flagged_count,
           count(*) FILTER (label = 1) AS true_positives,
           true_positives / nullif(flagged_count, 0) AS fraud_precision,
           true_positives / (SELECT nullif(sum(label), 0) FROM examples) AS fraud_recall,
           (SELECT coalesce(sum(total_spend), 0) FROM examples
            WHERE label = 1 AND fraud_probability <= cutoff_percent / 100) AS missed_spend
    FROM (SELECT unnest(range(5, 100, 5))::INT AS cutoff_percent)
    LEFT JOIN examples ON fraud_probability > cutoff_percent / 100 GROUP BY cutoff_percent"""


def model_calibration(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compare the current model's predicted probabilities with analyst-confirmed fraud rates."""
    return evaluation.calibration(_load_scored_examples(spark, data_dir))


MODEL_CALIBRATION_SQL = f"""
    SELECT least(floor(10 * fraud_probability), 9)::INT AS probability_band,
           count(*) AS example_count, avg(fraud_probability) AS mean_probability,
           avg(label) AS fraud_rate
    FROM {sql.scored(sql.EXAMPLES)} GROUP BY probability_band"""


def model_ranking_quality(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Compute the exact ROC AUC, average precision and Brier score of every saved model."""
    models = load_versions(spark, get_table_path(data_dir, "fraud_models"))
    return evaluation.version_quality(_load_examples(spark, data_dir), models)


MODEL_RANKING_QUALITY_SQL = f"""
    WITH ranked AS (
        SELECT *, avg(label) OVER (PARTITION BY model_version ORDER BY z DESC) AS share_above,
               sum(1 - label) OVER (PARTITION BY model_version ORDER BY z)
               - sum(1 - label) OVER (PARTITION BY model_version, z) / 2 AS beaten
        FROM {sql.cross_join_models(sql.EXAMPLES)})
    SELECT model_version, count(label) AS example_count, count(*) FILTER (label = 1) AS fraud_count,
           sum(beaten * label) / nullif(fraud_count * (example_count - fraud_count), 0) AS roc_auc,
           avg(share_above) FILTER (label = 1) AS average_precision,
           avg(pow(1 / (1 + exp(-z)) - label, 2)) AS brier_score
    FROM fraud_models LEFT JOIN ranked USING (model_version) GROUP BY model_version"""


def model_version_comparison(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Count each saved model's disagreements with the current model, per day of the archive."""
    models = load_versions(spark, get_table_path(data_dir, "fraud_models"))
    features = scoring_features(load(spark, data_dir, "transactions"))
    return evaluation.version_disagreement(features, models)


MODEL_VERSION_COMPARISON_SQL = f"""
    SELECT model_version, window_start::DATE AS window_day, count(*) AS window_count,
           count(*) FILTER (z > 0) AS flagged_count,
           count(*) FILTER (z > 0 AND current_z <= 0) AS only_this,
           count(*) FILTER (z <= 0 AND current_z > 0) AS only_current
    FROM (SELECT *, arg_max(z, model_version) OVER (PARTITION BY window_start, user_id) AS current_z
          FROM {sql.cross_join_models(sql.scoring_windows("transactions"))})
    GROUP BY ALL"""


def review_agreement(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Report daily analyst disagreements, overturned verdicts and mean time to first verdict."""
    return reviews.review_agreement(load(spark, data_dir, "window_reviews"))


REVIEW_AGREEMENT_SQL = """
    SELECT window_start::DATE AS window_day, count(*) AS reviewed_windows,
           count(*) FILTER (labels IS NULL) AS undecided_windows,
           count(*) FILTER (len(labels) > 1) AS rechecked_windows,
           count(*) FILTER (list_unique(labels) > 1) AS disputed_windows,
           count(*) FILTER (labels[1] <> labels[-1]) AS overturned_windows,
           avg(epoch(decided_at - window_start) / 3600) AS hours_to_verdict
    FROM (SELECT window_start, min(reviewed_at) FILTER (label IN (0, 1)) AS decided_at,
                 list(label ORDER BY reviewed_at, review_id) FILTER (label IN (0, 1)) AS labels
          FROM window_reviews WHERE user_id IS NOT NULL GROUP BY window_start, user_id)
    GROUP BY window_day"""


def _load_examples(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    feature_store = load(spark, data_dir, "feature_store")
    return reviewed_windows(feature_store, load(spark, data_dir, "window_reviews"))


def _load_scored_examples(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    model = load_model(spark, get_table_path(data_dir, "fraud_models"))
    return score(_load_examples(spark, data_dir), model)
