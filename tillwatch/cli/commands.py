"""CLI command registry: batch jobs, streams, and utilities for inspecting their output."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch import plans
from tillwatch.cli.options import Settings, get_converter
from tillwatch.errors import TillwatchError
from tillwatch.jobs import (
    archive,
    corrections,
    end_to_end,
    feature_store,
    rollout,
    scoring,
    spend,
    training,
    unsupervised,
)
from tillwatch.sources import storage
from tillwatch.sources.dataset import TABLES, get_table_path
from tillwatch.sources.files import replace_table
from tillwatch.sources.tables import read_table, open_mutable_table
from tillwatch.streaming import alerts, features, holds, learning, monitoring
from tillwatch.streaming import archive as archive_streams
from tillwatch.streaming import scoring as scoring_streams
from tillwatch.streaming.metrics import MetricsTable


def run_query(
    spark: SparkSession,
    name: str,
    data: str | None = None,
    table: Settings = (),
    argument: Settings = (),
    output: str | None = None,
) -> DataFrame:
    """Run a built-in query, optionally overwriting a Parquet table with the result.

    Input tables are read from the `data` directory unless `table` overrides their paths by name.
    `argument` sets a query-specific parameter, such as a date.
    """
    if not (query := plans.get_query_catalog().get(name)):
        raise TillwatchError(
            f"There is no query {name}. `tillwatch queries` lists them."
        )
    if unknown_tables := dict(table).keys() - TABLES.keys():
        raise TillwatchError(
            f"{', '.join(sorted(unknown_tables))} is not among {', '.join(TABLES)}."
        )
    table_paths = {
        table_name: get_table_path(data, table_name) for table_name in TABLES if data
    } | dict(table)
    if output:
        storage.require_no_path_overlap(spark, output, *table_paths.values())
    result_df = query(
        spark,
        table_paths,
        **{key: _parse_query_argument(query, key, text) for key, text in argument},
    )
    return replace_table(result_df, output) if output else result_df


def show_table(spark: SparkSession, table: str) -> DataFrame:
    """Show the schema and first rows of any table written by a job or stream."""
    df = read_table(spark, table)
    df.printSchema()
    return df


def show_metrics(spark: SparkSession, metrics: str) -> DataFrame:
    """Show a stream's metrics, newest first. By default they are in `<checkpoint>/metrics`."""
    return (
        MetricsTable(spark, metrics)
        .read()
        .orderBy("batch_id", "metric", ascending=False)
    )


def show_superseded(spark: SparkSession, table: str) -> None:
    """List a table's superseded directories, which a retention job can safely delete."""
    if mutable_table := open_mutable_table(spark, table):
        for directory in mutable_table.superseded_folders():
            print(directory)


def _parse_query_argument(query: plans.Query, name: str, text: str) -> object:
    parameter = inspect.signature(query).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise TillwatchError(f"The query {query.__name__} has no parameter {name}.")
    try:
        return get_converter(parameter)(text)
    except ValueError:
        raise TillwatchError(f"{text} is no valid value for {name}.") from None


COMMANDS: dict[str, Callable] = {
    "user-spend": spend.total_user_spend,
    "spend-report": spend.write_spend_report,
    "spend-increments": spend.apply_spend_increments,
    "preview-spend": spend.preview_user_spend,
    "load-exports": archive.load_exports,
    "merge-exports": archive.merge_exports,
    "apply-corrections": corrections.apply_corrections,
    "deduplicate": archive.deduplicate_archive,
    "repair-dead-letters": archive.repair_dead_letters,
    "active-users": archive.summarize_active_users,
    "publish": archive.publish_transactions,
    "publish-synthetic": archive.publish_synthetic,
    "divide-store": feature_store.divide_store,
    "backfill-store": feature_store.backfill_store,
    "compact-store": feature_store.compact_store,
    "latest-features": feature_store.publish_latest_features,
    "label-reviews": feature_store.label_reviewed_windows,
    "train": training.train_on_spend_rule,
    "train-on-reviews": training.train_on_reviews,
    "train-on-scoring-windows": training.train_on_scoring_windows,
    "train-forest": training.train_forest_on_reviews,
    "tune": training.tune_regularization,
    "backtest": training.backtest_retraining,
    "recalibrate": training.recalibrate_model,
    "choose-cutoff": training.choose_cutoff,
    "release-model": rollout.release_model,
    "promote-model": rollout.promote_model,
    "export-model": rollout.export_model,
    "segment-users": unsupervised.segment_users,
    "find-anomalies": unsupervised.find_anomalies,
    "score-archive": scoring.score_archive,
    "score-store": scoring.score_store,
    "features-train-score": end_to_end.features_train_score,
    "live": end_to_end.start_live_streams,
    "stream-features": features.start_feature_stream,
    "stream-deduplicated-features": features.start_deduplicated_feature_stream,
    "stream-revised-features": features.start_revising_feature_stream,
    "stream-sessions": features.start_session_stream,
    "stream-scores": scoring_streams.start_scoring_stream,
    "flush-scores": scoring_streams.flush_open_windows,
    "stream-payment-holds": holds.start_payment_holds,
    "stream-sliding-scores": scoring_streams.start_sliding_scoring_stream,
    "stream-flagged-payments": scoring_streams.start_flagged_payment_stream,
    "stream-model-updates": learning.start_model_updates,
    "stream-early-alerts": alerts.start_early_alerts,
    "stream-baseline-alerts": alerts.start_baseline_alerts,
    "stream-unfamiliar-payments": alerts.start_unfamiliar_payment_alerts,
    "stream-alert-cases": alerts.start_alert_cases,
    "stream-payment-archive": archive_streams.start_payment_archive,
    "stream-prediction-archive": archive_streams.start_prediction_archive,
    "stream-dead-letters": archive_streams.start_dead_letter_stream,
    "stream-user-spend": monitoring.start_running_spend,
    "stream-dashboard": monitoring.start_fraud_dashboard,
    "stream-heavy-users": monitoring.start_heavy_user_stream,
    "show-table": show_table,
    "show-metrics": show_metrics,
    "show-predictions": scoring.read_predictions,
    "show-superseded": show_superseded,
    "query": run_query,
}
