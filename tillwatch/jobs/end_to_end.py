"""Jobs that orchestrate the streaming queries and model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.defaults import SPEND_THRESHOLD
from tillwatch.jobs.training import train_on_spend_rule
from tillwatch.sources.topics import BACKLOG, LIVE, Intake
from tillwatch.streaming.features import start_feature_stream
from tillwatch.streaming.scoring import open_score_table, start_scoring_stream


def features_train_score(
    spark: SparkSession,
    source: str,
    output: str,
    folder: str,
    threshold: float = SPEND_THRESHOLD,
) -> DataFrame:
    """Populate the feature store from a topic's backlog, train a model, then score the backlog.

    Predictions go to the `output` topic. `folder` holds the feature store, the model, the score
    table and a checkpoint for each stream, so a rerun processes only new messages. If a step
    fails, its error propagates and later steps do not run.
    """
    store, model, scores = (
        f"{folder}/{name}" for name in ("feature_store", "model", "scores")
    )
    start_feature_stream(
        spark, source, store, f"{folder}/checkpoints/features", intake=BACKLOG
    ).awaitTermination()
    train_on_spend_rule(spark, store, model, threshold)
    start_scoring_stream(
        spark,
        source,
        model,
        output,
        f"{folder}/checkpoints/scoring",
        intake=BACKLOG,
        scores=scores,
    ).awaitTermination()
    return open_score_table(spark, scores).read()


def start_live_streams(
    spark: SparkSession,
    source: str,
    store: str,
    model: str,
    output: str,
    checkpoints: str,
    *,
    intake: Intake = LIVE,
    follow_model: bool = False,
) -> list[StreamingQuery]:
    """Start the feature and scoring streams on one topic. They run concurrently until stopped."""
    feature_checkpoint = f"{checkpoints}/features"
    scoring_checkpoint = f"{checkpoints}/scoring"
    scoring_query = start_scoring_stream(
        spark,
        source,
        model,
        output,
        scoring_checkpoint,
        intake=intake,
        follow_model=follow_model,
    )
    try:
        feature_query = start_feature_stream(
            spark, source, store, feature_checkpoint, intake=intake
        )
    except Exception:
        scoring_query.stop()
        raise
    return [feature_query, scoring_query]
