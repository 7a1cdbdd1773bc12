"""Streaming job that incrementally updates the fraud model from analyst reviews."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.functions.times import utc_day
from tillwatch.models import newton
from tillwatch.models.scoring import LogisticModel
from tillwatch.models.store import load_logistic, publish_model, list_published_versions
from tillwatch.operators.keyed import days_in
from tillwatch.operators.labels import reviewed_windows
from tillwatch.sources.tables import read_days
from tillwatch.sources.topics import CATCH_UP, Intake
from tillwatch.streaming.runner import StreamJob, cached
from tillwatch.streaming.state import Handover


def start_model_updates(
    spark: SparkSession,
    reviews: str,
    store: str,
    model: str,
    registry: str,
    checkpoint: str,
    *,
    intake: Intake = CATCH_UP,
    half_life: int = 100_000,
) -> StreamingQuery:
    """Train on review files as they arrive, publishing a new model version per micro-batch.

    An empty registry is seeded with the logistic `model`. A scoring stream started on the registry
    with `follow_model` loads each version without a restart. If a version is published externally,
    training continues from it. A review's weight halves with every `half_life` subsequent reviews,
    and a window that is reviewed again in a later batch counts again.
    """
    job = StreamJob(spark, "model update", checkpoint, intake)
    state_store = Handover(spark, checkpoint)
    if not list_published_versions(spark, registry):
        seed_model = load_logistic(spark, model)
        publish_model(
            spark,
            dataclasses.replace(seed_model, version=seed_model.version or 1),
            registry,
        )

    def compute_next_state(reviews_df: DataFrame, previous_state: dict | None) -> dict:
        current = load_logistic(spark, registry)
        prior = newton.Belief.loosely_in(current)
        if previous_state and LogisticModel(**previous_state["model"]) == current:
            prior = newton.Belief(**previous_state["belief"])
        days = days_in(
            reviews_df.select(utc_day(col("window_start")).alias("day")), "day"
        )
        windows_df = read_days(spark, store, schemas.FEATURE_ROW, days)
        with cached(reviewed_windows(windows_df, reviews_df)) as labeled_df:
            posterior = newton.update(prior, labeled_df, half_life)
        if posterior.examples > prior.examples:
            current = dataclasses.replace(
                posterior.model(current.version + 1), cutoff=current.cutoff
            )
        return {
            "model": dataclasses.asdict(current),
            "belief": dataclasses.asdict(posterior),
        }

    def update_model(reviews_df: DataFrame, batch_id: int) -> None:
        # Save the state before publishing the model, so a retry never trains on a batch twice.
        if not (state := state_store.already_left(batch_id)):
            state = compute_next_state(reviews_df, state_store.receive(batch_id))
            state_store.leave(batch_id, state)
        publish_model(spark, LogisticModel(**state["model"]), registry)

    return job.for_each_batch(
        job.table(reviews, schemas.REVIEW), update_model, outputs=[]
    )
