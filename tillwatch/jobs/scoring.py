"""Jobs that apply a saved fraud model to stored data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from tillwatch import schemas
from tillwatch.defaults import PREDICTION_TOPIC, SCORING_WINDOW
from tillwatch.functions.fraud import has_usable_features
from tillwatch.jobs.figures import record_metrics
from tillwatch.models.scoring import score
from tillwatch.models.store import load_model
from tillwatch.operators.features import scoring_features
from tillwatch.operators.messages import parse_predictions
from tillwatch.sources import storage
from tillwatch.sources.files import replace_table
from tillwatch.sources.tables import read_since
from tillwatch.sources.topics import open_topic


def score_archive(
    spark: SparkSession,
    archive: str,
    model: str,
    output: str,
    window: timedelta = SCORING_WINDOW,
    since: date | None = None,
) -> DataFrame:
    """Score archived transactions with the scoring stream's logic, overwriting `output`.

    If `since` is set, only transactions on or after that UTC date are scored.
    """
    storage.require_no_path_overlap(spark, output, archive, model)
    features = scoring_features(
        read_since(spark, archive, schemas.TRANSACTION, since), window
    )
    return _write_scores(features, model, output)


def score_store(
    spark: SparkSession, store: str, model: str, output: str, since: date | None = None
) -> DataFrame:
    """Score the feature store, optionally from the UTC date `since`, overwriting `output`."""
    storage.require_no_path_overlap(spark, output, store, model)
    return _write_scores(
        read_since(spark, store, schemas.FEATURE_ROW, since), model, output
    )


def read_predictions(spark: SparkSession, topic: str) -> DataFrame:
    """Read all predictions from the beginning of a topic."""
    return parse_predictions(
        open_topic(topic, PREDICTION_TOPIC).read(spark).select("value")
    )


def _write_scores(features: DataFrame, model: str, output: str) -> DataFrame:
    """Write the scores, counting scored and unscored windows in the same pass."""
    spark = features.sparkSession
    observation = Observation()
    observed = features.observe(
        observation,
        count_if(has_usable_features()).alias("windows_scored"),
        count_if(~has_usable_features()).alias("windows_unscored"),
    )
    scored = score(observed, load_model(spark, model)).select(
        *schemas.SCORED_WINDOW.names
    )
    result = replace_table(scored, output)
    record_metrics(spark, output, **observation.get)
    return result
