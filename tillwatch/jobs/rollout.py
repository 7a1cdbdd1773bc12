"""Jobs that release and export models, and promote candidates that pass evaluation."""

import dataclasses
import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch import schemas
from tillwatch.models.evaluation import ranking_quality
from tillwatch.models.scoring import score
from tillwatch.models.store import (
    load_model,
    publish_model,
    list_published_versions,
    save_as_pipeline,
)
from tillwatch.operators.labels import reviewed_windows
from tillwatch.sources import storage
from tillwatch.sources.files import create_literal_df
from tillwatch.sources.tables import read_table

log = logging.getLogger(__name__)

COMPARISON_SCHEMA = schemas.schema(
    role=schemas.STRING,
    example_count=schemas.LONG,
    fraud_count=schemas.LONG,
    roc_auc=schemas.DOUBLE,
    average_precision=schemas.DOUBLE,
    brier_score=schemas.DOUBLE,
    in_service=schemas.BOOLEAN,
)


def release_model(spark: SparkSession, model: str, registry: str) -> int:
    """Publish a model as the registry's next version without evaluating it.

    To roll back, release an earlier model.
    """
    version = max(list_published_versions(spark, registry), default=0) + 1
    publish_model(
        spark, dataclasses.replace(load_model(spark, model), version=version), registry
    )
    log.info("Released %s as version %d of %s.", model, version, registry)
    return version


def export_model(spark: SparkSession, model: str, output: str) -> None:
    """Export a model as a Spark ML `PipelineModel` for external scoring, overwriting `output`."""
    storage.require_no_path_overlap(spark, output, model)
    save_as_pipeline(spark, load_model(spark, model), output)


def promote_model(
    spark: SparkSession,
    model: str,
    registry: str,
    store: str,
    reviews: str,
    tested_from: datetime,
) -> DataFrame:
    """Release a model only if it outperforms the registry's current one on recent analyst labels.

    The candidate must have a lower Brier score and an equal or higher ROC AUC on reviewed windows
    starting at or after `tested_from`, which should be held out from training. Returns the
    metrics of both models.
    """
    is_holdout = col("window_start") >= tested_from
    examples = reviewed_windows(
        read_table(spark, store, schemas.FEATURE_ROW).where(is_holdout),
        read_table(spark, reviews, schemas.REVIEW).where(is_holdout),
    )
    current, candidate = (
        score(examples, load_model(spark, path)).withColumn("role", lit(role))
        for role, path in (("current", registry), ("candidate", model))
    )
    metrics_df = ranking_quality(
        current.unionByName(candidate), "fraud_probability", ["role"]
    )
    metrics = {row.role: row for row in metrics_df.collect()}
    best_role = "candidate" if metrics and _is_better(**metrics) else "current"
    if best_role == "candidate":
        release_model(spark, model, registry)
    return create_literal_df(
        spark,
        [(*row, row.role == best_role) for row in metrics.values()],
        COMPARISON_SCHEMA,
    )


def _is_better(candidate: Row, current: Row) -> bool:
    if candidate.roc_auc is None:
        return False
    return (
        candidate.brier_score < current.brier_score
        and candidate.roc_auc >= current.roc_auc
    )
