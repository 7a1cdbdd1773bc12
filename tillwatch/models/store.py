"""Saving and loading fraud models.

A model path can point to any of these:

- a directory written by `save_model`;
- a registry of such directories, written by `publish_model`;
- a Parquet table with one row of logistic weights per `model_version`;
- a `PipelineModel` saved by Spark ML.
"""

import dataclasses
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession

from tillwatch import schemas
from tillwatch.errors import MissingInputError, TillwatchError
from tillwatch.models.scoring import (
    FraudModel,
    LogisticModel,
    SparkMlModel,
    from_spark_ml,
    to_spark_ml,
)
from tillwatch.sources import storage
from tillwatch.sources.files import read_parquet

_MANIFEST = "model.json"

# Glob matching the files that `save_model` or Spark ML writes to a model directory.
_MODEL_FILES = "{model.json,stages*,metadata}"


def save_model(spark: SparkSession, model: FraudModel, path: str) -> None:
    """Save or overwrite the model at `path`. The manifest, listing the features, is written last.

    Raises if the path is a table or a registry; use `publish_model` to add to a registry.
    """
    storage.require_safe_overwrite(spark, path, _MODEL_FILES)
    manifest = {"version": model.version, "cutoff": model.cutoff}
    if isinstance(model, LogisticModel):
        manifest["intercept"] = model.intercept
        manifest["features"] = list(model.weights)
        manifest["weights"] = list(model.weights.values())
    else:
        manifest["stages"] = f"stages-{uuid.uuid4().hex}"
        model.stages.write().session(spark).save(f"{path}/{manifest['stages']}")
    storage.write_json(spark, f"{path}/{_MANIFEST}", manifest)


def publish_model(spark: SparkSession, model: FraudModel, registry: str) -> None:
    """Add a model to a registry under its version. Published versions are immutable."""
    if model.version is None:
        raise ValueError("Only a model with a version can be published.")
    version_dir = f"{registry}/model_version={model.version}"
    if not storage.exists(spark, f"{version_dir}/{_MANIFEST}"):
        save_model(spark, model, version_dir)


def list_published_versions(spark: SparkSession, registry: str) -> list[int]:
    """Return the versions in a registry, in ascending order."""
    manifests = storage.glob(spark, f"{registry}/model_version=*/{_MANIFEST}")
    return sorted(
        int(path.split("/")[-2].removeprefix("model_version=")) for path in manifests
    )


def save_as_pipeline(spark: SparkSession, model: FraudModel, path: str) -> None:
    """Export the model as an equivalent Spark ML `PipelineModel`, overwriting `path`.

    The pipeline takes the feature columns as input and can be loaded without this library.
    """
    storage.require_safe_overwrite(spark, path, "{stages,metadata}")
    to_spark_ml(model).write().session(spark).overwrite().save(path)


def load_model(spark: SparkSession, path: str, oldest: bool = False) -> FraudModel:
    """Load the model at `path`, choosing the highest version, or the lowest if `oldest` is set."""
    if versions := list_published_versions(spark, path):
        return _load_saved_model(
            spark, f"{path}/model_version={versions[0 if oldest else -1]}"
        )
    if storage.exists(spark, f"{path}/{_MANIFEST}"):
        return _load_saved_model(spark, path)
    if storage.exists(spark, f"{path}/stages"):
        return from_spark_ml(PipelineModel.read().session(spark).load(path))
    weights_df = read_parquet(spark, path, schemas.MODEL_WEIGHTS)
    if row := weights_df.orderBy("model_version", ascending=oldest).first():
        return _from_weights(row)
    raise MissingInputError(f"There is no model at {path}.")


def load_logistic(spark: SparkSession, path: str) -> LogisticModel:
    """Load a model like `load_model`, but raise if it is not logistic."""
    return _require_logistic(load_model(spark, path), path)


def load_versions(spark: SparkSession, path: str) -> list[LogisticModel]:
    """Load every model at `path`, in ascending version order. All must be logistic."""
    if versions := list_published_versions(spark, path):
        models = [
            _load_saved_model(spark, f"{path}/model_version={version}")
            for version in versions
        ]
    elif storage.exists(spark, f"{path}/{{{_MANIFEST},stages}}"):
        models = [load_model(spark, path)]
    else:
        weight_rows = read_parquet(spark, path, schemas.MODEL_WEIGHTS).collect()
        models = sorted(
            map(_from_weights, weight_rows), key=lambda model: model.version
        )
    if not models:
        raise MissingInputError(f"There is no model at {path}.")
    return [_require_logistic(model, path) for model in models]


def _require_logistic(model: FraudModel, path: str) -> LogisticModel:
    if not isinstance(model, LogisticModel):
        raise TillwatchError(
            f"A model at {path} is not logistic, so it has no weights."
        )
    return model


def _load_saved_model(spark: SparkSession, path: str) -> FraudModel:
    manifest = storage.read_json(spark, f"{path}/{_MANIFEST}")
    if "stages" in manifest:
        pipeline_model = (
            PipelineModel.read().session(spark).load(f"{path}/{manifest['stages']}")
        )
        model = SparkMlModel(pipeline_model)
    else:
        weights = dict(zip(manifest["features"], manifest["weights"], strict=True))
        model = LogisticModel(manifest["intercept"], weights)
    return dataclasses.replace(
        model, version=manifest["version"], cutoff=manifest["cutoff"]
    )


def _from_weights(row: Row) -> LogisticModel:
    if None in tuple(row):
        raise TillwatchError(f"A model lacks its version or a weight: {row}.")
    weights = {feature: row[f"w_{feature}"] for feature in schemas.FEATURES}
    return LogisticModel(row["intercept"], weights, row["model_version"])
