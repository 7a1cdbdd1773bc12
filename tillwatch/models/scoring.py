"""Fraud models for batch and streaming scoring."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.functions.fraud import has_usable_features, sigmoid


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on unscaled features, scored as plain arithmetic in Spark codegen."""

    intercept: float
    weights: dict[str, float]
    version: int | None = None
    cutoff: float = 0.5

    def log_odds(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def with_probability(self, features: DataFrame) -> DataFrame:
        """Add `fraud_probability`."""
        return features.withColumn("fraud_probability", sigmoid(self.log_odds()))


@dataclass(frozen=True)
class SparkMlModel:
    """Any fitted Spark ML pipeline that maps the feature columns to a `probability` vector."""

    stages: PipelineModel
    version: int | None = None
    cutoff: float = 0.5

    def with_probability(self, features: DataFrame) -> DataFrame:
        """Add `fraud_probability`."""
        fraud_probability = vector_to_array(col("probability"))[1].alias(
            "fraud_probability"
        )
        return self.stages.transform(features).select(
            *features.columns, fraud_probability
        )


FraudModel = LogisticModel | SparkMlModel


def from_spark_ml(pipeline_model: PipelineModel) -> FraudModel:
    """Wrap a fitted pipeline. An assembler plus a binary regression becomes a `LogisticModel`."""
    match pipeline_model.stages:
        case [VectorAssembler() as assembler, LogisticRegressionModel() as regression]:
            if regression.coefficientMatrix.numRows == 1:
                weights = zip(
                    assembler.getInputCols(), map(float, regression.coefficients)
                )
                cutoff = regression.getThreshold()
                return LogisticModel(regression.intercept, dict(weights), cutoff=cutoff)
    return SparkMlModel(pipeline_model)


def to_spark_ml(model: FraudModel) -> PipelineModel:
    """Convert a model to a pipeline that assembles its features and classifies at its cutoff."""
    if isinstance(model, SparkMlModel):
        *feature_stages, classifier = model.stages.stages
        thresholds = {classifier.thresholds: [1 - model.cutoff, model.cutoff]}
        return PipelineModel([*feature_stages, classifier.copy(thresholds)])
    # Spark ML has no Python constructor for a regression with given weights.
    regression = LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            "fraud_classifier",
            Vectors.dense(list(model.weights.values())),
            float(model.intercept),
        )
    )
    assembler = VectorAssembler(inputCols=list(model.weights), outputCol="features")
    return PipelineModel([assembler, regression.setThreshold(model.cutoff)])


def score(features: DataFrame, model: FraudModel) -> DataFrame:
    """Return usable rows with `fraud_probability`, `prediction` (0.0/1.0) and `model_version`."""
    return model.with_probability(features.where(has_usable_features())).withColumns(
        {
            "prediction": (col("fraud_probability") > model.cutoff).cast("double"),
            "model_version": lit(model.version).cast("long"),
        }
    )
