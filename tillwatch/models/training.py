"""Training fraud models.

Examples must have usable features and a `label` of 0 or 1. Training scans them several times, so
pass a materialised table rather than a DataFrame that is expensive to recompute.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_if, lit, percentile_approx, when

from tillwatch.errors import FailedFitError, UntrainableError
from tillwatch.functions.fraud import has_usable_features
from tillwatch.models.newton import QUANTILES, fit_many, fit_unpenalised
from tillwatch.models.scoring import LogisticModel, SparkMlModel
from tillwatch.operators.keyed import alias_columns
from tillwatch.schemas import FEATURES

# Regularisation strength for models trained on analyst labels.
DEFAULT_REG_STRENGTH = 0.01

# Minimum per-class recall for a model trained on rule-based labels.
MIN_CLASS_RECALL = 0.95


def require_both_classes(examples: DataFrame, **extra_aggs: Column) -> dict:
    """Count `examples` and `frauds`, raising if a class is missing to avoid a constant model.

    Rows with a null label are not counted. Any `extra_aggs` are computed in the same pass.
    """
    count_aggs = {"examples": F.count("label"), "frauds": count_if(F.col("label") == 1)}
    stats = examples.agg(*alias_columns(count_aggs | extra_aggs)).first().asDict()
    count = stats["examples"]
    fraud_count = stats["frauds"]
    if not count:
        raise UntrainableError("There are no usable rows to train on.")
    if fraud_count in (0, count):
        label = "fraud" if fraud_count else "genuine"
        raise UntrainableError(f"All {count} training rows are labelled {label}.")
    return stats


def require_min_recall(predictions: DataFrame) -> None:
    """Raise if the recall of either class is below `MIN_CLASS_RECALL`."""
    recall_expr = avg((F.col("prediction") == F.col("label")).cast("int"))
    for label, recall in predictions.groupBy("label").agg(recall_expr).collect():
        if recall < MIN_CLASS_RECALL:
            raise FailedFitError(
                f"The fit is right for only {recall:.0%} of label {label}."
            )


def feature_assembler(feature_cols: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build an assembler that combines the columns, in model order, into the `features` vector."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def fit_logistic(df: DataFrame) -> tuple[LogisticModel, dict[str, int]]:
    """Fit an unpenalised logistic regression to the labelled rows with usable features.

    Also returns the counts of `examples`, `frauds` and excluded rows (`left_out`).
    """
    is_usable = has_usable_features()
    feature_cols = (when(is_usable, F.col(name).cast("double")) for name in FEATURES)
    stats = require_both_classes(
        df.withColumn("label", when(is_usable, F.col("label"))),
        left_out=count_if(~is_usable),
        quantiles=array(
            *(percentile_approx(col, list(QUANTILES), 1000) for col in feature_cols)
        ),
    )
    counts = stats["examples"], stats["frauds"]
    return (
        fit_unpenalised(df.where(is_usable), *counts, stats.pop("quantiles")).model(),
        stats,
    )


def recalibrate(model: LogisticModel, examples: DataFrame) -> LogisticModel:
    """Scale and shift a model's log-odds to fit the examples' fraud rates (Platt scaling)."""
    # Replace the first feature with the log-odds and hold the others constant.
    inputs = dict.fromkeys(FEATURES, lit(0.0)) | {FEATURES[0]: model.log_odds()}
    calibrator, _ = fit_logistic(examples.withColumns(inputs))
    slope = calibrator.weights[FEATURES[0]]
    weights = {feature: slope * weight for feature, weight in model.weights.items()}
    return LogisticModel(
        calibrator.intercept + slope * model.intercept, weights, cutoff=model.cutoff
    )


def fit_regularized(
    examples: DataFrame, strength: float = DEFAULT_REG_STRENGTH
) -> LogisticModel:
    """Fit a single L2-regularised logistic regression; see `newton.fit_many`."""
    fits = fit_many(
        examples.withColumn("part", lit(0)), "part", {"all": ([0], strength)}
    )
    if not fits:
        raise UntrainableError("The training rows do not hold both classes.")
    return fits["all"].model()


def fit_forest(
    examples: DataFrame, trees: int = 24, max_depth: int = 6, seed: int = 7
) -> SparkMlModel:
    """Fit a random forest, which can learn that both huge and tiny payments are suspicious."""
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=5,
        impurity="entropy",
        seed=seed,
    )
    return SparkMlModel(Pipeline(stages=[feature_assembler(), forest]).fit(examples))
