"""Cross-validation and backtesting on held-out days.

All models in a report are fitted together, so the number of passes over the examples does not
grow with the number of folds, regularisation strengths or days.
"""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.functions import times
from tillwatch.functions.fraud import log_loss, sigmoid
from tillwatch.models.newton import fit_many
from tillwatch.models.scoring import LogisticModel
from tillwatch.models.training import DEFAULT_REG_STRENGTH
from tillwatch.operators.keyed import days_in
from tillwatch.sources.files import create_literal_df

CANDIDATE_REG_STRENGTHS = (0.001, 0.01, 0.1, 1.0)

_CV_REPORT_SCHEMA = schemas.schema(
    strength=schemas.DOUBLE,
    example_count=schemas.LONG,
    log_loss=schemas.DOUBLE,
    chosen=schemas.BOOLEAN,
)


def cross_validate(
    examples: DataFrame,
    strengths: Iterable[float] = CANDIDATE_REG_STRENGTHS,
    num_folds: int = 3,
) -> tuple[DataFrame, float | None]:
    """Cross-validate on folds of whole days, returning a log loss report and the best strength.

    Ties go to the higher strength. Folds whose training rows lack a class are skipped; if all
    are skipped, the best strength is None.
    """
    fold = pmod(times.window_index(col("window_start"), times.DAY), lit(num_folds))
    folds_df = examples.withColumn("fold", fold)
    results = dict.fromkeys(map(float, strengths), (0, None))
    problems = {
        (holdout_fold, strength): (set(range(num_folds)) - {holdout_fold}, strength)
        for holdout_fold in range(num_folds)
        for strength in results
    }
    models = {
        key: fit.model() for key, fit in fit_many(folds_df, "fold", problems).items()
    }
    key_schema = schemas.schema(fold=schemas.LONG, strength=schemas.DOUBLE)
    losses = (
        _score_holdout(folds_df, models, key_schema)
        .groupBy("strength")
        .agg(F.count("*"), avg("loss"))
    )
    results |= {strength: (count, loss) for strength, count, loss in losses.collect()}
    candidates = (strength for strength, (count, _) in results.items() if count)
    best_strength = min(
        candidates, key=lambda strength: (results[strength][1], -strength), default=None
    )
    rows = [
        (strength, *result, strength == best_strength)
        for strength, result in results.items()
    ]
    return (
        create_literal_df(examples.sparkSession, rows, _CV_REPORT_SCHEMA),
        best_strength,
    )


def backtest(
    examples: DataFrame, history_days: int = 7, strength: float = DEFAULT_REG_STRENGTH
) -> tuple[DataFrame, dict[date, LogisticModel]]:
    """For each day, train on the preceding `history_days` days and evaluate on that day.

    Returns the report and the models. Days whose history lacks a class are omitted from both.
    """
    dated_df = examples.withColumn("window_day", times.utc_day(col("window_start")))
    problems = {
        day: (
            [day - timedelta(days=offset + 1) for offset in range(history_days)],
            strength,
        )
        for day in days_in(dated_df, "window_day")
    }
    fits = fit_many(dated_df, "window_day", problems)
    models = {(day, fit.examples): fit.model() for day, fit in fits.items()}
    key_schema = schemas.schema(window_day=schemas.DATE, train_count=schemas.LONG)
    report = (
        _score_holdout(dated_df, models, key_schema)
        .groupBy(*key_schema.names)
        .agg(
            F.count("*").alias("test_count"),
            avg("fraud_probability").alias("mean_probability"),
            avg("loss").alias("log_loss"),
        )
    )
    return report, {day: model for (day, _), model in models.items()}


def _score_holdout(
    examples: DataFrame, models: Mapping[tuple, LogisticModel], key_schema: StructType
) -> DataFrame:
    """Score the examples with their matching models, adding `fraud_probability` and `loss`.

    `key_schema` describes the keys of `models`; its first column is the join key to the examples.
    """
    weight_fields = {f"w_{feature}": schemas.DOUBLE for feature in schemas.FEATURES}
    models_df = create_literal_df(
        examples.sparkSession,
        [
            (*key, model.intercept, *model.weights.values())
            for key, model in models.items()
        ],
        schemas.schema(key_schema, intercept=schemas.DOUBLE, **weight_fields),
    )
    terms = (col(feature) * col(f"w_{feature}") for feature in schemas.FEATURES)
    log_odds = sum(terms, col("intercept"))
    return examples.join(models_df, key_schema.names[0]).withColumns(
        {
            "fraud_probability": sigmoid(log_odds),
            "loss": log_loss(log_odds, col("label")),
        }
    )
