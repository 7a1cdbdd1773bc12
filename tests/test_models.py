"""Test model training, persistence and evaluation against NumPy reference implementations."""

import dataclasses
import shutil

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tests.support import (
    add_parquet_file,
    assert_rows,
    at,
    create_df,
    collect_rows,
    run_sql,
)
from tillwatch import schemas
from tillwatch.errors import UnsafeOutputError
from tillwatch.jobs import rollout
from tillwatch.models import anomalies, newton, validation
from tillwatch.models.scoring import LogisticModel, SparkMlModel, score
from tillwatch.models.store import load_model, load_versions, publish_model, save_model
from tillwatch.models.training import fit_forest, fit_regularized
from tillwatch.operators.labels import reviewed_windows
from tillwatch.plans import evaluation as reports
from tillwatch.plans import scoring as scoring_plans
from tillwatch.plans import shared_sql as sql
from tillwatch.sources.dataset import TABLES, load, get_table_path

FEATURES = list(schemas.FEATURES)
LABEL_TABLES = ("feature_store", "window_reviews")
EXAMPLE_SCHEMA = schemas.schema(schemas.FEATURE_ROW, label=schemas.INT)
SAMPLE_MODEL = LogisticModel(
    -1.0, {"avg_amount": 0.1 + 0.2, "total_spend": 1e-300}, version=3
)


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_examples(data_dir):
    return run_sql(data_dir, f"FROM {sql.EXAMPLES}").to_pandas()


def get_label_table_paths(data_dir):
    return tuple(get_table_path(data_dir, name) for name in LABEL_TABLES)


def fit_gradient_descent(examples_pdf, reg_param):
    """Fit L2-regularized logistic regression by gradient descent; return a probability function."""
    mean = examples_pdf[FEATURES].mean()
    std = examples_pdf[FEATURES].std().replace(0, np.inf)

    def build_design_matrix(pdf):
        return np.c_[np.ones(len(pdf)), (pdf[FEATURES] - mean) / std]

    x, labels, weights = (
        build_design_matrix(examples_pdf),
        examples_pdf.label.to_numpy(),
        np.zeros(4),
    )
    penalty = reg_param * np.array([0, 1, 1, 1])
    while True:
        gradient = (
            x.T @ (1 / (1 + np.exp(-x @ weights)) - labels) / len(x) + penalty * weights
        )
        if np.abs(gradient).max() < 1e-12:
            return lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights))
        weights -= gradient / (0.75 + reg_param)


def compute_log_losses(probabilities, labels):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities))


def compute_log_odds(model, pdf):
    return model.intercept + pdf[list(model.weights)] @ np.array(
        list(model.weights.values())
    )


def compute_mean_log_loss(model, pdf):
    return np.logaddexp(0, compute_log_odds(model, pdf) * (1 - 2 * pdf.label)).mean()


def compute_roc_auc(scores, labels):
    positives = np.asarray(scores[labels == 1])[:, None]
    negatives = np.asarray(scores[labels == 0])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_end_to_end_pipeline_scores_stream_windows_with_learned_rule(spark, data_dir):
    scored_df = scoring_plans.job_features_train_score(spark, data_dir)
    expected_windows = run_sql(data_dir, scoring_plans.JOB_SCORING_STREAM_SQL).select(
        range(5)
    )
    assert_rows(scored_df.select(expected_windows.column_names), expected_windows)
    scored_pdf = scored_df.toPandas()
    assert (scored_pdf.prediction == (scored_pdf.total_spend > 10_000)).mean() >= 0.98
    assert scored_pdf.prediction[scored_pdf.total_spend > 10_000].mean() >= 0.5


@pytest.mark.parametrize(
    "spends", [[1.0, 2.0], [*range(99), 1e15], [-1e9, 3.0, 3.000001]]
)
def test_weak_regularization_converges_on_separable_and_extreme_data(spark, spends):
    rows = [
        (at(), at(5), "a", float(spend), 1, 7.0, int(spend == spends[-1]))
        for spend in spends
    ]
    examples_df = create_df(spark, rows, EXAMPLE_SCHEMA)
    model = fit_regularized(examples_df, 0.001)
    scored_pdf = score(examples_df, model).toPandas()
    assert model.weights["transaction_count"] == model.weights["avg_amount"] == 0
    assert np.allclose(
        scored_pdf.fraud_probability,
        fit_gradient_descent(scored_pdf, 0.001)(scored_pdf),
        rtol=1e-6,
        atol=0,
    )


def test_cross_validation_skips_single_class_folds_and_breaks_ties_by_higher_penalty(
    spark,
):
    labels_by_day = [(0, 0), (0, 1), (1, 0), (2, 0)]
    rows = [
        (at(1440 * day), None, "a", 5.0, 1, 5.0, label) for day, label in labels_by_day
    ]
    report_df, best_reg_param = validation.cross_validate(
        create_df(spark, rows, EXAMPLE_SCHEMA), [0.1, 1.0]
    )
    assert best_reg_param == 1.0
    assert_rows(report_df, [(0.1, 2, np.log(1.5), False), (1.0, 2, np.log(1.5), True)])

    report_df, best_reg_param = validation.cross_validate(
        create_df(spark, [], EXAMPLE_SCHEMA), [0.1]
    )
    assert best_reg_param is None
    assert_rows(report_df, [(0.1, 0, None, False)])


def test_spark_ml_model_scores_match_extracted_weights(spark, odd_data, tmp_path):
    tables = (
        load(spark, odd_data, name) for name in ("feature_store", "window_reviews")
    )
    examples_df = reviewed_windows(*tables)
    assembler = VectorAssembler(inputCols=FEATURES[::-1], outputCol="features")
    pipeline_model = Pipeline(
        stages=[assembler, LogisticRegression(threshold=0.3)]
    ).fit(examples_df)
    pipeline_model.save(f"{tmp_path}/model")
    loaded_model = load_model(spark, f"{tmp_path}/model")
    assert isinstance(loaded_model, LogisticModel)
    spark_ml_model = SparkMlModel(PipelineModel.load(f"{tmp_path}/model"), cutoff=0.3)
    assert_rows(score(examples_df, loaded_model), score(examples_df, spark_ml_model))


def test_registry_loads_highest_version_and_versions_are_immutable(spark, tmp_path):
    for version, intercept in ((9, 1.0), (10, 2.0), (10, 3.0), (2, 4.0)):
        model = dataclasses.replace(SAMPLE_MODEL, version=version, intercept=intercept)
        publish_model(spark, model, str(tmp_path))
    latest_model = load_model(spark, str(tmp_path))
    assert (latest_model.version, latest_model.intercept) == (10, 2.0)


def test_save_model_rejects_registry_and_table_paths(spark, tmp_path):
    publish_model(spark, SAMPLE_MODEL, f"{tmp_path}/registry")
    for path in (f"{tmp_path}/registry", add_parquet_file(tmp_path / "table", [])):
        with pytest.raises(UnsafeOutputError):
            save_model(spark, SAMPLE_MODEL, path)


def test_incremental_updates_approximate_full_batch_fit(spark, sample_data):
    examples_pdf = load_examples(sample_data).sort_values("review_id")
    initial_model = load_model(spark, get_table_path(sample_data, "fraud_models"))
    posterior = newton.Belief.loosely_in(initial_model)
    for batch_index in range(3):
        batch_df = spark.createDataFrame(
            examples_pdf[[*FEATURES, "label"]][batch_index::3]
        )
        posterior = newton.update(posterior, batch_df, half_life=10**9)

    full_batch_loss = compute_log_losses(
        fit_gradient_descent(examples_pdf, 1e-4)(examples_pdf), examples_pdf.label
    ).mean()
    assert posterior.examples == len(examples_pdf)
    assert (
        compute_mean_log_loss(posterior.model(), examples_pdf)
        < 1.01 * full_batch_loss
        < compute_mean_log_loss(initial_model, examples_pdf)
    )


def test_unseen_window_gets_highest_anomaly_score(spark):
    common = (50.0, 1, 50.0)
    rare = (None, 1, None)
    unseen = (50.0, 25, 2.0)
    grid = anomalies.fit_grid(
        create_df(spark, [common] * 99 + [rare], schemas.FEATURE_VALUES)
    )
    windows_df = create_df(spark, [common, rare, unseen], schemas.FEATURE_VALUES)
    expected = [
        (*common, 0.0, False),
        (*rare, 2.0, True),
        (*unseen, np.log10(101), True),
    ]
    assert_rows(collect_rows(anomalies.score_anomalies(windows_df, grid)), expected)


def test_anomaly_grid_distinguishes_extreme_totals_by_magnitude(spark):
    rows = [
        (at(), at(5), "a", total, 1, 1.0) for total in [1e10] * 200 + [1e18, 1.7e308]
    ]
    windows_df = create_df(spark, rows, schemas.FEATURE_ROW)
    anomalies_df = anomalies.score_anomalies(
        windows_df, anomalies.fit_grid(windows_df)
    ).where("is_anomaly")
    assert_rows(anomalies_df.select("total_spend"), [(1e18,), (1.7e308,)])


def test_exported_spark_ml_pipelines_match_source_model_scores(
    spark, odd_data, tmp_path
):
    examples_df = reviewed_windows(
        *(load(spark, odd_data, name) for name in LABEL_TABLES)
    )
    logistic_model = LogisticModel(-3.0, {"total_spend": 3e-4, "avg_amount": 1e-4})
    for index, model in enumerate((logistic_model, fit_forest(examples_df, trees=3))):
        model = dataclasses.replace(model, cutoff=0.3)
        path = f"{tmp_path}/model-{index}"
        save_model(spark, model, path)
        rollout.export_model(spark, path, f"{tmp_path}/export")
        predictions_df = PipelineModel.load(f"{tmp_path}/export").transform(
            examples_df.select(FEATURES)
        )
        assert_rows(
            [
                (float(row.probability[1]), row.prediction)
                for row in predictions_df.collect()
            ],
            score(examples_df, load_model(spark, path)).select(
                "fraud_probability", "prediction"
            ),
        )
    with pytest.raises(UnsafeOutputError):
        rollout.export_model(spark, path, f"{tmp_path}/model-0")


def test_comparison_and_rollout_support_many_model_versions(spark, odd_data, tmp_path):
    data_dir = str(shutil.copytree(odd_data, tmp_path / "data"))
    extra_versions = [
        (100 + index, -index / 50, 3e-4, 0.1, 0.0) for index in range(257)
    ]
    add_parquet_file(
        get_table_path(data_dir, "fraud_models"), extra_versions, schemas.MODEL_WEIGHTS
    )
    for query, statement in (
        (reports.model_ranking_quality, reports.MODEL_RANKING_QUALITY_SQL),
        (reports.model_version_comparison, reports.MODEL_VERSION_COMPARISON_SQL),
        (
            scoring_plans.job_scoring_stream_restart,
            scoring_plans.JOB_SCORING_STREAM_RESTART_SQL,
        ),
    ):
        assert_rows(query(spark, data_dir), run_sql(data_dir, statement))


def test_model_reports_read_from_registry(spark, odd_data, tmp_path):
    for model in load_versions(spark, get_table_path(odd_data, "fraud_models")):
        publish_model(spark, model, str(tmp_path))
    table_paths = {name: get_table_path(odd_data, name) for name in TABLES}
    table_paths["fraud_models"] = str(tmp_path)
    for report in (reports.model_ranking_quality, reports.model_version_comparison):
        assert_rows(report(spark, table_paths), report(spark, odd_data))
