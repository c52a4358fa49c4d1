"""Request bodies in these tests are synthetic; some are deliberately invalid."""

from datetime import UTC, datetime

import numpy as np

from tabflow import cli
from tabflow.plans.regression import forests, linear
from tabflow.plans.regression.samples import FEATURES, PROGRESSION_TASK, read_samples
from tabflow.plans.serving import REQUESTS_SCHEMA
from tests.support import assert_same_rows, collect_sorted_rows


def test_least_squares_coefficients_match_numpy(spark, small_dir):
    samples = read_samples(spark, small_dir, PROGRESSION_TASK).toPandas()
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(samples)), samples[list(FEATURES)]]),
        samples.progression,
    )
    mse = residual_sum_squares / len(samples)
    metrics = len(samples), mse, mse**0.5, 1 - mse / samples.progression.var(ddof=0)
    expected = [
        (*term, *metrics) for term in zip(["intercept", *FEATURES], coefficients)
    ]
    assert_same_rows(linear.fit_least_squares(spark, small_dir).collect(), expected)


def test_training_is_skipped_once_a_model_is_in_production(spark, tiny_dir):
    first_run, second_run = linear.run_idempotent_training(spark, tiny_dir).collect()
    assert (first_run.trained, first_run.production_version) == (
        True,
        1,
    ) and first_run.rmse < 0.2
    assert first_run.test_rows == -(-(first_run.train_rows + first_run.test_rows) // 5)
    assert second_run == (2, False, 1, *[None] * 8)


def test_cli_trains_model_and_scores_streamed_requests_exactly_once(
    workspace, table, tiny_dir
):
    def run_cli(*args):
        return cli.main(["--workspace", workspace.root.path, *args])

    input_path = workspace.path("arriving")
    valid_body = '{"feature1": 1, "feature2": "2e-1", "feature3": 0}'
    assert run_cli("regression-train", workspace.path("nowhere")) == 1
    assert (
        run_cli(
            "score", f"{tiny_dir}/predict_requests.parquet", "--service", "regression"
        )
        == 1
    )
    assert run_cli("regression-train", f"{tiny_dir}/regression_samples.parquet") == 0
    assert (
        run_cli(
            "score",
            f"{tiny_dir}/predict_requests.parquet",
            "--service",
            "regression",
            "--model",
            "1",
        )
        == 0
    )
    for bodies in (
        {1: valid_body, 2: '{"feature1": "4,5", "feature2": 1}'},
        {0: valid_body},
    ):
        requests = [
            (request_id, datetime.now(UTC), "regression", body)
            for request_id, body in bodies.items()
        ]
        table(REQUESTS_SCHEMA, requests).write.mode("append").parquet(input_path)
        assert (
            run_cli("score-stream", input_path, "--service", "regression", "--once")
            == 0
        )
    (first_id, first_prediction), (second_id, second_prediction) = collect_sorted_rows(
        workspace.table(linear.STREAMED_TABLE).read(), "request_id", "prediction"
    )
    assert (first_id, second_id, first_prediction) == (0, 1, second_prediction)
    rejected_df = workspace.table(linear.REJECTED_TABLE).read()
    assert collect_sorted_rows(rejected_df, "request_id", "problems") == [
        (2, ["feature1:type", "feature3:missing"])
    ]


def test_random_forest_meets_holdout_r2_threshold(spark, small_dir):
    pdf = forests.predict_with_random_forest(spark, small_dir).toPandas()
    test_pdf = pdf[pdf.is_test]
    train_pdf = pdf[~pdf.is_test]
    assert (
        len(test_pdf) == -(-len(pdf) // 4)
        and pdf.prediction.between(
            train_pdf.progression.min(), train_pdf.progression.max()
        ).all()
    )
    assert (
        1
        - ((test_pdf.progression - test_pdf.prediction) ** 2).mean()
        / test_pdf.progression.var(ddof=0)
        >= 0.6
    )


def test_n_estimators_sweep_nests_runs_under_one_parent(spark, small_dir):
    rows = forests.run_nested_sweep(spark, small_dir).collect()
    assert [row.n_estimators for row in rows] == [20, 40, 60, 80] and all(
        row.r2 >= 0.6 for row in rows
    )
    assert (
        len({row.parent_run_id for row in rows}) == 1
        and len({row.run_id for row in rows} | {rows[0].parent_run_id}) == 5
    )


def test_grid_search_scores_deeper_forests_higher(spark, small_dir):
    results = forests.grid_search(spark, small_dir).toPandas()
    assert len(results) == 27 and results.cv_r2[results.is_best].tolist() == [
        results.cv_r2.max()
    ]
    r2_by_depth = results.pivot(
        index=["n_estimators", "max_features"], columns="max_depth", values="cv_r2"
    )
    assert (
        (r2_by_depth[6] > r2_by_depth[2]).all()
        and results.cv_r2.min() >= 0.3
        and results.cv_r2.max() >= 0.6
    )
