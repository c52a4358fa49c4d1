from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col

from tabflow.ml import vocabulary
from tabflow.ml.cleaners import CategoryCleaner, PlaceholderCleaner
from tabflow.ml.features import Preprocessor
from tabflow.ml.learner import VECTOR_COL, vector_table
from tabflow.ml.stage import load_stage, save_snapshot
from tabflow.ml.training import TrainingTask, prepare_training_data
from tabflow.ml.vocabulary import FOLD_COL, Vocabulary
from tests.support import assert_same_rows, collect_sorted_rows, collect_column


def collect_feature_matrix(df):
    return np.array([row[1] for row in collect_sorted_rows(df, "id", "features")])


@pytest.mark.parametrize(
    "inline, broadcast",
    [(1 << 20, 1 << 20), (0, 1 << 20), (0, 0)],
    ids=["inline", "broadcast", "joined"],
)
def test_category_codes_follow_code_point_order_for_every_lookup_strategy(
    table, workspace, scattered, monkeypatch, inline, broadcast
):
    monkeypatch.setattr(vocabulary, "INLINE_BYTES", inline)
    monkeypatch.setattr(vocabulary, "_VALUES_PER_BUCKET", 2)
    monkeypatch.setattr(vocabulary, "BROADCAST_BYTES", broadcast)
    categories = ["", "<30", ">30", "NO", "\N{FULLWIDTH TILDE}", "😀"]
    fitted = Vocabulary.fit(
        table("`a-b` string", [*reversed(categories), "NO", None]), ["a-b"]
    )
    fitted = load_stage(save_snapshot(fitted, workspace.root / "vocabulary"))
    df = table("id int, `a-b` string", enumerate([*categories, None, "unseen"]))
    assert collect_sorted_rows(fitted.transform(df)) == list(
        enumerate([0, 1, 2, 3, 4, 5, None, 0])
    )
    assert (
        collect_sorted_rows(fitted.decode(fitted.transform(df), ["a-b"]))[:-1]
        == collect_sorted_rows(df)[:-1]
    )
    assert collect_sorted_rows(fitted.indicators(df), "id", "width", "active")[-3:] == [
        (5, 6, [5]),
        (6, 6, []),
        (7, 6, []),
    ]


def test_one_hot_puts_scaled_numeric_features_before_indicators(table):
    schema = "id int, t string, x double, same double, blank double"
    train_df = table(
        schema,
        [
            (i, t, x, 0.1, None)
            for i, (t, x) in enumerate(zip([*"bacb", None] * 7, [0, 1, 2, 9, None] * 7))
        ],
    )
    fitted = Preprocessor(["t", "x", "same", "blank"]).fit(train_df)
    imputed = np.array([0, 1, 2, 9, 1.5])
    scaled = (imputed - imputed.mean()) / imputed.std()
    test_df = table(
        schema,
        [
            (0, "c", 9, 1.1, 2),
            (1, "unseen", float("nan"), None, None),
            (2, None, 0, 0.1, None),
        ],
    )
    expected = [
        [scaled[3], 1, 2, 0, 0, 1],
        [scaled[4], 0, 0, 0, 0, 0],
        [scaled[0], 0, 0, 0, 1, 0],
    ]
    np.testing.assert_allclose(
        collect_feature_matrix(fitted.transform(test_df)), expected, atol=1e-12
    )
    assert fitted.feature_names() == ["x", "same", "blank", "t=a", "t=b", "t=c"]
    np.testing.assert_allclose(
        collect_feature_matrix(fitted.transform(table("id int", [0]))),
        [[scaled[4], 0, 0, 0, 1, 0]],
        atol=1e-12,
    )


def test_ordinal_codes_are_scaled_after_imputation(table):
    df = table("id int, t string", enumerate(["a", "c", "c", "b", "?", None]))
    codes = np.array([0, 2, 2, 1, 2, 2])
    transformed_df = (
        Preprocessor(["t"], "ordinal", cleaners=[PlaceholderCleaner()])
        .fit(df)
        .transform(df)
    )
    np.testing.assert_allclose(
        collect_feature_matrix(transformed_df)[:, 0],
        (codes - codes.mean()) / codes.std(),
    )


def test_fill_value_unseen_in_training_sets_no_indicator(table):
    test_df = table("id int, t string", [(0, None)])
    for train_values, expected in [(["z", None], [1, 0]), (["y", "z"], [0, 0])]:
        fitted = Preprocessor(["t"], text_fill="missing").fit(
            table("t string", train_values)
        )
        assert collect_feature_matrix(fitted.transform(test_df)).tolist() == [expected]


def test_fit_folds_matches_fitting_each_fold_separately(table):
    data = [(i, i % 2, None if i % 5 == 0 else i * i, "abcd"[i % 4]) for i in range(21)]
    data = table(f"id int, {FOLD_COL} int, x int, t string", data)
    preprocessor = Preprocessor(["x", "t"])
    all_folds_df = preprocessor.fit_folds(data, 2).transform(data)
    for fold_filter in (col(FOLD_COL) == 0, col(FOLD_COL) == 1):
        single_fold_df = preprocessor.fit(data.filter(fold_filter)).transform(
            data.filter(fold_filter)
        )
        np.testing.assert_allclose(
            collect_feature_matrix(all_folds_df.filter(fold_filter)),
            collect_feature_matrix(single_fold_df),
        )


@pytest.mark.parametrize("columns", [["x", "blank", "t"], ["t"]])
def test_high_cardinality_one_hot_features_become_sparse_vectors(spark, columns):
    column_exprs = (
        "id % 2 as label",
        "id + 1d as x",
        "string(null) as blank",
        "string(id) as t",
    )
    df = spark.range(21_001).selectExpr("id", *column_exprs)
    prepared = prepare_training_data(
        df.filter("id > 0"),
        TrainingTask("label", ["id"], Preprocessor(columns, scale=False)),
        arranged=False,
    )
    features_df = prepared.preparation.expand(
        prepared.preparation.compact(df.filter("id < 3"))
    )
    vectors = collect_column(
        vector_table(replace(prepared.examples, rows=features_df)), VECTOR_COL
    )
    assert all(
        isinstance(vector, SparseVector) and vector.size >= 21_000 for vector in vectors
    )
    assert [vector.toArray().tolist() for vector in vectors] == collect_column(
        features_df, "features"
    )


def test_stages_compose_with_spark_ml_pipeline_and_survive_save_and_load(
    table, workspace
):
    df = table(
        "id int, sex string, x int", [(0, " MALE", 1), (1, "male", 2), (2, None, 4)]
    )
    double_x = SQLTransformer(statement="SELECT id, sex, 2 * x AS x FROM __THIS__")
    stages = [
        CategoryCleaner(fill="gap"),
        Preprocessor(["x", "sex"], scale=False, cleaners=[double_x]),
    ]
    Pipeline(stages=stages).fit(df).save(workspace.path("model"))
    result = PipelineModel.load(workspace.path("model")).transform(df)
    assert_same_rows(
        collect_sorted_rows(result, "features"),
        [([2, 0, 1],), ([4, 0, 1],), ([8, 1, 0],)],
    )
