"""Request bodies in these tests are synthetic; some are deliberately invalid."""

from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from tabflow.ml.linear import LogisticRegression
from tabflow.plans.readmission import alignment, models, scoring
from tabflow.plans.readmission.requests import coerce_requests, report_feature_coercion
from tabflow.plans.readmission.schema import MODEL_NAME
from tabflow.plans.serving import REQUESTS_SCHEMA
from tabflow.sources.frames import read_dataset
from tests.support import assert_probabilities, collect_sorted_rows

LABELS = ["<30", ">30", "NO"]


@pytest.fixture(scope="module")
def encounters(spark, tiny_dir):
    return read_dataset(spark, tiny_dir, "encounters")


def write_and_stream_requests(workspace, requests_df):
    requests_df.write.mode("append").parquet(workspace.path("arriving"))
    return workspace.spark.readStream.schema(REQUESTS_SCHEMA).parquet(
        workspace.path("arriving")
    )


def test_alignment_keeps_only_features_shared_by_both_splits(workspace, table):
    schema = "encounter_id int, patient_nbr int, race string, gender string, age string, readmitted string"
    train_df = table(
        schema,
        [(n, n, *values) for n, values in enumerate(["afxN", "bfxN", "bfyY", "bfyY"])],
    )
    validation_df = table(
        schema, [(n, n, *values) for n, values in enumerate(["?fxN", "amyY"])]
    )
    report = {
        row[0]: row[1:]
        for row in alignment.write_aligned_splits(
            workspace, train_df, validation_df
        ).collect()
    }
    assert [report[name][:3] for name in ("race", "gender", "age", "weight")] == [
        (True, False, None),
        (False, True, None),
        (True, True, 0),
        (False, False, None),
    ]
    assert len(report) == 47 and report["age"][3:] == (4, 2, 3, 2)
    assert collect_sorted_rows(
        alignment.get_aligned_table(workspace, "train").read()
    ) == [("x", "N"), ("x", "N"), ("y", "Y")]
    with pytest.raises(ValueError, match="dropped the label"):
        alignment.write_aligned_splits(workspace, train_df, validation_df.limit(1))


def test_alignment_report_matches_stored_split(spark, tiny_dir):
    rows = alignment.report_feature_alignment(spark, tiny_dir).collect()
    assert {(row.train_rows, row.validation_rows) for row in rows} == {(700, 150)}
    shared_positions = [
        row.position for row in rows if row.in_train and row.in_validation
    ]
    assert shared_positions == list(range(len(shared_positions))) and any(
        row.in_train and not row.in_validation for row in rows
    )


def test_only_numeric_features_are_cast_to_double(spark, tiny_dir):
    numeric_columns = {
        row.column_name
        for row in report_feature_coercion(spark, tiny_dir).collect()
        if row.is_numeric
    }
    assert {
        name
        for name, dtype in coerce_requests(spark, tiny_dir).dtypes
        if dtype == "double"
    } == numeric_columns


def test_scoring_stream_emits_not_found_when_model_is_missing(workspace, table):
    requests_df = table(
        REQUESTS_SCHEMA,
        [
            (n, datetime.now(UTC), "readmission", body)
            for n, body in enumerate(['{"features": {}}', "x"])
        ],
    )
    scoring.start_scoring(
        workspace, write_and_stream_requests(workspace, requests_df)
    ).awaitTermination()
    assert collect_sorted_rows(
        workspace.table(scoring.EVENTS_TABLE).read().drop("received_at")
    ) == [
        (0, 404, "failed", "unknown", "model_not_found"),
        (1, 422, "failed", "unknown", "invalid_request"),
    ]


def test_tree_probabilities_match_training_class_frequencies(spark, small_dir):
    pdf = models.predict_with_decision_tree(spark, small_dir).toPandas()
    assert (
        pdf.is_test.sum() == 2000
        and (pdf.prediction == pdf.readmitted)[pdf.is_test].mean() >= 0.6
    )
    train_pdf = pdf[~pdf.is_test]
    for probabilities, group in train_pdf.groupby(train_pdf.probabilities.map(tuple)):
        assert probabilities == pytest.approx(
            [(group.readmitted == label).mean() for label in LABELS]
        )


def test_gradient_boosting_meets_holdout_accuracy_threshold(spark, small_dir):
    rows = models.predict_with_gradient_boosting(spark, small_dir).collect()
    assert_probabilities(rows, LABELS)
    assert (
        len(rows) == 10_000
        and np.mean([row.prediction == row.readmitted for row in rows if row.is_test])
        >= 0.66
    )
