"""Payloads and request bodies in these tests are synthetic; some are deliberately invalid."""

import json
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from tabflow.ml.linear import LogisticRegression
from tabflow.plans.cover import models, requests, schema, sql
from tabflow.sources.frames import read_dataset
from tests.support import assert_probabilities, connect_duckdb, collect_sorted_rows


@pytest.fixture
def fetches(table):
    def build(**elevations_by_fetch):
        payloads = {
            int(name[1:]): (
                "<html>"
                if elevations is None
                else json.dumps(
                    {
                        "batch_number": 1,
                        "data": [[elevation] for elevation in elevations],
                    }
                )
            )
            for name, elevations in elevations_by_fetch.items()
        }
        return table(
            schema.FETCHES_SCHEMA,
            [
                (fetch_id, datetime.now(UTC), payload)
                for fetch_id, payload in payloads.items()
            ],
        )

    return build


def write_landing_files(workspace, df):
    df.write.mode("append").json(workspace.path("landing"))
    return workspace.path("landing")


def test_rejected_requests_are_stored_with_validation_errors(workspace, table):
    valid_body = dict.fromkeys(schema.MEASUREMENT_COLUMNS, "12") | dict.fromkeys(
        schema.CATEGORICAL_COLUMNS, "x"
    )
    bodies = [json.dumps(valid_body), json.dumps(valid_body | {"aspect": 361})]
    requests.route_requests(
        workspace, table("request_id bigint, body string", enumerate(bodies))
    )
    assert collect_sorted_rows(workspace.table("cover_valid_requests").read()) == [
        (0, *[12] * 10, "x", "x")
    ]
    assert collect_sorted_rows(workspace.table("cover_rejected_requests").read()) == [
        (1, bodies[1], ["aspect:range"])
    ]


@pytest.mark.parametrize(
    "job",
    [models.forest_predictions, models.svm_predictions, models.logistic_predictions],
)
def test_cover_classifiers_meet_accuracy_threshold(spark, small_dir, job):
    rows = job(spark, small_dir).collect()
    assert_probabilities(rows, range(1, 8))
    assert (
        np.mean(
            [
                row.prediction == row.cover_type
                for row in rows
                if row.asDict().get("is_test", True)
            ]
        )
        >= 0.75
    )


def test_adaboost_reported_accuracy_matches_recomputed_accuracy(spark, tiny_dir):
    train_df = read_dataset(spark, tiny_dir, "cover_raw").where(
        "cover_type between 1 and 7"
    )
    train_df = train_df.dropna(subset=schema.MEASUREMENT_COLUMNS).toPandas()
    stumps = models.adaboost_rounds(spark, tiny_dir).collect()
    votes = np.zeros((len(train_df), 8))
    for stump in stumps:
        predictions = np.where(
            train_df[stump.feature_name] <= stump.threshold,
            stump.left_class,
            stump.right_class,
        )
        votes[np.arange(len(train_df)), predictions] += stump.stump_weight
        assert stump.train_accuracy == pytest.approx(
            (votes.argmax(axis=1) == train_df.cover_type).mean()
        )
    assert [stump.round_number for stump in stumps] == list(range(1, 101))


def test_approximate_neighbours_meet_recall_threshold(spark, small_dir):
    pdf = (
        read_dataset(spark, small_dir, "cover_raw")
        .dropna(subset=schema.MEASUREMENT_COLUMNS)
        .toPandas()
        .set_index("id")
    )
    labelled_pdf = pdf.dropna(subset="cover_type")
    scaled_pdf = pdf[list(schema.MEASUREMENT_COLUMNS)] / labelled_pdf[
        list(schema.MEASUREMENT_COLUMNS)
    ].std(ddof=0)
    predictions = models.label_by_approximate_neighbours(spark, small_dir).collect()
    hits = []
    for row in predictions:
        distances = np.sqrt(
            ((scaled_pdf.loc[labelled_pdf.index] - scaled_pdf.loc[row.id]) ** 2).sum(
                axis=1
            )
        )
        neighbour_distances = distances[row.neighbour_ids]
        assert (
            neighbour_distances.is_monotonic_increasing
            and row.last_distance == pytest.approx(neighbour_distances.iloc[4])
        )
        assert (
            row.prediction
            == Counter(sorted(labelled_pdf.cover_type[row.neighbour_ids])).most_common(
                1
            )[0][0]
        )
        hits += list(neighbour_distances <= distances.nsmallest(5).max())
    assert len(predictions) == len(pdf) - len(labelled_pdf) and np.mean(hits) >= 0.9
