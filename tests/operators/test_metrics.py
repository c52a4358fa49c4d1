import random

import numpy as np

from tabflow.operators import metrics
from tests.support import assert_same_rows

NAN = float("nan")


def test_classification_metrics_include_classes_from_labels_and_predictions(table):
    scored_df = table(
        "truth string, guess string", [*zip("aaabc", "aabbd"), ("a", None), (None, "a")]
    )
    summary = metrics.classification_metrics(scored_df, "truth", "guess").collect()
    assert_same_rows(
        summary, [(5, 0.6, (0.8 + 2 / 3) / 4, 0.7, 0.6, (2.4 + 2 / 3) / 5)]
    )
    assert_same_rows(
        metrics.classification_report(scored_df, "truth", "guess").collect(),
        [
            ("a", 1, 2 / 3, 0.8, 3),
            ("b", 0.5, 1, 2 / 3, 1),
            ("c", 0, 0, 0, 1),
            ("d", 0, 0, 0, 0),
            ("macro avg", 0.375, 5 / 12, (0.8 + 2 / 3) / 4, 5),
            ("weighted avg", 0.7, 0.6, (2.4 + 2 / 3) / 5, 5),
        ],
    )


def test_auc_equals_fraction_of_concordant_pairs(table, scattered):
    rng = random.Random(8)
    valid_rows = [
        (rng.choice([0, 0, 1, 3]), [round(rng.random(), 1) for _ in range(4)])
        for _ in range(300)
    ]
    invalid_rows = [
        (0, None),
        (0, [0.5]),
        (0, [NAN, 0, 0, 0]),
        (0, [None, 0, 0, 0]),
        (None, [0] * 4),
        (4, [0] * 4),
        (-1, [0] * 4),
    ]
    rows = [("mixed", *row) for row in valid_rows + invalid_rows] + [
        ("one class", 1, [0.2, 0.8]),
        ("no lists", 0, None),
    ]

    def compute_weighted_auc(pos_label):
        pos_scores = [
            scores[pos_label] for label, scores in valid_rows if label == pos_label
        ]
        neg_scores = [
            scores[pos_label] for label, scores in valid_rows if label != pos_label
        ]
        return len(pos_scores) * np.mean(
            [(a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores]
        )

    result_df = metrics.weighted_roc_auc(
        table("run string, truth int, p array<double>", rows), "truth", "p", ["run"]
    )
    expected = [
        ("mixed", 300, sum(map(compute_weighted_auc, [0, 1, 3])) / 300),
        ("one class", 1, None),
        ("no lists", 0, None),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_r2_is_null_for_constant_label(table):
    scored_df = table(
        "g string, y double, guess double",
        [("a", 1, 2), ("a", 5, 5), ("a", None, 1), ("b", 3, 1)],
    )
    actual = metrics.regression_metrics(scored_df, "y", "guess", ["g"]).collect()
    assert_same_rows(actual, [("a", 2, 0.5, 0.5**0.5, 0.875), ("b", 1, 4, 2, None)])
