from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tabflow.operators import batches, splits
from tabflow.operators.ranking import COPY_NUMBER_COL, number_copies
from tests.support import collect_sorted_rows


@pytest.fixture
def labelled(table):
    def build(**sizes):
        return table(
            "id int, label string",
            enumerate(label for label, size in sizes.items() for _ in range(size)),
        )

    return build


def test_proportional_allocation_uses_largest_remainder_method():
    assert splits.allocate_proportionally({"a": 50, "b": 30, "c": 21}, 21) == {
        "a": 11,
        "b": 6,
        "c": 4,
    }
    assert splits.allocate_proportionally({"a": 5, "b": 5, "c": 5}, 4) == {
        "a": 2,
        "b": 1,
        "c": 1,
    }
    assert splits.allocate_proportionally(
        {"a": 10**13, "b": 10**13 + 1}, 10**13 + 1
    ) == {"a": 5 * 10**12, "b": 5 * 10**12 + 1}


def test_holdout_is_exact_and_independent_of_row_order(labelled, scattered):
    df = labelled(a=50, b=30, c=21)
    split = splits.holdout_split(df, ["id"], "label")
    assert split.stratified and (split.size("train"), split.size("test")) == (80, 21)
    assert Counter(collect_sorted_rows(split.part("test"), "label")) == {
        ("a",): 11,
        ("b",): 6,
        ("c",): 4,
    }
    reordered_df = df.orderBy(desc("id")).repartition(5)
    assert collect_sorted_rows(
        splits.holdout_split(reordered_df, ["id"], "label").rows
    ) == collect_sorted_rows(split.rows)
    assert collect_sorted_rows(
        splits.holdout_split(df, ["id"], "label", seed=1).rows
    ) != collect_sorted_rows(split.rows)


@pytest.mark.parametrize(
    "sizes", [{"a": 20, "b": 1}, {"a": 2, "b": 2, "c": 2}, {"a": 1}, {}]
)
def test_holdout_falls_back_to_random_split_when_it_cannot_stratify(labelled, sizes):
    split = splits.holdout_split(labelled(**sizes), ["id"], "label")
    assert not split.stratified
    assert (split.rows.count(), split.part("test").count()) == (
        sum(sizes.values()),
        -(-sum(sizes.values()) // 5),
    )


def test_holdout_is_evenly_distributed_across_ids(spark):
    test_ids = [
        row.id
        for row in splits.holdout_split(spark.range(10_000), ["id"])
        .part("test")
        .collect()
    ]
    assert len(test_ids) == 2000 and np.histogram(test_ids, 10)[0].min() > 150


def test_holdout_split_avoids_shuffle(labelled, capsys):
    splits.holdout_split(labelled(a=20, b=20), ["id"], "label").rows.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_three_way_split_assigns_duplicate_rows_independently(table):
    df = number_copies(
        table(
            "id int, label string",
            [(0, "a")] * 67 + [(i, None) for i in range(1, 34)] + [(99, "z")],
        )
    )
    split = splits.three_way_split(df, ["id", COPY_NUMBER_COL], "label")
    assert Counter(collect_sorted_rows(split.rows, "label", "split")) == {
        **{("a", "train"): 46, ("a", "validation"): 10, ("a", "test"): 11},
        **{(None, "train"): 23, (None, "validation"): 5, (None, "test"): 5},
        ("z", "train"): 1,
    }


def test_holdout_rejects_high_cardinality_label(spark, monkeypatch):
    monkeypatch.setattr(splits, "MAX_CLASSES", 5)
    with pytest.raises(ValueError, match="not a class label"):
        splits.holdout_split(spark.range(10), ["id"], "id")


def test_folds_are_balanced_and_repeats_independent(labelled):
    folds = splits.assign_folds(
        labelled(a=503, b=298, c=7, d=1), ["id"], "label", folds=10, repeats=2
    ).toPandas()
    for _, repeat in folds.groupby("repeat_idx"):
        for subset in [repeat, *(group for _, group in repeat.groupby("label"))]:
            assert np.ptp(np.bincount(subset.fold, minlength=10)) <= 1
    folds_by_repeat = folds.pivot(index="id", columns="repeat_idx", values="fold")
    assert (
        len(folds_by_repeat) == 809
        and 0.06 < (folds_by_repeat[0] == folds_by_repeat[1]).mean() < 0.14
    )


def test_batches_are_full_except_the_last(spark):
    batched_df = batches.assign_batches(spark.range(71), ["id"], size=15)
    manifest_df = batches.build_batch_manifest(batched_df)
    assert collect_sorted_rows(manifest_df) == [
        (b, 15, 15 * b, 15 * b + 14, 15 * b + 15) for b in range(4)
    ] + [(4, 11, 60, 70, 71)]
    assert collect_sorted_rows(batched_df, "id") == [(i,) for i in range(71)]
    assert batches.select_cumulative_batches(batched_df, 1).count() == 30
    batches.validate_manifest(manifest_df, 71, 15)
    for wrong_total in (60, 72, 80):
        with pytest.raises(batches.CountMismatchError):
            batches.validate_manifest(manifest_df, wrong_total, 15)


def test_reconcile_counts_reports_mismatched_missing_and_extra_keys(table):
    expected_df = table(
        "k string, expected_rows bigint",
        [("same", 2), ("gone", 1), ("off", 3), ("empty", 0)],
    )
    actual_df = table(
        "k string, actual_rows bigint", [("same", 2), ("off", 1), ("extra", 4)]
    )
    assert dict(
        collect_sorted_rows(
            batches.reconcile_counts(expected_df, actual_df, ["k"]), "k", "verdict"
        )
    ) == {
        "same": "match",
        "empty": "match",
        "gone": "absent",
        "off": "mismatch",
        "extra": "undeclared",
    }


def test_union_results_skips_none_and_raises_if_all_are_none(table):
    assert collect_sorted_rows(
        batches.union_results([table("a int", [1]), None, table("b int", [2])])
    ) == [(None, 2), (1, None)]
    with pytest.raises(ValueError):
        batches.union_results([None])
