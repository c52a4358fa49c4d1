import numpy as np
import pytest
from pyspark.sql.functions import length, spark_partition_id

from tabflow.ml import examples as layout
from tabflow.ml import passes
from tabflow.ml.boosting import GradientBoosting
from tabflow.ml.vocabulary import FOLD_COL

BOOSTING = GradientBoosting(max_iter=2, max_depth=2)


def make_arranged_examples(spark, count, num_features, num_folds=1):
    df = spark.range(count * num_folds).selectExpr(
        f"int(id div {count}) as {FOLD_COL}",
        "xxhash64(id) as key",
        f"int((id % 7 + id div {count}) % 3) as label",
        f"transform(sequence(1, {num_features}), n -> double(pmod(if(n = 1, id, hash(id, n)), if(n = 1, 7, 2)))) as features",
    )
    return layout.TrainingSet(
        layout.TrainingSet(df, count, num_features, 3, num_folds).arrange(df),
        count,
        num_features,
        3,
        num_folds,
    )


@pytest.fixture
def cached(monkeypatch):
    """Record the block count, partition count and size in bytes of the input to each fit's first pass."""
    block_stats, original_pack = [], passes._pack

    def spy_pack(*args):
        blocks_df = original_pack(*args)
        sizes_df = blocks_df.select(
            spark_partition_id().alias("task"), length("block").alias("size")
        )
        block_stats.append(
            sizes_df.selectExpr(
                "count(*) blocks", "count(distinct task) tasks", "sum(size) size"
            ).first()
        )
        return blocks_df

    monkeypatch.setattr(passes, "_pack", spy_pack)
    return block_stats


@pytest.mark.parametrize("folds, blocks, tasks", [(1, 2, 2), (2, 8, 8)])
def test_boosting_coalesces_small_blocks_without_changing_trees(
    spark, cached, monkeypatch, setting, folds, blocks, tasks
):
    monkeypatch.setattr(layout, "BLOCK_ROWS", 40)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    examples = make_arranged_examples(spark, 1000, 4, folds)
    (coalesced_models,) = GradientBoosting.fit_many([BOOSTING], examples)
    assert cached[0][:2] == (blocks, tasks)
    monkeypatch.setattr(passes, "JOINED_ROWS", 1)
    (uncoalesced_models,) = GradientBoosting.fit_many([BOOSTING], examples)
    assert cached[1][:2] == (32 * folds, 8)
    for actual, expected in zip(coalesced_models, uncoalesced_models, strict=True):
        for name in ("feature", "threshold", "children", "values", "base"):
            np.testing.assert_array_equal(
                getattr(actual, name), getattr(expected, name)
            )


def test_boosting_packs_low_cardinality_features_into_under_one_byte_per_value(
    spark, cached
):
    BOOSTING.fit(make_arranged_examples(spark, 8000, 40))
    assert cached[0].size < 8000 * 40
