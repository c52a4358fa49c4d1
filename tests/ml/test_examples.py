from pyspark.sql.functions import count_distinct, spark_partition_id

from tabflow.ml.examples import TrainingSet
from tabflow.ml.vocabulary import FOLD_COL
from tests.support import collect_sorted_rows


def test_large_search_packs_multiple_blocks_of_one_fold_per_partition(spark):
    df = spark.range(640).selectExpr(f"int(id div 64) as {FOLD_COL}", "id as key")
    training_set = TrainingSet(df, count=250_000, width=10, classes=3, folds=10)
    by_partition = training_set.arrange(df).groupBy(spark_partition_id())
    partition_stats = by_partition.agg(
        count_distinct(FOLD_COL).alias("folds"),
        count_distinct(training_set.block).alias("blocks"),
    )
    assert collect_sorted_rows(partition_stats, "folds", "blocks") == [(1, 16)] * 20
