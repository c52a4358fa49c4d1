import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tabflow.operators import ranking
from tabflow.operators.quantiles import (
    compute_column_quantiles,
    compute_grouped_quantiles,
)
from tests.support import assert_same_rows, collect_sorted_rows

PROBABILITIES = [0, 0.25, 0.5, 0.99, 1]


def test_running_totals_accumulate_across_range_partitions(table, scattered):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", "z", None]), i, rng.randint(-5, 5))
        for i in range(600)
    ]
    totals_df = ranking.add_running_totals(
        table("g string, at int, n int", rows), ["g"], ["at"], {"total": col("n")}
    )
    expected = (
        pd.DataFrame(rows, columns=["g", "at", "n"])
        .groupby("g", dropna=False)
        .n.cumsum()
    )
    assert_same_rows(
        totals_df.collect(), [(*row, total) for row, total in zip(rows, expected)]
    )


def test_running_totals_without_group_keys(table, scattered):
    totals_df = ranking.add_running_totals(
        table("at int", range(100)), [], ["at"], {"rank": lit(1)}
    )
    assert collect_sorted_rows(totals_df) == [(i, i + 1) for i in range(100)]


@pytest.mark.parametrize("copies", [6, 7, 8, 22])
def test_duplicates_are_numbered_consecutively(table, monkeypatch, copies):
    monkeypatch.setattr(ranking, "COPIES_PER_TASK", 7)
    numbered_df = ranking.number_copies(
        table("id int, note string", [(1, None)] * copies + [(2, "x")])
    )
    assert collect_sorted_rows(numbered_df) == [(1, None, i) for i in range(copies)] + [
        (2, "x", 0)
    ]


def test_numbering_shuffles_only_rows_with_duplicate_ids(table, monkeypatch, capsys):
    original_number_copies = ranking.number_copies
    shuffled_rows = []
    monkeypatch.setattr(
        ranking,
        "number_copies",
        lambda df: shuffled_rows.extend(collect_sorted_rows(df))
        or original_number_copies(df),
    )
    numbered_df = ranking.number_duplicates_by_id(
        table("id bigint", [None, None, -1, 5, 5, 6, 69]), "id"
    )
    assert collect_sorted_rows(numbered_df) == [
        (None, 0),
        (None, 1),
        (-1, 0),
        (5, 0),
        (5, 1),
        (6, 0),
        (69, 0),
    ]
    numbered_df.explain()
    assert (
        shuffled_rows == [(None,), (None,), (5,), (5,)]
        and "Exchange hash" not in capsys.readouterr().out
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "COPIES_PER_TASK", 100)
    numbered_df = ranking.number_copies(spark.range(100_000).select(col("id") % 1))
    max_partition_size = (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size <= 100_000 / spark.sparkContext.defaultParallelism + 200


def test_shuffled_positions_are_independent_of_partitioning(spark, scattered):
    df = spark.range(500)
    sort_key = ranking.draw(["id"], 42, "test")
    expected = [
        (row.id, position)
        for position, row in enumerate(df.orderBy(sort_key).collect())
    ]
    for size in (1, 10**12):
        assert collect_sorted_rows(
            ranking.assign_shuffled_positions(df, sort_key, size)
        ) == sorted(expected)


def test_quantiles_are_exact_across_distributions(table):
    rng = np.random.default_rng(2)
    columns = {
        "continuous": rng.normal(size=1001),
        "narrow": 1e15 + rng.permutation(1001).astype(float),
        "tiny": 10.0 ** -rng.uniform(5, 25, 1001),
        "tied": rng.choice([-3.0, 0.0, 0.0, 0.0, 1e300], 1001),
    }
    df = table(", ".join(f"{name} double" for name in columns), zip(*columns.values()))
    actual = compute_column_quantiles(df, list(columns), PROBABILITIES)
    for name, values in columns.items():
        assert actual[name] == (1001, np.quantile(values, PROBABILITIES).tolist())


def test_quantiles_interpolate_and_ignore_non_finite_values(table):
    df = table(
        "x double, blank int",
        [(x, None) for x in (1, 2, 3, 10, None, float("nan"), float("inf"))],
    )
    assert compute_column_quantiles(df, ["x", "blank"], [0.5, 0.75]) == {
        "x": (4, [2.5, 4.75])
    }


def test_grouped_quantiles_are_weighted_by_row_count(table, scattered):
    rng = random.Random(3)
    counts = [
        (g, float(v), rng.randint(1, 9))
        for g, size in [("a", 200), ("b", 1), (None, 2)]
        for v in range(size)
    ]
    result_df = compute_grouped_quantiles(
        table("g string, value double, row_count bigint", counts),
        ["g"],
        {"q": 0.3, "m": 0.5},
    )
    values_by_group = {
        g: [v for group, v, n in counts if group == g for _ in range(n)]
        for g in ("a", "b", None)
    }
    assert_same_rows(
        result_df.collect(),
        [(g, len(v), *np.quantile(v, [0.3, 0.5])) for g, v in values_by_group.items()],
    )
