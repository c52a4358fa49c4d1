from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabflow.functions.matrices import iter_rows
from tabflow.operators import associations


@pytest.mark.parametrize("batches_at_once", [10, 4])
def test_contingency_counts_are_aggregated_across_batches(monkeypatch, batches_at_once):
    columns = [
        [n % 2 for n in range(50)],
        [n % 3 or None for n in range(50)],
        list(range(50)),
        list(range(-50, 0)),
    ]
    batch = pa.record_batch(columns, list("abcd"))
    pairs = [(0, 1), (1, 2), (2, 3)]
    monkeypatch.setattr(associations, "COUNTED_BYTES", batches_at_once * batch.nbytes)
    cells = [
        (n, *cell)
        for n, (a, b) in enumerate(pairs)
        for cell in zip(columns[a], columns[b])
        if None not in cell
    ]
    partial_counts = list(
        iter_rows(associations._count_contingency_cells(pairs, iter([batch] * 10)))
    )
    totals = Counter()
    for *cell, count in partial_counts:
        totals[tuple(cell)] += count
    assert totals == Counter(cells * 10)
    assert len(partial_counts) == len(totals) * len(range(0, 10, batches_at_once))


def test_correlations_are_merged_across_batches_without_exploding_pairs(
    table, setting, capsys
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    noise = np.random.default_rng(5).normal(size=(2, 200))
    steps = np.arange(200.0)
    pdf = pd.DataFrame(
        {
            "far": 1e9 + steps + 30 * noise[0],
            "stairs": steps // 50,
            "gappy": noise[1],
            "flat": 0.1,
        }
    )
    pdf.loc[20:90, "gappy"] = np.nan
    pdf.loc[150, "stairs"] = np.inf
    df = table(
        "far double, stairs double, gappy double, flat double",
        map(tuple, pdf.to_numpy().tolist()),
    )
    result_df = associations.find_correlated_pairs(df, df.columns, above=0)
    expected = pdf.assign(far=pdf.far - 1e9).corr()
    pairs = [("far", "stairs"), ("far", "gappy"), ("stairs", "gappy")]
    assert {row[:2]: row[2:] for row in result_df.collect()} == {
        pair: (count, pytest.approx(expected.loc[pair], abs=1e-8))
        for pair, count in zip(pairs, [199, 129, 128])
    }
    result_df.explain()
    assert "Generate" not in capsys.readouterr().out
