import numpy as np
import pandas as pd
import pytest

from tabflow.operators import associations, distributions, profiling
from tabflow.operators.report import build_exploratory_report
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def mixed(table):
    return table(
        "id bigint, n int, t string, blank string",
        [
            (2**60, 1, "b", None),
            (2**60 + 1, 2, "a", None),
            (2**60 + 2, None, "?", None),
            (2**60 + 2, None, "?", None),
        ],
    )


def test_profile_covers_numeric_and_text_columns(mixed):
    profile = {
        row.column_name: row[1:] for row in profiling.profile_columns(mixed).collect()
    }
    assert profile["id"][4] == 3
    assert profile["t"] == ("text", 0, 2, 50, 3, "?", 2, *[None] * 7)
    assert profile["blank"] == ("text", 4, 0, 100, 0, *[None] * 9)
    assert_same_rows(
        [profile["n"]],
        [("numeric", 2, 0, 50, 2, None, None, 1.5, 0.5**0.5, 1, 1.25, 1.5, 1.75, 2)],
    )


def test_empty_input_returns_one_row_per_column_and_pair(mixed):
    empty_df = mixed.limit(0)
    assert (
        collect_sorted_rows(
            profiling.profile_columns(empty_df), "null_count", "missing_percent"
        )
        == [(0, None)] * 4
    )
    assert (
        collect_sorted_rows(
            associations.compute_correlation_matrix(empty_df, ["id", "n"]),
            "pair_rows",
            "correlation",
        )
        == [(0, None)] * 4
    )
    assert (
        collect_sorted_rows(
            profiling.count_duplicates(empty_df, ["id"]),
            "total_rows",
            "duplicate_percent",
        )
        == [(0, None)] * 2
    )
    assert collect_sorted_rows(
        profiling.describe_numeric_approx(empty_df, ["n"]),
        "value_count",
        "distinct_estimate",
        "q1",
    ) == [(0, 0, None)]


def test_duplicates_are_counted_with_and_without_id_columns(table):
    df = table("id int, t string", [(1, None), (1, None), (2, None), (3, "?")])
    assert collect_sorted_rows(profiling.count_duplicates(df, ["id"])) == [
        ("all_columns", 4, 1, 25),
        ("without_ids", 4, 2, 50),
    ]


def test_find_unseen_values_is_case_sensitive(table):
    reference_df = table("t string", ["a", None])
    incoming_df = table("id int, t string", [(3, "A"), (2, "A"), (1, "a"), (0, None)])
    assert collect_sorted_rows(
        profiling.find_unseen_values(reference_df, incoming_df, ["t"], "id")
    ) == [("t", "A", 2, 2)]


def test_preview_returns_head_and_deterministic_sample(spark):
    preview = collect_sorted_rows(profiling.preview_rows(spark.range(1000), ["id"]))
    assert preview[:5] == [("head", i + 1, i) for i in range(5)]
    assert (
        len({row[2] for row in preview[5:]}) == 5
        and max(row[2] for row in preview) > 100
    )
    assert (
        collect_sorted_rows(
            profiling.preview_rows(spark.range(1000).repartition(3), ["id"])
        )
        == preview
    )
    assert profiling.preview_rows(spark.range(2), ["id"]).count() == 4


def test_approx_statistics_are_within_error_bounds(table):
    values = np.random.default_rng(5).normal(size=60_000).round(5)
    stats = profiling.describe_numeric_approx(
        table("x double", [*values, None, float("nan")]), ["x"]
    ).first()
    assert (stats.value_count, stats.mean, stats.maximum) == pytest.approx(
        (60_000, values.mean(), values.max())
    )
    assert stats.distinct_estimate == pytest.approx(len(set(values)), rel=0.02)
    ranks = [(values <= stats[name]).mean() for name in ("q1", "median", "q3")]
    assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.001)


def test_correlations_use_pairwise_complete_rows(table):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(rng.normal(size=(200, 2)), columns=["a", "b"]).assign(
        c=lambda f: 0.1 * f.b - f.a, same=0.1
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    df = table(
        "a double, b double, c double, same double",
        pdf.itertuples(index=False, name=None),
    )
    expected = [
        (
            a,
            b,
            len(pdf[[a, b]].dropna()),
            None if "same" in (a, b) else pdf[a].corr(pdf[b]),
        )
        for a in pdf
        for b in pdf
    ]
    assert_same_rows(
        associations.compute_correlation_matrix(df, df.columns).collect(), expected
    )
    assert collect_sorted_rows(
        associations.find_correlated_pairs(df, df.columns), "column_a", "column_b"
    ) == [("a", "c")]


def test_cramers_v_matches_contingency_table(table):
    rng = np.random.default_rng(7)
    a = rng.integers(0, 3, 500)
    b = (a + rng.integers(0, 3, 500)) % 4
    observed_counts = pd.crosstab(a, b).to_numpy()
    expected_counts = (
        np.outer(observed_counts.sum(axis=1), observed_counts.sum(axis=0)) / 500
    )
    phi2_corrected = (
        (observed_counts - expected_counts) ** 2 / expected_counts
    ).sum() / 500 - 2 * 3 / 499
    expected_v = np.sqrt(phi2_corrected / (2 * 497 / 499))
    rows = [
        *((int(x), int(y), 1, None) for x, y in zip(a, b)),
        (None, 9, 1, None),
        (9, None, 1, None),
    ]
    df = table("a int, b int, same int, blank int", rows)
    actual = associations.cramers_v(
        df, [("a", "b"), ("a", "same"), ("b", "blank")]
    ).collect()
    undefined_rows = [("a", "same", 501, 4, 1, None), ("b", "blank", 0, 0, 0, None)]
    assert_same_rows(actual, [("a", "b", 500, 3, 4, expected_v), *undefined_rows])


def test_independent_columns_raise_no_association_alert_at_high_cardinality(table):
    rows = (
        np.random.default_rng(8).integers([400, 2], size=(1000, 2)).astype(str).tolist()
    )
    report_df = build_exploratory_report(
        table("code string, coin string", map(tuple, rows))
    )
    ((association,),) = collect_sorted_rows(
        report_df.where("item = 'cramers_v'"), "value"
    )
    assert (
        association < 0.25 and report_df.where("item = 'strong_association'").isEmpty()
    )


def test_table_shape_value_frequencies_and_cardinalities(table):
    rows = [
        (1, 0.5, "a", "x", "k", True),
        (2, None, "a", "y", "k", None),
        (2, 1.0, "b", "z", None, False),
    ]
    df = table(
        "n int, x double, two string, three string, one string, flag boolean",
        [*rows, (None,) * 6],
    )
    assert collect_sorted_rows(profiling.get_table_shape(df)) == [
        (4, 6, 1, 1, 3, 1, ["n", "x"], ["two", "three", "one"])
    ]
    expected_frequencies = [
        ("one", "k", 2, 100),
        ("two", "a", 2, 200 / 3),
        ("two", "b", 1, 100 / 3),
    ]
    assert_same_rows(
        profiling.compute_value_frequencies(df, ["one", "two"]).collect(),
        expected_frequencies,
    )
    assert profiling.compute_cardinalities(df, ["one", "two", "three"]).collect() == [
        ("three", 3, 1, False, False, None),
        ("two", 2, 2, False, True, ["a", "b"]),
        ("one", 1, 3, True, False, ["k"]),
    ]


def test_crosstab_includes_unobserved_combinations(table, scattered):
    df = table(
        "s string, i string",
        [("a", "x"), ("a", "x"), ("b", "y"), ("c", None), (None, "z")],
    )
    long_df = distributions.crosstab(df, "s", "i")
    assert collect_sorted_rows(long_df) == [
        ("a", "x", 2),
        ("a", "y", None),
        ("b", "x", None),
        ("b", "y", 1),
    ]
    assert collect_sorted_rows(
        distributions.wide_crosstab(df, "s", "i"), "s", "x", "y"
    ) == [("a", 2, None), ("b", None, 1)]


def test_boxplot_whiskers_end_at_last_value_within_iqr_fences(table):
    df = table(
        "g string, x int",
        [("a", x) for x in (1, 2, 3, 4, 7, None)] + [("b", x) for x in (1, 2, 3, 4, 8)],
    )
    assert collect_sorted_rows(distributions.compute_boxplot_stats(df, "x", "g")) == [
        ("a", 5, 2, 3, 4, 1, 7, 0),
        ("b", 5, 2, 3, 4, 1, 4, 1),
    ]


def test_histogram_puts_maximum_in_last_bin_and_constant_in_first(table):
    df = table("x int, same int, label int", [(0, 5, 1), (29, 5, 1), (100, 5, 1)])
    binned_df = distributions.compute_pair_histograms(
        df, ["x", "same"], "label", bins=100
    ).where("column_a != column_b")
    assert collect_sorted_rows(binned_df, "bin_a", "bin_b") == [
        (0, 0),
        (29, 0),
        (99, 0),
    ]


def test_report_detects_injected_data_quality_issues(table):
    rows = [
        (
            i,
            i % 50,
            i % 50 * 2,
            "x",
            f"code{i % 60}",
            "?" if i % 4 == 0 else "ab"[i % 2],
            None if i % 4 == 0 else i % 7,
        )
        for i in range(240)
    ]
    schema = (
        "id int, n int, twice int, same string, code string, gappy string, also int"
    )
    report_pdf = (
        build_exploratory_report(table(schema, rows + rows[:1]), ["id"])
        .toPandas()
        .fillna({"column_name": "", "other_column": ""})
    )
    entries = {tuple(row[:4]): row[4] for row in report_pdf.itertuples(index=False)}
    assert len(entries) == len(report_pdf)
    assert entries["overview", "", "", "duplicate_rows"] == 1
    assert entries["alert", "n", "twice", "strong_association"] == pytest.approx(1)
    # `code` fully determines `gappy`, so Cramer's V is below 1 only because of the bias correction for 60 categories.
    assert entries["association", "code", "gappy", "cramers_v"] == pytest.approx(
        (181 / 238) ** 0.5
    )
    assert sum(key[:2] == ("distribution", "code") for key in entries) == 60
    assert entries["missing", "also", "gappy", "correlation"] == pytest.approx(1)
    assert (
        entries["missing", "", "", "gappy, also"],
        entries["missing", "", "", "(none)"],
    ) == (61, 180)
    for name, alert in [
        ("same", "constant"),
        ("code", "high_cardinality"),
        ("gappy", "missing"),
    ]:
        assert ("alert", name, "", alert) in entries
    totals = (
        report_pdf[report_pdf.section == "distribution"]
        .groupby("column_name")
        .value.sum()
        .to_dict()
    )
    assert totals == {
        "n": 241,
        "twice": 241,
        "same": 241,
        "code": 241,
        "gappy": 180,
        "also": 180,
    }
