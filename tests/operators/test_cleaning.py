import numpy as np
import pytest

from tabflow.functions.text import upper_case
from tabflow.operators import cleaning, shaping
from tests.support import collect_sorted_rows


def test_fill_values_use_median_and_smallest_mode(table):
    df = table(
        "n int, t string, blank string",
        zip([1, 2, 3, 10, None], [*"baba", None], [None] * 5),
    )
    fill_values = cleaning.compute_median_fill_values(
        df, ["n"]
    ) | cleaning.compute_mode_fill_values(df, ["t", "blank"])
    assert fill_values == {"n": 2.5, "t": "a", "blank": "Unknown"}
    assert (2.5, "a", "Unknown") in collect_sorted_rows(
        cleaning.fill_nulls(df, fill_values)
    )


def test_range_cleaning_deduplicates_cleaned_rows(table):
    config = cleaning.RangeCleaningConfig(
        ["x"], ["label"], {"soil": upper_case}, ["x"], {"x": (0, 3)}
    )
    df = table(
        "id int, x int, soil string, label int",
        [
            (5, 3, "c1 ", 2),
            (4, 4, "C1", None),
            (3, None, None, 1),
            (2, 2, "C1", 2),
            (1, 900, "c2", 1),
        ],
    )
    assert collect_sorted_rows(config.fit(df).apply(df, "id")) == [
        (2, 2.0, "C1", 2),
        (3, 3.0, "C1", 1),
        (4, 3.0, "C1", 2),
    ]


def test_classify_columns_applies_rules_in_precedence_order(table):
    columns = {
        "id": ["1", "1", "1", "1"],
        "half": ["b", "a", "?", "NA"],
        "most": ["a", "?", "", None],
        "same": ["x", "x", "x", "None"],
        "doubt": ["x", "x", "x", "?"],
        "blank": [None] * 4,
    }
    df = table(", ".join(f"{name} string" for name in columns), zip(*columns.values()))
    assert cleaning.classify_columns(df, ["id"]) == [
        ("id", 0, 0, "identifier", None),
        ("half", 2, 0.5, "kept", "a"),
        ("most", 3, 0.75, "sparse", None),
        ("same", 1, 0.25, "constant", None),
        ("doubt", 1, 0.25, "kept", "x"),
        ("blank", 4, 1, "sparse", None),
    ]
    assert cleaning.get_retained_fill_values(
        cleaning.classify_columns(df, ["id"], sentinel_is_value=False)
    ) == {"half": "a"}


def test_clean_export_depends_on_sentinel_handling_and_id_columns(table):
    df = table(
        "id int, v string, w string",
        [(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (3, "b", "?")],
    )
    fills_with_sentinel = cleaning.get_retained_fill_values(
        cleaning.classify_columns(df, ["id"])
    )
    fills_without_sentinel = cleaning.get_retained_fill_values(
        cleaning.classify_columns(df, ["id"], sentinel_is_value=False)
    )
    assert collect_sorted_rows(
        cleaning.clean_export(df, fills_with_sentinel, ["id"])
    ) == [(1, "a", "x"), (2, "a", "x"), (3, "b", "x")]
    assert collect_sorted_rows(cleaning.clean_export(df, fills_without_sentinel)) == [
        ("a",),
        ("b",),
    ]


def test_columns_are_conformed_and_aligned(table):
    df = table(
        "id int, `Drug-Mix` string, dose double, label string", [(1, "up", 0.5, "no")]
    )
    assert collect_sorted_rows(
        shaping.conform_columns(df, ["race", "drug_mix"], "Unknown")
    ) == [("Unknown", "up")]
    aligned_dfs = shaping.align_columns(
        df, table("label string, other int, id int", [])
    )
    assert [aligned_df.columns for aligned_df in aligned_dfs] == [["id", "label"]] * 2


def test_drops_incomplete_empty_and_duplicate_rows(table):
    df = table("a int, b int", [(1, 1), (1, None), (None, None), (None, None)])
    assert [
        shaping.drop_incomplete_rows(df).count(),
        shaping.drop_empty_rows(df).count(),
    ] == [1, 2]
    assert shaping.drop_duplicates(df).count() == 3


def test_coerce_numeric_skips_columns_with_unparseable_values_unless_forced(table):
    df = table(
        "a string, b string",
        [(" 01.5\t", "2e0"), (None, "4,5"), ("?", "\N{NO-BREAK SPACE}1"), ("", "inf")],
    )
    report_df = shaping.build_coercion_report(df, ["a", "b"])
    assert collect_sorted_rows(report_df) == [
        ("a", 3, 1, 0, True, 0.375),
        ("b", 0, 1, 3, False, 0.5),
    ]
    assert collect_sorted_rows(shaping.build_coercion_report(df.limit(0), ["a"])) == [
        ("a", 0, 0, 0, True, None)
    ]
    assert shaping.coerce_numeric(df, ["a", "b"]).take(2) == [(1.5, "2e0"), (0, "4,5")]
    assert shaping.coerce_numeric(df, ["a", "b"], force=True).take(2) == [
        (1.5, 2),
        (0, 0),
    ]


def test_sentinels_are_replaced_with_null_and_filled_with_constants(table):
    df = table("t string, n int", [("?", None), ("?!", 1)])
    assert collect_sorted_rows(
        shaping.fill_constants(shaping.replace_with_null(df))
    ) == [("?!", 1), ("Unknown", 0)]
