import re
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, transform, unix_seconds, when

from tabflow.functions import labels, numbers, text, times
from tabflow.functions.columns import column
from tabflow.functions.documents import extract_json_string, parse_json_object
from tests.support import assert_same_rows, collect_column

NAN = float("nan")


@pytest.fixture(scope="module")
def check(table):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(function, cases, data_type="string"):
        results = collect_column(
            table(f"x {data_type}", cases).select(function(col("x")).alias("y")), "y"
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_int_truncates_decimals_and_returns_null_for_invalid_input(check):
    valid_cases = {
        " 12.7 ": 12,
        "-12.7": -12,
        "1e3": 1000,
        "+5": 5,
        ".9": 0,
        "7.": 7,
        "\xa08\t": 8,
        "-2147483648.9": -(2**31),
    }
    invalid_inputs = [
        "N/A",
        "4,5",
        "1d",
        "inf",
        "nan",
        "0x1F",
        "+-1",
        "",
        None,
        "2147483648",
        "1e999",
        "١٢",
        "1\n2",
    ]
    check(numbers.parse_int, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_float_accepts_decimal_commas(check):
    check(
        numbers.parse_float,
        {"43,2": 43.2, " -1,5e2": -150.0}
        | dict.fromkeys(["1,234.5", "None", "41d", "inf"]),
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789+-.eE, ", max_size=6), min_size=60, max_size=60, unique=True
    )
)
def test_parse_float_matches_python_float(check, values):
    def parse_with_python(value):
        try:
            number = float(value.replace(",", "."))
        except ValueError:
            return None
        return number if abs(number) != float("inf") else None

    check(numbers.parse_float, {value: parse_with_python(value) for value in values})


def test_parse_digits_accepts_only_digits(check):
    check(
        lambda x: numbers.parse_digits(x, 3),
        {"007": 7} | dict.fromkeys(["1234", "1\n", " 1", "-1", "1.0", ""]),
    )


def test_clip_preserves_null(check):
    check(
        lambda x: numbers.clip(x, 0, 360),
        {-5: 0, 360: 360, 400: 360, None: None},
        "int",
    )
    check(lambda x: numbers.clip(x, 0, None), {-5: 0, 400: 400}, "int")


def test_parse_text_preserves_case_and_question_mark_sentinel(check):
    check(
        text.parse_text,
        {
            "\tDream\N{EM SPACE}": "Dream",
            " NULL ": None,
            "n/A": None,
            " ": None,
            "?": "?",
        },
    )


def test_whitespace_matches_python_isspace_except_ascii_separators():
    assert set(text.WHITE_SPACE) == {
        c for c in map(chr, range(0x3001)) if c.isspace()
    } - set("\x1c\x1d\x1e\x1f")


def test_title_case_matches_python_title(check):
    names = [" cache-la poudre ", "WICK'S 2ND", "CAÑÓN úmbrío", "", "a_b"]
    check(
        text.title_case, {name: name.strip().title() for name in names} | {None: None}
    )


def test_clean_category_fills_only_null_and_nan(check):
    check(
        lambda x: text.clean_category(x, "gap"),
        {" MALE ": "male", "NaN": "gap", None: "gap", "": "", "NÁ": "ná"},
    )


def test_parse_json_object_requires_single_well_formed_object(check):
    # Synthetic invalid request bodies.
    invalid_bodies = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}],"x":[1',
        '{"a": 1}],"closed":true} junk',
        '{"a": 1}],"documents":[{"a": 2}',
        '{"a": 1},0],"documents":[{"a": 2}',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        "[]",
        "null",
        "",
        None,
    ]
    valid_cases = {
        ' {"a": 1, "a": "2", "b": [1]}\n': "2",
        "{}": "absent",
        '{"A": 1}': "absent",
        '{"a": [1, 2]}': "[1,2]",
    }

    def extract_field(body):
        document = parse_json_object(body, "struct<a string>")
        return when(document.isNotNull(), coalesce(document["a"], lit("absent")))

    check(extract_field, valid_cases | dict.fromkeys(invalid_bodies))


def test_extract_json_string_returns_null_for_non_strings(check):
    cases = {'{"a": "12"}': "12", '{"a": ""}': ""} | dict.fromkeys(
        ['{"a": 12}', '{"a": null}', '{"a": ["x"]}']
    )
    check(
        lambda body: extract_json_string(
            parse_json_object(body, "struct<a variant>")["a"]
        ),
        cases,
    )


def test_ticks_between_includes_start_and_excludes_end(table, setting):
    setting("spark.sql.session.timeZone", "Asia/Kathmandu")
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    ticks_by_interval = {
        (0, 10): [0, 5],
        (1, 5): None,
        (-7, 0.000001): [-5, 0],
        (5, 5): None,
    }
    df = table(
        "start timestamp, end timestamp",
        [
            tuple(epoch + timedelta(seconds=s) for s in interval)
            for interval in ticks_by_interval
        ],
    )
    ticks = transform(times.ticks_between(col("start"), col("end"), 5), unix_seconds)
    floored_start = unix_seconds(times.floor_time(col("start"), 60))
    assert [tuple(row) for row in df.select(ticks, floored_start).collect()] == list(
        zip(ticks_by_interval.values(), [0, 0, -60, 0])
    )


def test_probabilities_use_class_names_only_when_array_lengths_match(table):
    df = table(
        "p array<double>, names array<string>",
        [([0.25, NAN], ["a", None]), ([0.5, 0.5], ["a"]), ([], ["a"]), (None, None)],
    )
    labelled_df = df.select(
        labels.labelled_probabilities(col("p"), col("names"), lit("sure"))
    )
    expected = [
        [("a", 0.25), ("1", None)],
        [("0", 0.5), ("1", 0.5)],
        [("sure", 1.0)],
        [("sure", 1.0)],
    ]
    assert_same_rows(labelled_df.collect(), [(entries,) for entries in expected])


def test_column_escapes_special_characters_in_names(spark):
    names = ["a.b", "c-d", "e`f"]
    df = spark.range(1).select(*(lit(name).alias(name) for name in names))
    assert list(df.select(*map(column, names)).first()) == names


def test_decimal_pattern_does_not_backtrack_on_long_text():
    assert not re.match(
        numbers.DECIMAL_PATTERN.replace(r"\z", r"\Z"), "1" * 1_000_000 + "x"
    )
