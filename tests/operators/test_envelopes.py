"""All request bodies and payloads in these tests are synthetic, and many are deliberately malformed."""

import pytest

from tabflow.functions.numbers import parse_int
from tabflow.functions.text import parse_text
from tabflow.operators.validation import NumberField, TextField, validate_request_bodies
from tests.support import collect_sorted_rows, collect_column

FIELDS = [
    NumberField("n", 0, 360, whole=True),
    TextField("t"),
    TextField("sex", ["male"], required=False),
]


@pytest.fixture
def bodies(table):
    return lambda payloads: table("id int, body string", enumerate(payloads))


def test_validation_reports_every_invalid_field(bodies):
    cases = {
        '{"n": 360, "t": ""}': [],
        '{"n": "12.0", "t": "x", "sex": null, "other": {"k": 1, "k": 2}}': [],
        '{"n": 400, "n": 1e2, "t": "x"}': [],
        '{"n": 12.5, "t": 7, "sex": "Male"}': ["n:type", "sex:enum", "t:type"],
        '{"n": -1, "t": null, "sex": 1}': ["n:range", "sex:enum", "t:missing"],
        '{"N": 1, "t": ["x"]}': ["n:missing", "t:type"],
        '{"n": true, "t": {"k": 1, "k": 2}}': ["n:type", "t:type"],
        '{"n": 1e999, "t": "x"}': ["n:type"],
        '[{"n": 1, "t": "x"}]': ["body"],
        None: ["body"],
    }
    assert (
        dict(
            zip(
                cases,
                collect_column(
                    validate_request_bodies(bodies(cases), FIELDS), "problems"
                ),
            )
        )
        == cases
    )


def test_invalid_fields_are_null_and_valid_fields_are_cast(bodies):
    validated_df = validate_request_bodies(
        bodies(['{"n": "7", "t": " x", "sex": "other"}', '{"n": 361, "t": 1}']), FIELDS
    )
    assert collect_sorted_rows(validated_df, "id", "n", "t", "sex") == [
        (0, 7.0, " x", None),
        (1, None, None, None),
    ]
