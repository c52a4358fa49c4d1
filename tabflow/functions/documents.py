"""Strict parsing of JSON documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse `text` as a JSON object matching the struct type `schema`, returning null for any other input.

    Keys are case-sensitive, unknown keys are ignored and duplicate keys take the last value. A `string` field accepts
    any JSON value as text and a `variant` field keeps its JSON type; other fields must match their declared type.
    Duplicate keys inside a variant invalidate the document unless the session allows them, as
    `session.apply_tuning_defaults` does.

    `from_json` stops after the first value and returns partial results for malformed documents. Wrapping the text
    as the only array element of an outer object detects both trailing content and malformed input. The text could
    inject a bracket that closes the array, so we also check that a second element can still be appended.
    """
    wrapped = concat(lit('{"documents":['), text, lit('],"closed":true}'))
    parsed = from_json(
        wrapped,
        f"documents array<{schema}>, closed boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_document(wrapper: Column) -> Column:
        is_valid = (
            wrapper["closed"]
            & wrapper["fault"].isNull()
            & (size(wrapper["documents"]) == 1)
        )
        return when(is_valid, get(wrapper["documents"], 0))

    length, appended_length = (
        json_array_length(concat(lit("["), text, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    # Bind the parsed value to a lambda argument so Spark parses it once, however often the checks reference it.
    return when(
        (length == 1) & (appended_length == 2),
        get(transform(array(parsed), unwrap_document), 0),
    )


def extract_json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
