"""String trimming, case normalization and missing-value handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    coalesce,
    expr,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    transform,
    upper,
    when,
)

from tabflow.functions.columns import quoted

# The characters with the Unicode White_Space property. Spark's built-in `trim` removes only plain spaces.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Missing-value tokens in manually entered and polled data, matched case-insensitively after trimming.
MISSING_VALUE_TOKENS = ("", "na", "n/a", "null", "none", "nan")

# Null markers in CSV exports, matched exactly.
CSV_NULL_VALUES = ("", "None", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

# Sentinel for a value that was requested but is unknown.
MISSING_SENTINEL = "?"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def parse_text(cell: Column) -> Column:
    """Trim a string, preserving its case, and convert missing-value tokens to null."""
    trimmed = strip(cell)
    return when(~lower(trimmed).isin(*MISSING_VALUE_TOKENS), trimmed)


def null_if_in(col_name: str, null_values: Column) -> Column:
    """Return the string column `col_name`, with exact matches in the array `null_values` replaced by null."""
    text = expr(quoted(col_name))
    return when(array_contains(null_values, text), None).otherwise(text)


def upper_case(text: Column) -> Column:
    """Trim and convert to uppercase."""
    return upper(strip(text))


def title_case(text: Column) -> Column:
    """Trim, then capitalize every run of letters. `initcap` alone treats only spaces as word boundaries."""
    tokens = regexp_extract_all(strip(text), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(
        transform(
            tokens,
            lambda token: when(token.rlike(r"\p{L}"), initcap(token)).otherwise(token),
        ),
        "",
    )


def clean_category(text: Column, fill_value: str) -> Column:
    """Trim and lowercase, replacing null and 'nan' with `fill_value`. The empty string stays a separate category."""
    return coalesce(nullif(lower(strip(text)), lit("nan")), lit(fill_value))
