"""Schema validation for JSON records, reporting every validation error for each rejected record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    rint,
    size,
    sort_array,
    when,
)

from tabflow.functions.columns import column, quoted
from tabflow.functions.documents import extract_json_string, parse_json_object
from tabflow.functions.numbers import parse_decimal


@dataclass(frozen=True)
class TextField:
    """A JSON string field, optionally restricted to a fixed set of `choices`."""

    name: str
    choices: Sequence[str] = ()
    required: bool = True

    json_type = "variant"

    def read(self, raw_value: Column) -> Column:
        return extract_json_string(raw_value)

    def fault(self, value: Column) -> Column:
        if self.choices:
            return when(
                value.isNull() | ~value.isin(*self.choices), f"{self.name}:enum"
            )
        return when(value.isNull(), f"{self.name}:type")


@dataclass(frozen=True)
class NumberField:
    """A field that accepts a finite JSON number or numeric string within inclusive bounds."""

    name: str
    minimum: float | None = None
    maximum: float | None = None
    whole: bool = False
    required: bool = True

    json_type = "string"

    def read(self, raw_value: Column) -> Column:
        return parse_decimal(raw_value)

    def fault(self, value: Column) -> Column:
        is_wrong_type = (
            value.isNull() | (value != rint(value)) if self.whole else value.isNull()
        )
        is_out_of_range = (value < self.minimum) | (value > self.maximum)
        return when(is_wrong_type, f"{self.name}:type").when(
            is_out_of_range, f"{self.name}:range"
        )


Field = TextField | NumberField


def build_record_schema(fields: Sequence[Field]) -> str:
    """Build the DDL struct schema used to parse a record before validation."""
    return f"struct<{', '.join(f'{quoted(field.name)} {field.json_type}' for field in fields)}>"


def validate_records(
    df: DataFrame, record_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Replace the parsed struct `record_col` with one typed column per field and a sorted `problems` array.

    An invalid field is set to null and adds the error code 'NAME:missing', 'NAME:type', 'NAME:enum' or 'NAME:range'.
    A null record has the single error code 'body'.
    """
    raw_values = {
        field.name: col(f"{quoted(record_col)}.{quoted(field.name)}")
        for field in fields
    }
    typed_df = df.withColumns(
        {field.name: field.read(raw_values[field.name]) for field in fields}
    )
    # A variant that holds a JSON null only becomes SQL NULL when it is cast.
    field_errors = {
        field.name: when(
            raw_values[field.name].cast("string").isNotNull(),
            field.fault(column(field.name)),
        ).otherwise(f"{field.name}:missing" if field.required else None)
        for field in fields
    }
    sorted_errors = sort_array(array_compact(array(*field_errors.values())))
    record_errors = when(column(record_col).isNull(), array(lit("body"))).otherwise(
        sorted_errors
    )
    valid_values = {
        name: when(error.isNull(), column(name)) for name, error in field_errors.items()
    }
    return typed_df.withColumns({**valid_values, "problems": record_errors}).drop(
        record_col
    )


def validate_request_bodies(
    requests_df: DataFrame, fields: Sequence[Field], body_col: str = "body"
) -> DataFrame:
    """Parse and validate requests whose body is a single record."""
    parsed_df = requests_df.withColumn(
        "_record", parse_json_object(column(body_col), build_record_schema(fields))
    )
    return validate_records(parsed_df, "_record", fields)


def is_valid() -> Column:
    return size("problems") == 0
