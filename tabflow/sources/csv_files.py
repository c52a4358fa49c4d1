"""Lossless reading and writing of CSV files with a header row."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, posexplode, when
from pyspark.sql.types import StructType

from tabflow.functions.columns import constant, quoted
from tabflow.functions.numbers import parse_decimal
from tabflow.functions.text import CSV_NULL_VALUES, null_if_in
from tabflow.sources.frames import as_schema
from tabflow.sources.tables import SnapshotStore, cast_to_schema

# Escape quotes by doubling them instead of with a backslash, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading with a nullValue that never occurs in the data distinguishes quoted empty strings from empty fields.
_NULL_SENTINEL = "\x00no cell\x00"

# Files with multiline values are not splittable, so keep each output file small enough for a single task.
ROWS_PER_FILE = 500_000

# Candidate types for schema inference, from narrowest to widest.
_TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")

# Columns inferred as string from this many leading rows cannot widen further, so the full scan skips them.
_INFERENCE_SAMPLE_ROWS = 1000


class CsvExport(SnapshotStore):
    """A CSV dataset that is fully replaced on each write."""

    def replace(self, rows: DataFrame) -> str:
        """Write `rows` as a new snapshot and return its directory."""
        with self.publishing_next() as staging_dir:
            write_csv(rows, staging_dir.path)
        return self.current().path


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `rows` as CSV files to a new directory."""
    rows.write.options(maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).partitionBy(
        *partition_by
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing: Sequence[str] = CSV_NULL_VALUES,
    keep_text: Collection[str] = (),
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read CSV files, lowercasing column names and converting values listed in `missing` to null.

    If `schema` is omitted, types are inferred from all rows. Spark's built-in inference is avoided because it supports
    only one null marker and parses '007' as 7. Columns in `keep_text`, such as numeric codes, are inferred as strings.

    Files are split across tasks unless `line_breaks` indicates multiline values. If it is None, multiline values are
    detected with a quick scan for lines with unbalanced quotes.
    """
    if line_breaks is None:
        quote_count = length("value") - length(F.replace("value", lit('"')))
        line_breaks = not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
    raw_df = spark.read.options(
        multiLine=line_breaks, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    ).csv(path)
    raw_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
    schema = as_schema(schema or _infer_schema(raw_df, missing, keep_text))
    null_values = constant(list(missing), "array<string>")
    return cast_to_schema(
        raw_df.withColumns(
            {name: null_if_in(name, null_values) for name in raw_df.columns if missing}
        ),
        schema,
    )


def _infer_schema(
    cells: DataFrame, missing: Sequence[str], keep_text: Collection[str]
) -> str:
    types = {name: "string" for name in cells.columns if name in keep_text}
    for df in (cells.coalesce(1).limit(_INFERENCE_SAMPLE_ROWS), cells):
        if columns_to_infer := [
            name for name in cells.columns if types.get(name) != "string"
        ]:
            types |= _narrowest_types(df, columns_to_infer, missing)
    return ", ".join(
        f"{quoted(name)} {types.get(name, 'string')}" for name in cells.columns
    )


def _narrowest_types(
    cells: DataFrame, columns: Sequence[str], missing: Sequence[str]
) -> dict[str, str]:
    """Return the narrowest type that fits each column, omitting columns with only null or missing values."""
    cell = col("cell")
    is_integer = cell.rlike(r"\A-?[0-9]+\z")
    # Run the cheap checks first: most strings are identified by their first character, and most numbers are short.
    type_index = (
        when(F.ascii(cell) > ord("9"), _TYPE_WIDENING_ORDER.index("string"))
        .when(
            cell.rlike(r"\A(?:0|-?[1-9][0-9]{0,8})\z"),
            _TYPE_WIDENING_ORDER.index("int"),
        )
        .when(
            parse_decimal(cell).isNull() | cell.rlike(r"\A[+-]?0[0-9]"),
            _TYPE_WIDENING_ORDER.index("string"),
        )
        .when(~is_integer, _TYPE_WIDENING_ORDER.index("double"))
        .when(
            cell.try_cast("bigint").between(-(2**31), 2**31 - 1),
            _TYPE_WIDENING_ORDER.index("int"),
        )
        .when(cell.try_cast("bigint").isNotNull(), _TYPE_WIDENING_ORDER.index("bigint"))
        .otherwise(_TYPE_WIDENING_ORDER.index("string"))
    )
    max_type_indexes = (
        cells.select(posexplode(array(*map(quoted, columns))).alias("position", "cell"))
        .filter(cell.isNotNull() & ~cell.isin(list(missing)))
        .groupBy("position")
        .agg(F.max(type_index))
        .collect()
    )
    return {
        columns[position]: _TYPE_WIDENING_ORDER[index]
        for position, index in max_type_indexes
    }
