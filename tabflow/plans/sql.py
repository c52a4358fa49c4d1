"""Shared SQL fragments for the DuckDB reference queries.

Each domain has a `sql` module that reimplements its exact outputs as plain single-node SQL over views named after
the datasets. The tests compare the Spark jobs against these queries; the jobs themselves never use them.
"""

from __future__ import annotations

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name and join the results. '@' expands to the name, '#' to its zero-based index."""
    return separator.join(
        template.replace("@", name).replace("#", str(index))
        for index, name in enumerate(names)
    )


def build_union_all(template: str, names: Iterable[str]) -> str:
    return expand_template(f"({template})", names, " UNION ALL ")


def build_trim_expr(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def build_parse_text_expr(expr: str) -> str:
    return f"CASE WHEN lower({build_trim_expr(expr)}) NOT IN ('', 'na', 'n/a', 'null', 'none', 'nan') THEN {build_trim_expr(expr)} END"


def build_parse_number_expr(expr: str) -> str:
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def build_requests_query(service: str) -> str:
    """Build a query for the service's requests. `doc` is the parsed body, or null if it is not a JSON object."""
    return f"""
    SELECT request_id, received_at, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM predict_requests)
    WHERE service = '{service}'
    """
