"""DuckDB reference queries for the exact forest-cover results."""

from tabflow.plans.cover.schema import (
    CATEGORICAL_COLUMNS,
    OUTLIER_COLUMNS,
    MEASUREMENT_COLUMNS,
    VALUE_COLUMNS,
)
from tabflow.plans.sql import (
    expand_template,
    build_parse_number_expr,
    build_parse_text_expr,
    build_requests_query,
    build_trim_expr,
    build_union_all,
)

_CELL_TEMPLATE = "(cells ->> #)"
_INTEGER_CELL_TEMPLATE = f"TRY_CAST(trunc({build_parse_number_expr(build_trim_expr(_CELL_TEMPLATE))}) AS INTEGER)"
_PARSED_CELLS = ", ".join(
    f"{build_parse_text_expr(_CELL_TEMPLATE) if name in CATEGORICAL_COLUMNS else _INTEGER_CELL_TEMPLATE} AS {name}".replace(
        "#", str(index)
    )
    for index, name in enumerate(VALUE_COLUMNS)
)

_VALID_FETCHES = """
SELECT fetch_id, TRY_CAST(doc ->> 'batch_number' AS BIGINT) AS batch_number, doc -> '$.data[*]' AS lists
FROM (SELECT fetch_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM cover_batches)
WHERE json_type(doc, '$.batch_number') IN ('BIGINT', 'UBIGINT') AND json_type(doc, '$.data') = 'ARRAY'
  AND len(list_filter(json_type(doc, '$.data[*]'), lambda kind: kind <> 'ARRAY')) = 0
"""

PARSED_BATCHES = f"""
SELECT fetch_id, batch_number, position::INTEGER AS position, {_PARSED_CELLS}
FROM (SELECT *, unnest(range(len(lists))) AS position, unnest(lists) AS cells FROM ({_VALID_FETCHES}))
"""

APPENDED_ROWS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM cover_raw) + row_number() OVER (ORDER BY fetch_id, position) AS id, *
FROM ({PARSED_BATCHES})
"""


def _build_cleaning_ctes(raw_query: str) -> str:
    """Build the cleaning CTEs: `raw`, `left0` (imputed), `left1` to `left5` (outlier filters) and `clean`."""
    mode_template = "(SELECT @ FROM raw WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
    outlier_ctes = ", ".join(f"""fence{index} AS (
            SELECT q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
            FROM (SELECT quantile_cont({name}, 0.25) AS q1, quantile_cont({name}, 0.75) AS q3 FROM left{index})
        ),
        left{index + 1} AS MATERIALIZED (
            SELECT * FROM left{index}
            WHERE {name} IS NULL OR {name} BETWEEN (SELECT low FROM fence{index}) AND (SELECT high FROM fence{index})
        )""" for index, name in enumerate(OUTLIER_COLUMNS))
    clamp_template = "CASE WHEN @ < 0 THEN 0 WHEN @ > {0} THEN {0} ELSE @ END AS @"
    tokens_expr = rf"regexp_extract_all({build_trim_expr('wilderness_area')}, '\p{{L}}+|\P{{L}}+')"
    return f"""
    raw AS MATERIALIZED ({raw_query}),
    left0 AS MATERIALIZED (
        SELECT id, {expand_template("coalesce(@::DOUBLE, (SELECT median(@::DOUBLE) FROM raw)) AS @", MEASUREMENT_COLUMNS)},
               {expand_template(f"coalesce(@, {mode_template}, 'Unknown') AS @", CATEGORICAL_COLUMNS)},
               coalesce(cover_type, (SELECT floor(median(cover_type::DOUBLE) + 0.5)::INTEGER FROM raw)) AS cover_type
        FROM raw
    ),
    {outlier_ctes},
    clean AS (
        SELECT min(id) AS first_id, {expand_template("@", VALUE_COLUMNS)}
        FROM (
            SELECT * REPLACE (
                {expand_template(clamp_template.format(360), ["aspect"])}, {expand_template(clamp_template.format("NULL"), ["slope"])},
                {expand_template(clamp_template.format(255), ["hillshade_9am", "hillshade_noon", "hillshade_3pm"])},
                {expand_template(clamp_template.format(7), ["cover_type"])},
                coalesce(array_to_string(list_transform({tokens_expr}, lambda run: upper(run[1]) || lower(run[2:])), ''), '')
                    AS wilderness_area,
                upper({build_trim_expr("soil_type")}) AS soil_type
            )
            FROM left5
        )
        GROUP BY ALL
    )
    """


CLEAN_ROWS = (
    f"WITH {_build_cleaning_ctes('SELECT * FROM cover_raw')} SELECT * FROM clean"
)

_STAGE_TEMPLATE = "SELECT # + 1 AS stage, '@' AS stage_name, (SELECT count(*) FROM left#) AS rows_in, * FROM fence#"
CLEANING_STAGES = f"""
WITH {_build_cleaning_ctes("SELECT * FROM cover_raw")},
entering AS (
    {build_union_all(_STAGE_TEMPLATE, OUTLIER_COLUMNS)}
    UNION ALL SELECT 6, 'duplicates', count(*), NULL, NULL FROM left5
)
SELECT stage, stage_name, rows_in, rows_in - rows_out AS rows_removed, rows_out, low AS lower_fence, high AS upper_fence
FROM (SELECT *, coalesce(lead(rows_in) OVER (ORDER BY stage), (SELECT count(*) FROM clean)) AS rows_out FROM entering)
"""

_AS_OF_FETCH_ID = (
    f"(SELECT max(fetch_id) FROM ({_VALID_FETCHES}) WHERE batch_number < 10)"
)
_RAW_AS_OF = f"""
SELECT id, {expand_template("@", VALUE_COLUMNS)} FROM cover_raw
UNION ALL SELECT 0, {expand_template("@", VALUE_COLUMNS)} FROM ({PARSED_BATCHES}) WHERE fetch_id <= {_AS_OF_FETCH_ID}
"""

REFRESHED_ROWS = f"""
WITH {_build_cleaning_ctes(_RAW_AS_OF)}
SELECT * FROM (SELECT {_AS_OF_FETCH_ID} AS as_of_fetch_id, * EXCLUDE (first_id) FROM clean) WHERE as_of_fetch_id IS NOT NULL
"""

_RAW_AND_APPENDED = f"""
SELECT id, {expand_template("@", VALUE_COLUMNS)} FROM cover_raw UNION ALL SELECT id, {expand_template("@", VALUE_COLUMNS)} FROM ({APPENDED_ROWS})
"""

CLEAN_ROWS_AFTER_APPENDING = f"""
WITH {_build_cleaning_ctes(_RAW_AND_APPENDED)} SELECT *, (SELECT count(*) FROM raw) AS raw_rows FROM clean
"""

RAW_VALUES = f"SELECT id, {expand_template('@', VALUE_COLUMNS)} FROM cover_raw"

_REQUEST_NUMBER_TEMPLATE = build_parse_number_expr("(doc ->> '@')")
_NUMBER_ERROR_TEMPLATE = f"""
CASE WHEN (doc ->> '@') IS NULL THEN '@:missing'
     WHEN coalesce({_REQUEST_NUMBER_TEMPLATE} <> floor({_REQUEST_NUMBER_TEMPLATE}), true) THEN '@:type'
     WHEN '@' = 'aspect' AND {_REQUEST_NUMBER_TEMPLATE} NOT BETWEEN 0 AND 360 OR '@' = 'slope' AND {_REQUEST_NUMBER_TEMPLATE} < 0
       OR '@' LIKE 'hillshade%' AND {_REQUEST_NUMBER_TEMPLATE} NOT BETWEEN 0 AND 255 THEN '@:range' END
"""
_TEXT_ERROR_TEMPLATE = """
CASE WHEN (doc ->> '@') IS NULL THEN '@:missing' WHEN json_type(doc, '@') <> 'VARCHAR' THEN '@:type' END
"""

REQUEST_VALIDATION_RESULTS = f"""
SELECT request_id, len(problems) = 0 AS is_valid, problems
FROM (
    SELECT request_id, CASE WHEN doc IS NULL THEN ['body'] ELSE list_sort(list_filter(
        [{expand_template(_NUMBER_ERROR_TEMPLATE, MEASUREMENT_COLUMNS)}, {expand_template(_TEXT_ERROR_TEMPLATE, CATEGORICAL_COLUMNS)}], lambda problem: problem IS NOT NULL
    )) END AS problems
    FROM ({build_requests_query("cover")})
)
"""
