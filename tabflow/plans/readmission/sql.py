"""DuckDB reference queries for the readmission jobs."""

from tabflow.plans.readmission.schema import (
    FEATURES,
    IDENTIFIERS,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from tabflow.plans.sql import (
    expand_template,
    build_parse_number_expr,
    build_requests_query,
    build_union_all,
)

_TEXT_COLUMNS = (*TEXT_FEATURES, LABEL)
_NULLIFY_MISSING_TOKENS = "CASE WHEN @ NOT IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') THEN @ END AS @"

NULL_NORMALIZED_ENCOUNTERS = f"SELECT * REPLACE ({expand_template(_NULLIFY_MISSING_TOKENS, _TEXT_COLUMNS)}) FROM encounters"

_NUMERIC_STATS = """
SELECT '@' AS column_name, count(*) AS total, count(*) - count(@) AS missing_cells, count(DISTINCT @) AS variety,
       median(@::DOUBLE) AS middle, NULL::VARCHAR AS commonest
FROM cells
"""
_TEXT_STATS = """
SELECT '@', count(*), count(*) - count(nullif(@, '?')), count(DISTINCT @), NULL,
       (SELECT @ FROM cells WHERE @ <> '?' GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)
FROM cells
"""
_COLUMN_STATS = f"{build_union_all(_NUMERIC_STATS, (*IDENTIFIERS, *NUMERIC_FEATURES))} UNION ALL {build_union_all(_TEXT_STATS, _TEXT_COLUMNS)}"


def _build_decision_ctes(source_query: str) -> str:
    return f"""
    cells AS MATERIALIZED ({source_query}),
    decisions AS MATERIALIZED (
        SELECT column_name, missing_cells, missing_cells / nullif(total, 0) AS missing_share,
               CASE WHEN column_name IN {IDENTIFIERS} THEN 'identifier' WHEN variety = 1 THEN 'constant'
                    WHEN missing_share > 0.5 THEN 'sparse' ELSE 'kept' END AS decision,
               CASE WHEN decision = 'kept' THEN middle END AS fill_number,
               CASE WHEN decision = 'kept' THEN commonest END AS fill_text
        FROM ({_COLUMN_STATS})
    )
    """


def _build_impute_expr(name: str) -> str:
    value_expr, fill_column = (
        (name, "fill_number")
        if name in NUMERIC_FEATURES
        else (f"nullif({name}, '?')", "fill_text")
    )
    fill_expr = f"(SELECT {fill_column} FROM decisions WHERE column_name = '{name}')"
    return f"CASE WHEN {fill_expr} IS NOT NULL THEN coalesce({value_expr}, {fill_expr}) END AS {name}"


_IMPUTED_COLUMNS = ", ".join(map(_build_impute_expr, (*FEATURES, LABEL)))
_WITHOUT_SENTINELS = f"""SELECT * REPLACE ({expand_template("nullif(@, '?') AS @", _TEXT_COLUMNS)}) FROM ({NULL_NORMALIZED_ENCOUNTERS})"""

COLUMN_DECISIONS = (
    f"WITH {_build_decision_ctes(NULL_NORMALIZED_ENCOUNTERS)} SELECT * FROM decisions"
)

CLEAN_ENCOUNTERS = f"""
WITH {_build_decision_ctes(NULL_NORMALIZED_ENCOUNTERS)}
SELECT * EXCLUDE (encounter_id, patient_nbr) FROM (SELECT DISTINCT encounter_id, patient_nbr, {_IMPUTED_COLUMNS} FROM cells)
"""

_COLUMNS = (*IDENTIFIERS, *FEATURES, LABEL)
_COLUMN_COUNTS = "SELECT '@' AS column_name, # AS position, count(*) AS row_count, count(@) AS present FROM encounters"
_COLUMN_KIND = f"if(column_name IN {_TEXT_COLUMNS}, 'text', 'numeric') AS kind"
STORED_COLUMNS = f"""
SELECT 'train_raw' AS table_name, column_name, position, {_COLUMN_KIND}, row_count, row_count - present AS null_count
FROM ({build_union_all(_COLUMN_COUNTS, _COLUMNS)})
UNION ALL
SELECT 'train_clean', column_name,
       (row_number() OVER (ORDER BY list_position({list(_COLUMNS)}, column_name)) - 1)::INTEGER,
       {_COLUMN_KIND}, (SELECT count(*) FROM ({CLEAN_ENCOUNTERS})), 0
FROM ({COLUMN_DECISIONS}) WHERE decision = 'kept'
"""

CLEAN_BATCH = f"WITH {_build_decision_ctes(_WITHOUT_SENTINELS)} SELECT DISTINCT {_IMPUTED_COLUMNS} FROM cells"

_REQUEST_FEATURE_CTES = f"""
usable AS MATERIALIZED (
    SELECT request_id, doc -> 'features' AS features FROM ({build_requests_query("readmission")})
    WHERE json_type(doc, '$.features') = 'OBJECT'
),
sent AS MATERIALIZED (
    SELECT request_id, replace(lower(key), '-', '_') AS column_name, json_type(cell) AS kind, cell ->> '$' AS text
    FROM (
        SELECT request_id, unnest(json_keys(features)) AS key, unnest(features -> '$.*') AS cell,
               unnest(range(len(json_keys(features)))) AS turn
        FROM usable
    )
    QUALIFY row_number() OVER (PARTITION BY request_id, column_name ORDER BY turn DESC) = 1
)
"""


def _build_value_or_default_expr(name: str) -> str:
    value_expr, default = (
        (build_parse_number_expr("text"), "0")
        if name in NUMERIC_FEATURES
        else ("nullif(text, '?')", "'Unknown'")
    )
    return f"coalesce(max({value_expr}) FILTER (column_name = '{name}'), {default}) AS {name}"


FLATTENED_REQUESTS = f"""
WITH {_REQUEST_FEATURE_CTES}
SELECT request_id, {", ".join(map(_build_value_or_default_expr, FEATURES))}
FROM usable LEFT JOIN sent USING (request_id)
GROUP BY request_id
"""

_TRIMMED_TEXT = r"regexp_replace(text, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"
FEATURE_COERCION = f"""
WITH {_REQUEST_FEATURE_CTES}
SELECT column_name, count(*) FILTER (coalesce(text, '') IN ('', '?')) AS missing_values, count(number) AS number_values,
       count(*) - missing_values - number_values AS failed_values, failed_values = 0 AS is_numeric,
       avg(coalesce(number, 0)) AS forced_mean
FROM (
    SELECT *, {build_parse_number_expr(_TRIMMED_TEXT)} AS number
    FROM (SELECT request_id, unnest({list(FEATURES)}) AS column_name FROM usable)
    LEFT JOIN sent USING (request_id, column_name)
)
GROUP BY column_name
"""

UNSEEN_CATEGORIES = f"""
WITH {_REQUEST_FEATURE_CTES}, known AS ({build_union_all("SELECT DISTINCT '@' AS column_name, @ AS text FROM encounters", TEXT_FEATURES)})
SELECT column_name, text AS unseen_value, count(*) AS requests, min(request_id) AS first_request_id
FROM sent ANTI JOIN known USING (column_name, text)
WHERE column_name IN {TEXT_FEATURES} AND kind = 'VARCHAR' AND text <> '?'
GROUP BY ALL
"""

SCORING_MATRIX = f"""
WITH {_REQUEST_FEATURE_CTES},
cells AS (SELECT * FROM encounters),
facts AS MATERIALIZED ({_COLUMN_STATS}),
texts AS MATERIALIZED (
    SELECT column_name, coalesce(cell, commonest) AS text,
           dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(cell, commonest)) - 1 AS code
    FROM ({build_union_all("SELECT '@' AS column_name, nullif(@, '?') AS cell FROM cells", TEXT_FEATURES)})
    JOIN facts USING (column_name)
),
numbers AS (
    SELECT column_name, coalesce(cell, middle) AS code
    FROM ({build_union_all("SELECT '@' AS column_name, @ AS cell FROM cells", NUMERIC_FEATURES)})
    JOIN facts USING (column_name)
),
scales AS (
    SELECT column_name, avg(code) AS centre, coalesce(nullif(stddev_pop(code), 0), 1) AS scale
    FROM (SELECT column_name, code FROM texts UNION ALL SELECT * FROM numbers)
    GROUP BY column_name
),
filled AS (
    SELECT request_id, column_name, coalesce({build_parse_number_expr("text")}, middle) AS number,
           coalesce(CASE WHEN kind = 'VARCHAR' THEN nullif(text, '?') END, commonest) AS text
    FROM (SELECT request_id, unnest({list(FEATURES)}) AS column_name FROM usable)
    LEFT JOIN sent USING (request_id, column_name)
    JOIN facts USING (column_name)
)
SELECT request_id, list(
    (CASE WHEN column_name IN {NUMERIC_FEATURES} THEN number ELSE coalesce(code, 0) END - centre) / scale
    ORDER BY list_position({list(FEATURES)}, column_name)
) AS features
FROM filled LEFT JOIN (SELECT DISTINCT * FROM texts) USING (column_name, text) JOIN scales USING (column_name)
GROUP BY request_id
"""
