"""DuckDB reference queries for the exact results of the exploration plans."""

from itertools import combinations, combinations_with_replacement, product

from tabflow.plans.cover import schema as cover
from tabflow.plans.readmission.schema import (
    IDENTIFIERS,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from tabflow.plans.species.sql import PARSED_SHEETS
from tabflow.plans.sql import (
    expand_template,
    build_requests_query,
    build_trim_expr,
    build_union_all,
)

_NUMERIC_COLUMNS = (*IDENTIFIERS, *NUMERIC_FEATURES)
_TEXT_COLUMNS = (*TEXT_FEATURES, LABEL)

_SHAPE_TEMPLATE = """
SELECT '@' AS table_name, (SELECT count(*) FROM @) AS row_count, count(*)::INTEGER AS column_count,
       count(*) FILTER (kind = 'integer')::INTEGER AS integer_columns,
       count(*) FILTER (kind = 'float')::INTEGER AS float_columns,
       count(*) FILTER (kind = 'text')::INTEGER AS text_columns,
       count(*) FILTER (kind = 'other')::INTEGER AS other_columns,
       coalesce(list(name ORDER BY cid) FILTER (kind IN ('integer', 'float')), []) AS numeric_names,
       coalesce(list(name ORDER BY cid) FILTER (kind = 'text'), []) AS text_names
FROM (
    SELECT *, CASE WHEN type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'integer'
                   WHEN type IN ('FLOAT', 'DOUBLE') THEN 'float'
                   WHEN type = 'VARCHAR' THEN 'text' ELSE 'other' END AS kind
    FROM pragma_table_info('@')
)
"""
TABLE_SHAPES = build_union_all(
    _SHAPE_TEMPLATE, ["cover_raw", "encounters", "penguin_sheets", "regression_samples"]
)

_DISTINCT_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}', '{scope}', count(*), (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table}))
        FROM {table}"""
    for table, id_columns in [
        ("encounters", "encounter_id, patient_nbr"),
        ("cover_raw", "id, inserted_at"),
    ]
    for scope, columns in [
        ("all_columns", "*"),
        ("without_ids", f"* EXCLUDE ({id_columns})"),
    ]
)
DUPLICATE_COUNTS = f"""
SELECT table_name, scope, total_rows, total_rows - distinct_rows AS duplicate_rows,
       100 * duplicate_rows / nullif(total_rows, 0) AS duplicate_percent
FROM ({_DISTINCT_ROWS}) AS counted(table_name, scope, total_rows, distinct_rows)
"""

_NUMERIC_PROFILE_TEMPLATE = """
SELECT '@' AS column_name, 'numeric' AS kind, count(*) - count(@) AS null_count, 0::BIGINT AS sentinel_count,
       100 * null_count / nullif(count(*), 0) AS missing_percent, count(DISTINCT @) AS distinct_count,
       NULL::VARCHAR AS top_value, NULL::BIGINT AS top_count, avg(@) AS mean, stddev_samp(@) AS deviation,
       min(@)::DOUBLE AS minimum, quantile_cont(@::DOUBLE, 0.25) AS q1, median(@::DOUBLE) AS median,
       quantile_cont(@::DOUBLE, 0.75) AS q3, max(@)::DOUBLE AS maximum
FROM encounters
"""
_TOP_VALUE_TEMPLATE = (
    "FROM encounters WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1"
)
_TEXT_PROFILE_TEMPLATE = f"""
SELECT '@', 'text', count(*) - count(@), count(*) FILTER (@ = '?'),
       100 * (count(*) - count(nullif(@, '?'))) / nullif(count(*), 0), count(DISTINCT @),
       (SELECT @ {_TOP_VALUE_TEMPLATE}), (SELECT count(*) {_TOP_VALUE_TEMPLATE}), NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM encounters
"""
COLUMN_PROFILES = f"{build_union_all(_NUMERIC_PROFILE_TEMPLATE, _NUMERIC_COLUMNS)} UNION ALL {build_union_all(_TEXT_PROFILE_TEMPLATE, _TEXT_COLUMNS)}"

_FREQUENCIES_TEMPLATE = """
SELECT '@' AS column_name, @ AS category, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM encounters WHERE @ IS NOT NULL GROUP BY @
"""
VALUE_FREQUENCIES = build_union_all(_FREQUENCIES_TEMPLATE, _TEXT_COLUMNS)

_DISTINCT_VALUES_TEMPLATE = """
SELECT '@' AS column_name, # AS turn, count(DISTINCT @) AS distinct_count, list(DISTINCT @ ORDER BY @) AS listed
FROM encounters WHERE @ IS NOT NULL
"""
CARDINALITIES = f"""
SELECT column_name, distinct_count, place, place <= 15 AS in_top_15, distinct_count = 1 AS is_constant,
       distinct_count = 2 AS is_binary, CASE WHEN distinct_count IN (1, 2) THEN listed END AS few_values
FROM (
    SELECT *, row_number() OVER (ORDER BY distinct_count DESC, turn)::INTEGER AS place
    FROM ({build_union_all(_DISTINCT_VALUES_TEMPLATE, _TEXT_COLUMNS)})
)
"""


def _build_correlations_sql(table: str, column_pairs) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b})::BIGINT AS pair_rows,
                   CASE WHEN isfinite(corr({a}, {b})) THEN corr({a}, {b}) END AS correlation
            FROM {table}"""
        for a, b in column_pairs
    )


ENCOUNTER_CORRELATIONS = _build_correlations_sql(
    "encounters", product(_NUMERIC_COLUMNS, repeat=2)
)

REDUNDANT_MEASUREMENTS = f"""
SELECT * FROM ({_build_correlations_sql("cover_raw", combinations(cover.MEASUREMENT_COLUMNS, 2))}) WHERE abs(correlation) > 0.8
"""

_PLOTTED_MEASUREMENTS = ("elevation", "slope", "hillshade_9am", "hillshade_3pm")
_BIN_TEMPLATE = """
least(20 * (@::BIGINT - min(@) OVER ()) // greatest(max(@::BIGINT) OVER () - min(@) OVER (), 1), 19)::INTEGER AS @
"""
_BIN_PAIRS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, cover_type, {a} AS bin_a, {b} AS bin_b, count(*) AS row_count
        FROM binned GROUP BY ALL"""
    for a, b in combinations_with_replacement(_PLOTTED_MEASUREMENTS, 2)
)
PAIR_HISTOGRAMS = f"""
WITH binned AS (
    SELECT cover_type, {expand_template(_BIN_TEMPLATE, _PLOTTED_MEASUREMENTS)} FROM cover_raw WHERE {expand_template("@ IS NOT NULL", cover.VALUE_COLUMNS, " AND ")}
)
{_BIN_PAIRS}
"""

SPECIES_BY_ISLAND = f"""
WITH counts AS (
    SELECT species, island, count(*) AS penguins FROM ({PARSED_SHEETS})
    WHERE species IS NOT NULL AND island IS NOT NULL GROUP BY ALL
)
SELECT *
FROM (SELECT species, unnest((SELECT list(DISTINCT island) FROM counts)) AS island FROM counts GROUP BY species)
LEFT JOIN counts USING (species, island)
"""

BODY_MASS_BOXPLOT_STATS = f"""
WITH masses AS (
    SELECT species, body_mass_g AS mass FROM ({PARSED_SHEETS}) WHERE species IS NOT NULL AND mass IS NOT NULL
),
boxes AS (
    SELECT species, count(*) AS penguins, quantile_cont(mass, 0.25) AS q1, median(mass) AS median,
           quantile_cont(mass, 0.75) AS q3
    FROM masses GROUP BY species
)
SELECT boxes.*, min(mass) FILTER (mass >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(mass) FILTER (mass <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (mass < q1 - 1.5 * (q3 - q1) OR mass > q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxes JOIN masses USING (species)
GROUP BY ALL
"""

_CLEAN_CATEGORY_TEMPLATE = (
    f"coalesce(nullif(lower({build_trim_expr('@')}), 'nan'), 'desconocido') AS @"
)
CLEANED_CATEGORIES = f"SELECT record_id, {expand_template(_CLEAN_CATEGORY_TEMPLATE, ['island', 'sex'])} FROM penguin_sheets"

_ORDINAL_CODE_TEMPLATE = "CASE WHEN @ IS NOT NULL THEN (dense_rank() OVER (ORDER BY @ NULLS LAST) - 1)::INTEGER END AS @"
ORDINAL_CODES = f"SELECT encounter_id, {expand_template(_ORDINAL_CODE_TEMPLATE, _TEXT_COLUMNS)} FROM encounters"

_VOCABULARY_TEMPLATE = (
    "SELECT DISTINCT # AS turn, coalesce(@, 'missing') AS text FROM cover_raw"
)
_REQUEST_CATEGORY_TEMPLATE = """
SELECT request_id, # AS turn, if(json_type(doc, '@') = 'VARCHAR', doc ->> '@', 'missing') AS text FROM objects
"""
REQUEST_INDICATORS = f"""
WITH indicators AS (
    SELECT *, (row_number() OVER (ORDER BY turn, text) - 1)::INTEGER AS number
    FROM ({build_union_all(_VOCABULARY_TEMPLATE, cover.CATEGORICAL_COLUMNS)})
),
objects AS (SELECT * FROM ({build_requests_query("cover")}) WHERE doc IS NOT NULL)
SELECT request_id, (SELECT count(*)::INTEGER FROM indicators) AS width,
       coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS active
FROM ({build_union_all(_REQUEST_CATEGORY_TEMPLATE, cover.CATEGORICAL_COLUMNS)}) LEFT JOIN indicators USING (turn, text)
GROUP BY request_id
"""

TEXT_ASSOCIATIONS = f"""
WITH pairs AS (SELECT unnest({[list(pair) for pair in combinations(range(1, len(_TEXT_COLUMNS) + 1), 2)]}) AS pair),
cells AS (
    SELECT pair, texts[pair[1]] AS a, texts[pair[2]] AS b, count(*) AS seen
    FROM (SELECT [{expand_template("@", _TEXT_COLUMNS)}] AS texts FROM encounters), pairs
    WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
),
tables AS (
    SELECT pair, sum(seen) AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS k,
           sum((seen - expected) ** 2 / expected) + n - sum(expected) AS chi_squared
    FROM (
        SELECT *, sum(seen) OVER (PARTITION BY pair, a) * sum(seen) OVER (PARTITION BY pair, b)
                  / sum(seen) OVER (PARTITION BY pair) AS expected
        FROM cells
    )
    GROUP BY pair
)
SELECT {list(_TEXT_COLUMNS)}[pair[1]] AS column_a, {list(_TEXT_COLUMNS)}[pair[2]] AS column_b, coalesce(n, 0)::BIGINT AS pair_rows,
       coalesce(r, 0) AS values_a, coalesce(k, 0) AS values_b,
       CASE WHEN n > 1 THEN sqrt(
           greatest(0, chi_squared / n - (r - 1) * (k - 1) / (n - 1))
           / nullif(least((r - 1) * (n - r), (k - 1) * (n - k)) / (n - 1), 0)
       ) END AS association
FROM pairs LEFT JOIN tables USING (pair)
"""
