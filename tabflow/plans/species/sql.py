"""DuckDB reference queries for the species jobs."""

from tabflow.plans.species.sheets import MEASUREMENTS
from tabflow.plans.sql import (
    expand_template,
    build_parse_number_expr,
    build_parse_text_expr,
    build_requests_query,
    build_trim_expr,
)

_PARSED_MEASUREMENT = build_parse_number_expr(
    f"replace({build_trim_expr('@')}, ',', '.')"
)

PARSED_SHEETS = f"""
SELECT * REPLACE ({expand_template(f"{build_parse_text_expr('@')} AS @", ["species", "island", "sex"])},
                  {expand_template(f"{_PARSED_MEASUREMENT} AS @", MEASUREMENTS)})
FROM penguin_sheets
"""

CLEAN_ROWS = f"""
SELECT * FROM ({PARSED_SHEETS}) WHERE species IS NOT NULL AND coalesce({expand_template('@', MEASUREMENTS)}) IS NOT NULL
"""

_ONE_HOT_ENCODING = "list_transform(all_@, lambda known: (known = @)::DOUBLE)"

FEATURE_MATRIX = f"""
WITH filled AS (
    SELECT record_id, species, {expand_template("coalesce(@, median(@) OVER ()) AS @", MEASUREMENTS)},
           {expand_template("coalesce(lower(@), 'desconocido') AS @", ["island", "sex"])}
    FROM ({CLEAN_ROWS})
)
SELECT record_id, (dense_rank() OVER (ORDER BY species) - 1)::INTEGER AS label,
       [{expand_template("(@ - avg(@) OVER ()) / coalesce(nullif(stddev_pop(@) OVER (), 0), 1)", MEASUREMENTS)}]
       || {expand_template(_ONE_HOT_ENCODING, ["island", "sex"], " || ")} AS features
FROM (SELECT *, {expand_template("(SELECT list(DISTINCT @ ORDER BY @) FROM filled) AS all_@", ["island", "sex"])} FROM filled)
"""

EXACT_NEIGHBOURS = f"""
WITH complete AS MATERIALIZED (SELECT * FROM ({PARSED_SHEETS}) WHERE {expand_template("@ IS NOT NULL", MEASUREMENTS, " AND ")}),
scaled AS MATERIALIZED (
    SELECT record_id, species,
           {expand_template("@ / coalesce(nullif(stddev_pop(@) FILTER (species IS NOT NULL) OVER (), 0), 1) AS @", MEASUREMENTS)}
    FROM complete
),
nearest AS (
    SELECT asked.record_id, known.record_id AS neighbour, known.species,
           sqrt({expand_template("pow(asked.@ - known.@, 2)", MEASUREMENTS, " + ")}) AS distance,
           row_number() OVER (PARTITION BY asked.record_id ORDER BY round(distance, 9), neighbour) AS place
    FROM scaled AS asked JOIN scaled AS known ON asked.species IS NULL AND known.species IS NOT NULL
    QUALIFY place <= 5
)
SELECT record_id, list(neighbour ORDER BY place) AS neighbour_ids, arg_max(distance, place) AS last_distance,
       first(species ORDER BY backing DESC, species) AS prediction, max(backing)::INTEGER AS votes
FROM (SELECT *, count(*) OVER (PARTITION BY record_id, species) AS backing FROM nearest)
GROUP BY record_id
"""

_RAW_VALUE = "(record ->> '@')"
_PARSED_NUMBER = build_parse_number_expr(_RAW_VALUE)
_NUMBER_VALIDATION_ERROR = f"""
CASE WHEN {_RAW_VALUE} IS NOT NULL AND {_PARSED_NUMBER} IS NULL THEN '@:type' WHEN {_PARSED_NUMBER} < 0 THEN '@:range' END
"""
_IS_VALID_ISLAND = "(record ->> 'island') IN ('Biscoe', 'Dream', 'Torgersen')"
_IS_VALID_SEX = "(record ->> 'sex') IN ('male', 'female')"

REQUEST_RECORDS = f"""
SELECT request_id, position::INTEGER AS position, model_name,
       CASE WHEN {_IS_VALID_ISLAND} THEN record ->> 'island' END AS island,
       {expand_template(f"CASE WHEN {_PARSED_NUMBER} >= 0 THEN {_PARSED_NUMBER} END AS @", MEASUREMENTS)},
       CASE WHEN {_IS_VALID_SEX} THEN record ->> 'sex' END AS sex,
       list_sort(list_filter(
           [CASE WHEN NOT {_IS_VALID_ISLAND} THEN 'island:enum' END, CASE WHEN NOT {_IS_VALID_SEX} THEN 'sex:enum' END,
            {expand_template(_NUMBER_VALIDATION_ERROR, MEASUREMENTS)}],
           lambda problem: problem IS NOT NULL
       )) AS problems
FROM (
    SELECT request_id, doc ->> 'model' AS model_name, unnest(doc -> '$.penguins[*]') AS record,
           unnest(range(json_array_length(doc, '$.penguins')::BIGINT)) AS position
    FROM ({build_requests_query("species")})
    WHERE json_type(doc, '$.model') = 'VARCHAR' AND json_type(doc, '$.penguins') = 'ARRAY'
      AND len(list_filter(json_type(doc, '$.penguins[*]'), lambda kind: kind <> 'OBJECT')) = 0
)
"""
