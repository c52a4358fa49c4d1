"""DuckDB reference queries for linear model scoring. The three normal equations are solved by Cramer's rule."""

from tabflow.plans.regression.samples import SERVED_FEATURES
from tabflow.plans.sql import (
    expand_template,
    build_parse_number_expr,
    build_requests_query,
)


def _build_determinant_expr(col1: str, col2: str, col3: str) -> str:
    """Build SQL for the determinant of the 3x3 cross-covariance matrix of the served features and the given columns."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [f"covar_pop({feature}, {column})" for column in (col1, col2, col3)]
        for feature in SERVED_FEATURES
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


_PARSED_FEATURE = build_parse_number_expr("(doc ->> '@')")
_WEIGHTED_TERM = (
    f"({_PARSED_FEATURE} - (SELECT mean_@ FROM model)) * (SELECT weight_@ FROM model)"
)

_PREDICTIONS = f"""
WITH model AS MATERIALIZED (
    SELECT avg(target) AS mean_target, {expand_template("avg(@) AS mean_@", SERVED_FEATURES)},
           {_build_determinant_expr("target", "feature2", "feature3")} / {_build_determinant_expr(*SERVED_FEATURES)} AS weight_feature1,
           {_build_determinant_expr("feature1", "target", "feature3")} / {_build_determinant_expr(*SERVED_FEATURES)} AS weight_feature2,
           {_build_determinant_expr("feature1", "feature2", "target")} / {_build_determinant_expr(*SERVED_FEATURES)} AS weight_feature3
    FROM regression_samples
    WHERE {expand_template("isfinite(@)", [*SERVED_FEATURES, "target"], " AND ")}
)
SELECT request_id, received_at, (SELECT mean_target FROM model) + {expand_template(_WEIGHTED_TERM, SERVED_FEATURES, " + ")} AS prediction
FROM ({build_requests_query("regression")})
"""

REQUEST_RESPONSES = f"""
SELECT request_id, if(prediction IS NULL, 422, 200) AS status, if(prediction IS NULL, NULL, 1) AS model_version,
       prediction
FROM ({_PREDICTIONS})
"""

VALID_RESPONSES = f"SELECT * FROM ({_PREDICTIONS}) WHERE prediction IS NOT NULL"
