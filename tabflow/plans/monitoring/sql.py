"""DuckDB reference queries for the exact results of the monitoring plans."""

from tabflow.plans.sql import expand_template


def _floor_timestamp(timestamp_expr: str, seconds: int = 60) -> str:
    return f"to_timestamp(epoch_us({timestamp_expr}) // {seconds}000000 * {seconds})"


_MINUTE_START = _floor_timestamp("started_at")
_VALID_LATENCY_CALLS = (
    "(SELECT * FROM api_calls WHERE isfinite(latency_s) AND latency_s >= 0)"
)
_SLIDING_WINDOW_START = (
    f"{_MINUTE_START} - to_minutes(unnest(range(5))) AS window_start"
)
_BUCKET_BOUNDS = """['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5', '5.0', '7.5',
              '10.0', '+Inf']"""
_UPPER_BOUND = "if(le = '+Inf', 'infinity'::DOUBLE, TRY_CAST(le AS DOUBLE))"
_PERCENTILES = ("50", "95", "99")

LATENCY_HISTOGRAMS = f"""
SELECT instance, endpoint, le, count(*) FILTER (latency_s <= {_UPPER_BOUND}) AS bucket_calls, count(*) AS timed_calls,
       sum(latency_s) AS latency_sum
FROM (SELECT *, unnest({_BUCKET_BOUNDS}) AS le FROM {_VALID_LATENCY_CALLS})
GROUP BY instance, endpoint, le
"""

# Filter NaN explicitly: Parquet statistics ignore it, so DuckDB may skip the range check that would exclude it.
_CALL_INTERVALS = """
(SELECT instance, started_at, started_at + to_microseconds(round(latency_s * 1e6)::BIGINT) AS ended_at
 FROM api_calls WHERE endpoint = '/predict' AND isfinite(latency_s) AND latency_s BETWEEN 0 AND 3600)
"""

IN_FLIGHT_TIMELINE = f"""
SELECT changed_at, sum(up)::BIGINT AS started, sum(1 - up)::BIGINT AS ended,
       sum(sum(2 * up - 1)) OVER (ORDER BY changed_at)::BIGINT AS in_flight
FROM (SELECT unnest([started_at, ended_at]) AS changed_at, unnest([1, 0]) AS up FROM {_CALL_INTERVALS})
GROUP BY changed_at
"""

IN_FLIGHT_GAUGE = f"""
SELECT tick, instance, count(*) AS in_flight
FROM (SELECT *, unnest(generate_series({_floor_timestamp("started_at", 5)}, ended_at, INTERVAL 5 SECOND)) AS tick FROM {_CALL_INTERVALS})
WHERE started_at <= tick AND tick < ended_at
GROUP BY ALL
"""

ERROR_SUMMARIES = f"""
SELECT instance, count(*) AS points, arg_max(share, minute) AS last_percent, max(share) AS max_percent,
       avg(share) AS mean_percent, quantile_cont(share, 0.95) AS p95_percent, quantile_cont(share, 0.99) AS p99_percent,
       CASE WHEN last_percent < 1 THEN 'green' WHEN last_percent < 5 THEN 'yellow' ELSE 'red' END AS band
FROM (SELECT instance, {_MINUTE_START} AS minute, 100 * count(error_type) / count(*) AS share FROM api_calls GROUP BY ALL)
GROUP BY instance
"""

CALL_TOTALS = """
SELECT breakdown, label, count(*) AS calls, sum(count(*)) OVER (PARTITION BY breakdown)::BIGINT AS breakdown_calls,
       100 * calls / breakdown_calls AS share_percent
FROM (
    SELECT unnest(['status', 'endpoint', 'prediction_class', 'error_type', 'class_outcome', 'error_endpoint',
                   'success_class']) AS breakdown,
           unnest([status::VARCHAR, endpoint, prediction_class, error_type, prediction_class || '|' || outcome,
                   error_type || '|' || endpoint, if(outcome = 'success', prediction_class, NULL)]) AS label
    FROM api_calls
)
WHERE label IS NOT NULL
GROUP BY breakdown, label
"""

REQUEST_RATE = f"""
SELECT {_MINUTE_START} AS window_start, instance, method, endpoint, status, count(*) AS calls,
       count(*) / 60 AS rate_per_second
FROM api_calls GROUP BY ALL
"""

SLIDING_ERROR_RATE = f"""
SELECT window_start, error_type, endpoint, count(*) AS errors, count(*) / 300 AS rate_per_second
FROM (SELECT *, {_SLIDING_WINDOW_START} FROM api_calls WHERE error_type IS NOT NULL) GROUP BY ALL
"""

MEAN_LATENCY = f"""
SELECT window_start, instance, endpoint, count(*) AS timed_calls, avg(latency_s) AS mean_latency
FROM (SELECT *, {_SLIDING_WINDOW_START} FROM {_VALID_LATENCY_CALLS}) GROUP BY ALL
"""

OUTCOME_PERCENTAGES = f"""
SELECT {_MINUTE_START} AS window_start, count(*) AS calls, count(outcome) AS predictions, count(error_type) AS errors,
       100 * count(*) FILTER (outcome = 'success') / greatest(predictions, 1) AS success_percent,
       100 * count(*) FILTER (outcome = 'failed') / greatest(predictions, 1) AS failure_percent,
       100 * errors / calls AS error_percent,
       CASE WHEN success_percent < 70 THEN 'red' WHEN success_percent < 90 THEN 'yellow' ELSE 'green' END
           AS success_band,
       CASE WHEN failure_percent < 10 THEN 'green' WHEN failure_percent < 30 THEN 'yellow' ELSE 'red' END
           AS failure_band,
       CASE WHEN error_percent < 1 THEN 'green' WHEN error_percent < 5 THEN 'yellow' ELSE 'red' END AS error_band
FROM api_calls GROUP BY window_start
"""

_INTERPOLATED_QUANTILE = """
first(if(isinf(bound), previous, coalesce(previous, 0)
         + (bound - coalesce(previous, 0)) * (total * @ / 100 - below) / (reached - below)) ORDER BY bound)
FILTER (reached * 100 >= total * @) AS p@
"""


def _build_quantiles_query(buckets_query: str, total: str) -> str:
    return f"""
    SELECT window_start, endpoint, total AS {total}, {expand_template(_INTERPOLATED_QUANTILE, _PERCENTILES)}
    FROM (
        SELECT *, lag(bound) OVER rising AS previous, coalesce(lag(reached) OVER rising, 0) AS below,
               max(reached) FILTER (isinf(bound)) OVER (PARTITION BY window_start, endpoint) AS total
        FROM ({buckets_query}) WINDOW rising AS (PARTITION BY window_start, endpoint ORDER BY bound)
    )
    WHERE total > 0
    GROUP BY window_start, endpoint, total
    """


_CALL_BUCKETS = f"""
SELECT window_start, endpoint, bound, count(*) FILTER (latency_s <= bound) AS reached
FROM (SELECT *, {_MINUTE_START} AS window_start, {_UPPER_BOUND} AS bound FROM (SELECT *, unnest({_BUCKET_BOUNDS}) AS le FROM {_VALID_LATENCY_CALLS}))
GROUP BY window_start, endpoint, bound
"""
CALL_LATENCY_QUANTILES = _build_quantiles_query(_CALL_BUCKETS, "timed_calls")

_SERIES_COLUMNS = (
    "instance, metric, method, endpoint, status, prediction_class, error_type, le"
)
_DEDUPLICATED_SAMPLES = f"""
(SELECT {_SERIES_COLUMNS}, scraped_at, max(reading) AS reading FROM metric_samples WHERE isfinite(reading) GROUP BY ALL)
"""
_COUNTER_INCREASES = f"""
(SELECT *, {_floor_timestamp("scraped_at")} AS window_start, if(reading < previous, reading, reading - previous) AS rise
 FROM (SELECT *, lag(reading) OVER (PARTITION BY {_SERIES_COLUMNS} ORDER BY scraped_at) AS previous FROM {_DEDUPLICATED_SAMPLES})
 WHERE previous IS NOT NULL)
"""

COUNTER_RATES = f"""
SELECT window_start, metric,
       {expand_template("coalesce(@, '') AS @", ["method", "endpoint", "status", "prediction_class", "error_type"])},
       sum(rise) AS increase, sum(rise) / 60 AS rate_per_second, count(DISTINCT instance) AS instances
FROM {_COUNTER_INCREASES} WHERE ends_with(metric, '_total') GROUP BY ALL
"""

INSTANCE_RATES = f"""
SELECT window_start - to_minutes(earlier) AS window_start, window_seconds, instance, metric,
       {expand_template("coalesce(@, '') AS @", ["method", "endpoint", "status", "error_type"])},
       sum(rise) AS increase, sum(rise / window_seconds) AS rate_per_second
FROM (SELECT *, unnest(range(window_seconds // 60)) AS earlier
      FROM (SELECT *, unnest([60, 300]) AS window_seconds FROM {_COUNTER_INCREASES}))
WHERE metric = 'predict_requests_total' OR metric = 'predict_errors_total' AND window_seconds = 300
GROUP BY ALL
"""

_RATE_TEMPLATE = "coalesce(sum(rise) FILTER ({}), 0) / 60"
SERVICE_PANELS = f"""
SELECT window_start, {_RATE_TEMPLATE.format("metric = 'predict_requests_total'")} AS request_rate,
       {_RATE_TEMPLATE.format("metric = 'predictions_total'")} AS prediction_rate,
       {_RATE_TEMPLATE.format("metric = 'predict_errors_total'")} AS error_rate,
       100 * {_RATE_TEMPLATE.format("metric = 'predictions_total' AND status = 'success'")}
           / greatest(prediction_rate, 0.0001) AS success_percent,
       100 * {_RATE_TEMPLATE.format("metric = 'predictions_total' AND status = 'failed'")}
           / greatest(prediction_rate, 0.0001) AS failure_percent,
       100 * error_rate / greatest(request_rate, 0.0001) AS error_percent
FROM {_COUNTER_INCREASES} WHERE metric IN ('predict_requests_total', 'predictions_total', 'predict_errors_total')
GROUP BY window_start
"""

_LATEST_SAMPLES = f"""
(SELECT * FROM (SELECT *, {_floor_timestamp("scraped_at")} + to_minutes(unnest(range(6))) AS evaluated_at FROM {_DEDUPLICATED_SAMPLES})
 WHERE scraped_at <= evaluated_at AND evaluated_at < scraped_at + INTERVAL 5 MINUTE
 QUALIFY row_number() OVER (PARTITION BY {_SERIES_COLUMNS}, evaluated_at ORDER BY scraped_at DESC) = 1)
"""

TOTALS_OVER_TIME = f"""
SELECT evaluated_at, metric,
       coalesce(CASE metric WHEN 'predict_requests_total' THEN status WHEN 'predictions_total' THEN prediction_class
                            WHEN 'predict_errors_total' THEN error_type ELSE endpoint END, '') AS label,
       sum(reading) AS total, count(*) AS series_count
FROM {_LATEST_SAMPLES}
WHERE metric IN ('predict_requests_total', 'predictions_total', 'predict_errors_total', 'predict_requests_in_progress')
GROUP BY ALL
"""

OUTCOME_TOTALS = f"""
SELECT evaluated_at, metric,
       if(metric = 'predictions_total', concat(prediction_class, '|', status), concat(error_type, '|', endpoint))
           AS label,
       sum(reading) AS total, count(*) AS series_count
FROM {_LATEST_SAMPLES}
WHERE metric IN ('predictions_total', 'predict_errors_total')
GROUP BY ALL
"""

SCRAPED_MEAN_LATENCY = f"""
SELECT start AS window_start, instance, coalesce(endpoint, '') AS endpoint,
       sum(rise) FILTER (metric = 'predict_latency_seconds_count') AS observations,
       sum(rise) FILTER (metric = 'predict_latency_seconds_sum') / observations AS mean_latency
FROM (SELECT *, window_start - to_minutes(unnest(range(5))) AS start FROM {_COUNTER_INCREASES})
GROUP BY 1, 2, 3
HAVING observations > 0
"""

_SCRAPED_BUCKETS = f"""
SELECT window_start, endpoint, bound,
       max(sum(rise)) OVER (PARTITION BY window_start, endpoint ORDER BY bound) AS reached
FROM (
    SELECT window_start, coalesce(endpoint, '') AS endpoint, le, {_UPPER_BOUND} AS bound, rise FROM {_COUNTER_INCREASES}
    WHERE metric = 'predict_latency_seconds_bucket'
)
WHERE bound > 0 AND (isfinite(bound) OR le = '+Inf')
GROUP BY window_start, endpoint, bound
"""
SCRAPED_LATENCY_QUANTILES = _build_quantiles_query(_SCRAPED_BUCKETS, "observations")
