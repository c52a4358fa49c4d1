"""DuckDB reference queries for the exact run and model version reports."""

from tabflow.plans.sql import expand_template

CONFUSION_COUNTS = """
SELECT run_id, true_class, predicted_class, count(*) AS row_count
FROM holdout_scores WHERE true_class IS NOT NULL AND predicted_class IS NOT NULL GROUP BY ALL
"""

_CLASS_SCORES_CTES = f"""
cells AS ({CONFUSION_COUNTS}),
classes AS (
    SELECT run_id, class, coalesce(sum(row_count) FILTER (true_class = class), 0)::BIGINT AS support,
           coalesce(sum(row_count) FILTER (true_class = class AND predicted_class = class), 0) AS hits,
           coalesce(hits / sum(row_count) FILTER (predicted_class = class), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM (SELECT run_id, true_class AS class FROM cells UNION SELECT run_id, predicted_class FROM cells)
    JOIN cells USING (run_id)
    GROUP BY run_id, class
)
"""
_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")

RUN_METRICS = f"""
WITH {_CLASS_SCORES_CTES}
SELECT run_id, sum(support)::BIGINT AS scored_rows, sum(hits) / scored_rows AS accuracy, avg(f1_score) AS f1_macro,
       {expand_template("sum(@_score * support) / scored_rows AS weighted_@", ["precision", "recall", "f1"])}
FROM classes GROUP BY run_id
"""

CLASS_REPORTS = f"""
WITH {_CLASS_SCORES_CTES}
SELECT run_id, class::VARCHAR AS entry, {expand_template("@", _SCORE_COLUMNS)}, support FROM classes
UNION ALL SELECT run_id, 'macro avg', {expand_template("avg(@)", _SCORE_COLUMNS)}, sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL SELECT run_id, 'weighted avg', {expand_template("sum(@ * support) / sum(support)", _SCORE_COLUMNS)}, sum(support)::BIGINT
FROM classes GROUP BY run_id
"""

ROC_AUC = """
WITH usable AS (
    SELECT * FROM (SELECT *, max(len(probabilities)) OVER (PARTITION BY run_id) AS k FROM holdout_scores)
    WHERE len(list_filter(probabilities, lambda p: isfinite(p))) = k AND true_class BETWEEN 0 AND k - 1
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, class ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, class, score) - 1) / 2 AS midrank
    FROM (SELECT run_id, true_class, unnest(range(k)) AS class, unnest(probabilities) AS score FROM usable)
),
classes AS (
    SELECT run_id, count(*) FILTER (true_class = class) AS support,
           (sum(midrank) FILTER (true_class = class) - support * (support + 1) / 2)
           / nullif(support * (count(*) - support), 0) AS auc
    FROM ranked GROUP BY run_id, class
)
SELECT run_id, coalesce(sum(support), 0)::BIGINT AS scored_rows, sum(auc * support) / sum(support) AS roc_auc
FROM (SELECT DISTINCT run_id FROM holdout_scores) LEFT JOIN classes USING (run_id)
GROUP BY run_id
"""

DECODED_PREDICTIONS = """
WITH named AS (
    SELECT *, coalesce(CASE WHEN predicted_class >= 0 THEN class_labels[predicted_class::BIGINT + 1] END,
                       predicted_class::VARCHAR) AS prediction
    FROM holdout_scores LEFT JOIN training_runs USING (run_id) WHERE predicted_class IS NOT NULL
)
SELECT run_id, example_id, prediction,
       coalesce(CASE WHEN len(class_labels) = len(probabilities) THEN class_labels[turn + 1] END, turn::VARCHAR)
           AS class_label,
       CASE WHEN NOT isnan(chance) THEN chance END AS probability
FROM (SELECT *, unnest(range(len(probabilities))) AS turn, unnest(probabilities) AS chance FROM named)
UNION ALL SELECT run_id, example_id, prediction, prediction, 1 FROM named WHERE coalesce(len(probabilities), 0) = 0
"""

RECONCILED_SIZES = """
WITH declared AS (
    SELECT run_id, TRY_CAST(text_value AS BIGINT) AS expected_rows FROM run_log
    WHERE kind = 'param' AND name IN ('val_size', 'test_size')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1
        AND regexp_full_match(text_value, '[0-9]{1,18}')
)
SELECT run_id, expected_rows, coalesce(scored, 0) AS actual_rows, actual_rows - expected_rows AS difference,
       CASE WHEN expected_rows IS NULL THEN 'undeclared' WHEN difference = 0 THEN 'match'
            WHEN actual_rows = 0 THEN 'absent' ELSE 'mismatch' END AS verdict
FROM declared FULL JOIN (SELECT run_id, count(*) AS scored FROM holdout_scores GROUP BY run_id) USING (run_id)
"""

_LATEST_ENTRIES_CTE = """
in_force AS (
    SELECT run_id, kind, name, text_value, CASE WHEN isfinite(metric_value) THEN metric_value END AS metric_value
    FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, kind, name ORDER BY logged_at DESC, entry_id DESC) = 1
)
"""
_ENTRY_LIST_TEMPLATE = "coalesce(list({{'name': name, 'value': {0}}} ORDER BY name) FILTER (kind = '@'), []) AS @s"

RUN_OVERVIEW = f"""
WITH {_LATEST_ENTRIES_CTE}
SELECT run_id, experiment, run_name, parent_run_id, status,
       {expand_template(_ENTRY_LIST_TEMPLATE.format("text_value"), ["param", "tag"])}, {expand_template(_ENTRY_LIST_TEMPLATE.format("metric_value"), ["metric"])}
FROM training_runs LEFT JOIN in_force USING (run_id)
GROUP BY ALL
"""

_PARAMS = (
    "model_type",
    "cumulative_idx",
    "total_records",
    "batch_number",
    "model_name",
)
_METRICS = ("val_f1_score", "val_roc_auc", "val_accuracy", "f1_macro", "accuracy")
_RUNS_CTES = f"""
{_LATEST_ENTRIES_CTE},
runs AS (
    SELECT run_id, experiment, started_at,
           {expand_template("max(text_value) FILTER (kind = 'param' AND name = '@') AS @", _PARAMS)},
           {expand_template("max(metric_value) FILTER (kind = 'metric' AND name = '@') AS @", _METRICS)}
    FROM training_runs JOIN in_force USING (run_id)
    GROUP BY ALL
)
"""

LEADERBOARDS = f"""
WITH {_RUNS_CTES}
SELECT experiment,
       row_number() OVER (
           PARTITION BY experiment ORDER BY val_f1_score DESC, val_roc_auc DESC NULLS LAST, started_at, run_id
       )::INTEGER AS place,
       run_id, model_type, cumulative_idx, val_f1_score, val_roc_auc, val_accuracy
FROM runs WHERE val_f1_score IS NOT NULL
QUALIFY place <= 10
"""

BEST_RUN_PER_BATCH = f"""
WITH {_RUNS_CTES},
numbered AS (
    SELECT * REPLACE (TRY_CAST(batch_number AS INTEGER) AS batch_number) FROM runs
    WHERE f1_macro IS NOT NULL AND regexp_full_match(batch_number, '[0-9]{{1,9}}')
)
SELECT experiment, batch_number, count(*) OVER (PARTITION BY experiment, batch_number) AS candidates, run_id,
       model_name, f1_macro, accuracy
FROM numbered
QUALIFY row_number() OVER (PARTITION BY experiment, batch_number ORDER BY f1_macro DESC, started_at, run_id) = 1
"""

LEARNING_CURVES = f"""
WITH {_RUNS_CTES}
SELECT experiment, TRY_CAST(cumulative_idx AS INTEGER) AS cumulative_idx, count(*) AS runs,
       max(val_f1_score) AS best_f1, max(val_accuracy) AS best_accuracy,
       first(TRY_CAST(total_records AS BIGINT) ORDER BY started_at, run_id)
           FILTER (regexp_full_match(total_records, '[0-9]{{1,18}}')) AS total_records
FROM runs WHERE val_f1_score IS NOT NULL AND regexp_full_match(cumulative_idx, '[0-9]{{1,9}}')
GROUP BY 1, 2
"""

_FAMILY_AGGREGATES = ", ".join(
    f"round_even(round({statistic}({metric}) * 1e4, 8), 0) / 1e4 AS {prefix}_{suffix}"
    for prefix, metric in [("f1", "val_f1_score"), ("accuracy", "val_accuracy")]
    for suffix, statistic in [
        ("max", "max"),
        ("mean", "avg"),
        ("deviation", "stddev_samp"),
    ]
)
FAMILY_STATS = f"""
WITH {_RUNS_CTES}
SELECT experiment, model_type, count(*) AS runs, {_FAMILY_AGGREGATES}
FROM runs WHERE model_type IS NOT NULL AND val_f1_score IS NOT NULL
GROUP BY experiment, model_type
"""

# Replay the stage transitions for each version. `archive_existing` only affects versions still in the target stage.
VERSION_STAGES = """
WITH ordered AS (
    SELECT *, row_number() OVER replay AS turn, count(*) FILTER (event_kind = 'register') OVER replay AS registered
    FROM registry_events WINDOW replay AS (PARTITION BY model_name ORDER BY logged_at, event_id)
),
moves AS (
    SELECT ordered.*, stage FROM ordered
    JOIN (VALUES ('None'), ('Staging'), ('Production'), ('Archived')) AS known(stage)
      ON lower(stage) = lower(target_stage)
    WHERE event_kind = 'transition' AND target_version BETWEEN 1 AND registered
),
outcomes AS (
    SELECT model_name, target_version AS version, turn,
           CASE WHEN stage IN ('Staging', 'Production') AND EXISTS (
               SELECT * FROM moves AS later
               WHERE later.model_name = own.model_name AND later.turn > own.turn AND later.stage = own.stage
                 AND later.archive_existing AND later.target_version <> own.target_version
           ) THEN 'Archived' ELSE stage END AS stage
    FROM moves AS own
),
versions AS (
    SELECT model_name, version, run_id, coalesce(arg_max(stage, turn), 'None') AS stage
    FROM (SELECT model_name, registered::INTEGER AS version, run_id FROM ordered WHERE event_kind = 'register')
    LEFT JOIN outcomes USING (model_name, version)
    GROUP BY ALL
)
SELECT *, stage IN ('Staging', 'Production') AND version = max(version) OVER (PARTITION BY model_name, stage)
          AS serves_stage
FROM versions
"""

PUBLISHED_WINNERS = f"""
SELECT experiment AS model_name, (count(version) + 1)::INTEGER AS new_version, winners.run_id,
       coalesce(model_type, 'unknown') AS model_type, val_f1_score, coalesce(val_accuracy, 0) AS val_accuracy,
       coalesce(list(version ORDER BY version) FILTER (stage = 'Production'), []) AS archived_versions
FROM ({LEADERBOARDS}) AS winners LEFT JOIN ({VERSION_STAGES}) AS versions ON versions.model_name = experiment
WHERE place = 1
GROUP BY ALL
"""
