import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tabflow.operators import runs, versions
from tests.support import assert_same_rows, collect_sorted_rows


def at(second):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=second)


@pytest.fixture
def tracked(table):
    run_rows = [
        (run_id, "e", None, None, at(second), "FINISHED", None)
        for run_id, second in [("a", 2), ("b", 1), ("c", 0), ("d", 0)]
    ]
    entries = [
        ("a", 5, "metric", "f1", None, 0.9),
        ("a", 4, "metric", "f1", None, 0.1),
        ("a", 5, "metric", "auc", None, 0.1),
        ("a", 1, "param", "kind", "old", None),
        ("a", 1, "param", "kind", "new", None),
        ("a", 9, "tag", "f1", "note", 0.3),
        ("a", 9, "other", "kind", "x", None),
        ("b", 1, "metric", "f1", None, 0.9),
        ("c", 1, "metric", "f1", None, 1.0),
        ("c", 2, "metric", "f1", None, float("nan")),
        ("purged", 1, "metric", "f1", None, 1.0),
    ]
    log_rows = [
        (entry_id, run_id, at(second), *rest)
        for entry_id, (run_id, second, *rest) in enumerate(entries)
    ]
    return table(runs.RUNS_SCHEMA, run_rows), table(runs.LOG_SCHEMA, log_rows)


def test_run_table_keeps_latest_log_entry_per_key(tracked):
    assert_same_rows(
        collect_sorted_rows(
            runs.build_run_table(*tracked), "run_id", "params", "tags", "metrics"
        ),
        [
            ("a", [("kind", "new")], [("f1", "note")], [("auc", 0.1), ("f1", 0.9)]),
            ("b", [], [], [("f1", 0.9)]),
            ("c", [], [], [("f1", None)]),
            ("d", [], [], []),
        ],
    )


@pytest.mark.parametrize("criteria, order", [(["f1", "auc"], "ab"), (["f1"], "ba")])
def test_ranking_breaks_ties_by_next_metric_then_earliest_run(tracked, criteria, order):
    pivoted_df = runs.pivot_run_values(*tracked, ["kind"], ["f1", "auc"])
    assert collect_sorted_rows(
        runs.build_leaderboard(pivoted_df, ["experiment"], criteria), "place", "run_id"
    ) == list(enumerate(order, 1))
    assert collect_sorted_rows(
        runs.select_best_runs(pivoted_df, ["experiment"], criteria),
        "candidates",
        "run_id",
    ) == [(2, order[0])]


def test_computes_learning_curve_and_model_family_stats(table, tracked):
    values_by_run = {
        "a": ("0", "900", "tree", 0.5, 0.9),
        "b": ("0", "100", "tree", 0.7, 0.6),
        "c": ("1", "200", "line", 0.8, None),
    }
    names = (
        "cumulative_idx",
        "total_records",
        "model_type",
        "val_f1_score",
        "val_accuracy",
    )
    entries = [
        (
            run_id,
            at(0),
            *(
                ("param", name, value, None)
                if isinstance(value, str)
                else ("metric", name, None, value)
            ),
        )
        for run_id, values in values_by_run.items()
        for name, value in zip(names, values)
    ]
    log_df = table(
        runs.LOG_SCHEMA, [(entry_id, *entry) for entry_id, entry in enumerate(entries)]
    )
    assert collect_sorted_rows(runs.compute_learning_curve(tracked[0], log_df)) == [
        ("e", 0, 2, 0.7, 0.9, 100),
        ("e", 1, 1, 0.8, None, 200),
    ]
    assert collect_sorted_rows(runs.compute_model_family_stats(tracked[0], log_df)) == [
        ("e", "line", 1, 0.8, 0.8, None, None, None, None),
        ("e", "tree", 2, 0.7, 0.6, 0.1414, 0.9, 0.75, 0.2121),
    ]


def replay_registry_events(events):
    """Compute the expected version stages by applying registry events sequentially."""
    stages_by_model = defaultdict(dict)
    for _, _, model, event_type, _, version, stage, archive_existing in sorted(
        events, key=lambda event: (event[1], event[0])
    ):
        stage, version_stages = (stage or "").capitalize(), stages_by_model[model]
        if event_type == "register":
            version_stages[len(version_stages) + 1] = "None"
        elif (
            event_type == "transition"
            and version in version_stages
            and stage in versions.STAGES
        ):
            if archive_existing and stage in versions.SERVING_STAGES:
                version_stages.update(
                    {
                        v: "Archived"
                        for v in version_stages
                        if version_stages[v] == stage
                    }
                )
            version_stages[version] = stage
    return [
        (
            model,
            version,
            stage,
            stage in versions.SERVING_STAGES
            and version == max(v for v in version_stages if version_stages[v] == stage),
        )
        for model, version_stages in stages_by_model.items()
        for version, stage in version_stages.items()
    ]


def test_version_stages_match_sequential_event_replay(table, scattered):
    choice = random.Random(9).choice
    events = [
        (
            event_id,
            at(choice(range(100))),
            choice(["hot"] * 20 + [f"m{i}" for i in range(40)]),
            choice(["register", "transition", "transition", "transition", "comment"]),
            None,
            choice([None, -1, 0, 1, 1, 2, 2, 3, 4, 9]),
            choice(
                [
                    "None",
                    "staging",
                    "Staging",
                    "PRODUCTION",
                    "Production",
                    "Archived",
                    "retired",
                    None,
                ]
            ),
            choice([True, False, False, None]),
        )
        for event_id in range(2000)
    ]
    versions_df = versions.flag_serving_versions(
        versions.model_versions(table(versions.EVENTS_SCHEMA, events))
    )
    assert_same_rows(
        collect_sorted_rows(
            versions_df, "model_name", "version", "stage", "serves_stage"
        ),
        replay_registry_events(events),
    )


def test_publish_versions_is_idempotent(table):
    schema = "model_name string, version int, run_id string, stage string, tags string, archived_versions array<int>"
    stages = [
        ("m", 1, "Production"),
        ("m", 2, "Staging"),
        ("m", 3, "Production"),
        ("other", 1, "Production"),
    ]
    existing_df = table(
        schema,
        [
            (model, version, "best", stage, None, None)
            for model, version, stage in stages
        ],
    )
    best_runs_df = table(
        "model_name string, run_id string, tags string",
        [("m", "best", "t"), ("new", "first", "t")],
    )
    published_rows = collect_sorted_rows(
        versions.publish_versions(existing_df, best_runs_df)
    )
    assert [(row[0], row[1], row[3], row[5]) for row in published_rows] == [
        ("m", 1, "Archived", None),
        ("m", 2, "Staging", None),
        ("m", 3, "Archived", None),
        ("m", 4, "Production", [1, 3]),
        ("new", 1, "Production", []),
        ("other", 1, "Production", None),
    ]
    assert (
        collect_sorted_rows(
            versions.publish_versions(table(schema, published_rows), best_runs_df)
        )
        == published_rows
    )
