import pytest

from tabflow.ml.features import Preprocessor
from tabflow.ml.linear import LeastSquares
from tabflow.ml.registry import ModelNotFound, ModelRegistry
from tabflow.ml.tracking import Run, Tracker
from tabflow.ml.training import TrainingTask, fit_model
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(table):
    task = TrainingTask(
        "y", ["x"], Preprocessor(["x"], scale=False, impute=False), regression=True
    )
    return fit_model(
        table("x int, y int", [(0, 1), (1, 3), (2, 5)]), task, LeastSquares()
    )


def test_run_recording_is_idempotent_and_metrics_are_upserted(workspace, model):
    tracker = Tracker(workspace)
    parent = Run("e", "monday", "sweep")
    child = Run(
        "e", "monday", "small", {"trees": 5}, {"f1": 0.5, "auc": None}, model, parent
    )
    for _ in range(2):
        tracker.record([parent, child])
    tracker.add_metrics({child.id: {"f1": 0.75}})
    assert collect_sorted_rows(
        tracker.table(), "run_name", "parent_run_id", "params", "metrics"
    ) == [
        ("small", parent.id, [("trees", "5")], [("auc", None), ("f1", 0.75)]),
        ("sweep", None, [], []),
    ]
    assert list(
        tracker.load_models({"child": child.id, "without files": parent.id})
    ) == ["child"]


def test_promotion_archives_previous_production_version(workspace, model):
    registry = ModelRegistry(workspace, "m")
    runs = [Run("e", "monday", name, model=model) for name in "ab"]
    registry.tracker.record(runs)
    assert [
        registry.publish(run.id, {"name": run.name}) for run in [*runs, runs[1]]
    ] == [1, 2, 2]
    assert ModelRegistry(workspace, "other").register({runs[1].id: {}}) == {
        runs[1].id: 1
    }
    assert collect_sorted_rows(
        registry.versions(), "version", "stage", "tags.name"
    ) == [
        (1, "Archived", "a"),
        (2, "Production", "b"),
    ]

    path = registry.tracker.model_location(runs[0].id).path
    assert [
        registry.load(model_ref).version for model_ref in ("Production", 1, path)
    ] == [2, 1, None]
    registry.transition(1, "Production")
    assert registry.resolve() == (1, runs[0].id)


@pytest.mark.parametrize("choice", ["Production", 1, "/no/such/model"])
def test_loading_missing_model_raises_model_not_found(workspace, choice):
    with pytest.raises(ModelNotFound, match="no model 'm'"):
        ModelRegistry(workspace, "m").load(choice)
