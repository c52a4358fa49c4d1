"""Experiment tracking for training runs and their models. `operators.runs` builds reports from the same tables."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tabflow.ml.stage import load_stage, save_stage
from tabflow.ml.training import TrainedModel
from tabflow.operators.runs import LOG_SCHEMA, RUNS_SCHEMA, build_run_table
from tabflow.session import run_concurrently
from tabflow.sources.files import Location
from tabflow.sources.frames import create_local_dataframe
from tabflow.sources.workspace import Workspace

log = logging.getLogger(__name__)

_clock_lock = threading.Lock()
_last_id = 0


def next_entry_id() -> int:
    """Return a monotonically increasing log entry ID, derived from the clock to avoid a table read."""
    global _last_id
    with _clock_lock:
        _last_id = max(_last_id + 1, time.time_ns())
        return _last_id


@dataclass(frozen=True)
class Run:
    """A completed training run. Its ID is deterministic, so retrying a step does not create a duplicate run."""

    experiment: str
    execution_id: str
    name: str
    params: Mapping[str, Any] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    model: TrainedModel | None = None
    parent: Run | None = None

    @property
    def id(self) -> str:
        return f"{self.experiment}/{self.execution_id}/{self.name}"


class Tracker:
    """Records and reads the training runs of a workspace."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.runs = workspace.table("training_runs").create_if_absent(RUNS_SCHEMA)
        self.log = workspace.table("run_log").create_if_absent(LOG_SCHEMA)
        self._models = workspace.root / "models"

    def record(self, runs: Sequence[Run]) -> None:
        """Save the runs' models and log entries, then append to the runs table. Idempotent for the same runs."""
        now = datetime.now(UTC)
        entries, run_rows = [], []
        for run in runs:
            params = {**(run.model.settings if run.model else {}), **run.params}
            entries += [
                (run.id, "param", name, str(value), None)
                for name, value in params.items()
            ]
            entries += [
                (run.id, "tag", "execution_id", run.execution_id, None),
                *_build_metric_entries(run.id, run.metrics),
            ]
            labels = (
                [str(label) for label in run.model.labels]
                if run.model and run.model.labels
                else None
            )
            run_rows.append(
                (
                    run.id,
                    run.experiment,
                    run.name,
                    run.parent and run.parent.id,
                    now,
                    "FINISHED",
                    labels,
                )
            )
        save_tasks = [partial(self._save_model, run) for run in runs if run.model]
        run_concurrently(
            self.spark,
            [*save_tasks, partial(self._append_entries, entries, runs[0].id)],
        )
        self.runs.append(
            create_local_dataframe(self.spark, run_rows, RUNS_SCHEMA).coalesce(1),
            once_as=runs[0].id,
        )

    def add_metrics(
        self, metrics_by_run: Mapping[str, Mapping[str, float | None]]
    ) -> None:
        """Log additional metrics for existing runs. New values supersede earlier ones with the same name."""
        self._append_entries(
            [
                entry
                for run in metrics_by_run.items()
                for entry in _build_metric_entries(*run)
            ]
        )

    def table(self) -> DataFrame:
        return build_run_table(self.runs.read(), self.log.read())

    def model_location(self, run_id: str) -> Location:
        """Return the location of a run's model: a directory named after the run, under its execution's directory."""
        return self._models / run_id

    def load_model(self, run_id: str) -> TrainedModel:
        return load_stage(self.model_location(run_id))

    def load_models(self, run_ids: Mapping[str, str]) -> dict[str, TrainedModel]:
        """Load the models of the given runs, keyed by name. Models that fail to load are logged and skipped."""

        def try_load_model(run_id: str) -> TrainedModel | None:
            try:
                return self.load_model(run_id)
            except Exception as error:
                log.warning("The model of run %s cannot be loaded: %s", run_id, error)
                return None

        models = run_concurrently(
            self.spark, [partial(try_load_model, run_id) for run_id in run_ids.values()]
        )
        return {name: model for name, model in zip(run_ids, models) if model}

    def _save_model(self, run: Run) -> None:
        if not self.model_location(run.id).exists():
            save_stage(run.model, self.model_location(run.id))

    def _append_entries(
        self, entries: Iterable[tuple], idempotency_key: str | None = None
    ) -> None:
        now = datetime.now(UTC)
        rows = [(next_entry_id(), run_id, now, *rest) for run_id, *rest in entries]
        self.log.append(
            create_local_dataframe(self.spark, rows, LOG_SCHEMA).coalesce(1),
            idempotency_key,
        )


def _build_metric_entries(
    run_id: str, metrics: Mapping[str, float | None]
) -> list[tuple]:
    return [
        (run_id, "metric", name, None, None if value is None else float(value))
        for name, value in metrics.items()
    ]
