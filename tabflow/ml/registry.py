"""Model registry that tracks the versions of a named model and their lifecycle stages."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, desc, struct, when

from tabflow.ml.stage import load_stage
from tabflow.ml.tracking import Tracker, next_entry_id
from tabflow.ml.training import TrainedModel
from tabflow.operators.versions import EVENTS_SCHEMA, STAGES, model_versions
from tabflow.sources.files import Location
from tabflow.sources.frames import create_local_dataframe
from tabflow.sources.workspace import Workspace

PRODUCTION = "Production"

_SCHEMA = f"{EVENTS_SCHEMA}, tags map<string, string>"


class ModelNotFound(LookupError):
    """Raised when no saved model matches the given stage, version or path."""


class Version(NamedTuple):
    number: int
    run_id: str


class LoadedModel(NamedTuple):
    """A loaded model and its version, which is None if it was loaded by path."""

    model: TrainedModel
    version: int | None


class ModelRegistry:
    """Manages the versions of one named model, stored as an append-only event log in the workspace."""

    def __init__(self, workspace: Workspace, model_name: str):
        self.spark = workspace.spark
        self.model_name = model_name
        self.events = workspace.table("registry_events").create_if_absent(_SCHEMA)
        self.tracker = Tracker(workspace)

    def register(
        self, tags_by_run: Mapping[str, Mapping[str, Any]], promote: str | None = None
    ) -> dict[str, int]:
        """Register each run as a new version, unless already registered, and return the versions by run ID.

        The run given by `promote` moves to Production in the same write, archiving any existing Production versions.
        """
        matching_run = when(
            col("run_id").isin(*tags_by_run), struct("run_id", "target_version")
        )
        latest_version, existing = (
            self._log()
            .filter("event_kind = 'register'")
            .agg(count("*"), collect_list(matching_run))
            .first()
        )
        versions, events = dict(existing), []
        for run_id, tags in tags_by_run.items():
            if run_id not in versions:
                versions[run_id] = latest_version = latest_version + 1
                events.append(
                    (
                        "register",
                        run_id,
                        latest_version,
                        None,
                        None,
                        {name: str(tag) for name, tag in tags.items()},
                    )
                )
        if promote:
            events.append(
                ("transition", None, versions[promote], PRODUCTION, True, None)
            )
        self._append(events)
        return versions

    def publish(self, run_id: str, tags: Mapping[str, Any] | None = None) -> int:
        """Register a run, promote it to Production and return its version."""
        return self.register({run_id: tags or {}}, promote=run_id)[run_id]

    def transition(
        self, version: int, stage: str, archive_existing: bool = True
    ) -> None:
        if stage not in STAGES:
            raise ValueError(f"The stage must be one of {STAGES}")
        if not self.resolve(version):
            raise ModelNotFound(f"Model {self.model_name!r} has no version {version}")
        self._append([("transition", None, version, stage, archive_existing, None)])

    def versions(self) -> DataFrame:
        return model_versions(self._log(), keep=["tags"])

    def resolve(self, selector: str | int = PRODUCTION) -> Version | None:
        """Look up a version by number or stage. If a stage has several versions, return the latest."""
        condition = (
            col("version") == selector
            if isinstance(selector, int)
            else col("stage") == selector
        )
        latest = self.versions().filter(condition).orderBy(desc("version")).first()
        return Version(latest.version, latest.run_id) if latest else None

    def load(self, selector: str | int = PRODUCTION) -> LoadedModel:
        """Load a model by version number, stage or path."""
        if isinstance(selector, str) and selector not in STAGES:
            location = Location(self.spark, selector)
            if location.exists():
                return LoadedModel(load_stage(location), None)
        elif version := self.resolve(selector):
            return LoadedModel(self.tracker.load_model(version.run_id), version.number)
        raise ModelNotFound(f"There is no model {self.model_name!r} for {selector!r}")

    def _log(self) -> DataFrame:
        return self.events.read().filter(col("model_name") == self.model_name)

    def _append(self, events: list[tuple]) -> None:
        if events:
            rows = [
                (next_entry_id(), datetime.now(UTC), self.model_name, *event)
                for event in events
            ]
            self.events.append(
                create_local_dataframe(self.spark, rows, _SCHEMA).coalesce(1)
            )
