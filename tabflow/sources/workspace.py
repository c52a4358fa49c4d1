"""The working directory for a job's tables, exports, models and checkpoints."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from tabflow.session import get_shared_dir, apply_tuning_defaults
from tabflow.sources.csv_files import CsvExport
from tabflow.sources.files import Location
from tabflow.sources.tables import Table

log = logging.getLogger(__name__)


class Workspace:
    """The root directory for all of a job's data, on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_tuning_defaults(spark)
        self.root = Location(spark, root)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the application's shared directory."""
        return cls(spark, f"{get_shared_dir(spark)}/workspace-{uuid.uuid4().hex}")

    def table(self, name: str) -> Table:
        return Table(self.root / "tables" / name)

    def export(self, name: str) -> CsvExport:
        return CsvExport(self.root / "exports" / name)

    def path(self, name: str) -> str:
        return (self.root / name).path


class Execution:
    """A single run of a multi-step job, which can be resumed by restarting it with the same execution ID."""

    def __init__(
        self, workspace: Workspace, execution_id: str | None = None, retries: int = 1
    ):
        self.id = execution_id or uuid.uuid4().hex
        self.retries = retries
        self._finished = workspace.root / "executions" / self.id

    def result(self, step: str) -> Any | None:
        """Return the stored result of `step`, or None if it has not completed."""
        marker = self._finished / f"{step}.json"
        return marker.read_json() if marker.exists() else None

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run `action` unless the step has already completed, and return its result.

        The action must be idempotent and return a JSON-serializable value. A `ValueError` indicates invalid data and
        is not retried.
        """
        marker = self._finished / f"{step}.json"
        if not marker.exists():
            log.info("Starting step %s of execution %s", step, self.id)
            with marker.publishing() as staging_file:
                staging_file.write_json(self._attempt(step, action))
        return marker.read_json()

    def _attempt(self, step: str, action: Callable[[], Any]) -> Any:
        for _ in range(self.retries):
            try:
                return action()
            except ValueError:
                raise
            except Exception:
                log.exception("Step %s failed and is tried again", step)
        return action()
