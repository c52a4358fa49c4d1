"""Parquet working tables with atomic writes.

A table is a directory of versioned snapshots, and the highest version is current. Each snapshot is a plain Parquet
dataset partitioned by load. Writes go to a hidden staging directory that is renamed on completion, so existing data
stays readable if a job fails, a table can be rebuilt from its own rows, and no file is ever overwritten.
Only one job may write to a table at a time.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabflow.functions.columns import quoted
from tabflow.sources.files import Location
from tabflow.sources.frames import as_schema

_SCHEMA_FILE = "_schema.json"
_LOAD_PREFIX = "table_load=load-"

# Prevents a race where concurrent steps both find a table missing and the second truncates what the first wrote.
_creation_lock = threading.Lock()


class SnapshotStore:
    """A directory of versioned snapshots, updated by committing the next version as a subdirectory."""

    def __init__(self, location: Location):
        self.location = location

    def _latest(self) -> int:
        return max(
            (int(name[1:]) for name in self.location.names() if name[1:].isdigit()),
            default=0,
        )

    def exists(self) -> bool:
        return self._latest() > 0

    def current(self) -> Location:
        version = self._latest()
        if not version:
            raise FileNotFoundError(f"Nothing has been written to {self.location}")
        return self.location / f"v{version:06d}"

    def next_name(self) -> str:
        return f"v{self._latest() + 1:06d}"

    def publishing_next(self) -> AbstractContextManager[Location]:
        return (self.location / self.next_name()).publishing()


class Table(SnapshotStore):
    """A persisted table with a fixed schema."""

    @property
    def schema(self) -> StructType:
        return _read_stored_schema(self.current())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = self.current()
        schema = _read_stored_schema(snapshot)
        return (
            snapshot.spark.read.schema(schema)
            .parquet(snapshot.path)
            .selectExpr(*map(quoted, schema.names))
        )

    def create_if_absent(self, schema: StructType | str) -> Table:
        with _creation_lock:
            if not self.exists():
                self._publish(as_schema(schema), None)
        return self

    def replace(self, rows: DataFrame) -> Table:
        """Replace the table's data and schema with those of `rows`."""
        return self._publish(rows.schema, rows)

    def reload(self, rows: DataFrame) -> Table:
        """Replace all rows and keep the stored schema."""
        schema = self.schema
        return self._publish(schema, cast_to_schema(rows, schema))

    def truncate(self) -> Table:
        """Remove all rows and keep the stored schema."""
        return self._publish(self.schema, None)

    def append(self, rows: DataFrame, once_as: str | None = None) -> Table:
        """Append `rows`, creating the table with their schema if it does not exist.

        `once_as` is an idempotency key: the append is skipped if the current snapshot already has a load with that
        name, so replayed micro-batches and retried steps do not write duplicates.
        """
        snapshot = self.create_if_absent(rows.schema).current()
        load_dir = _get_load_dir(snapshot, once_as or uuid.uuid4().hex)
        if not load_dir.exists():
            with load_dir.publishing() as staging_dir:
                cast_to_schema(rows, _read_stored_schema(snapshot)).write.parquet(
                    staging_dir.path
                )
        return self

    def loads(self) -> list[str]:
        """Return the names of the loads in the current snapshot without scanning any data."""
        return [name.removeprefix(_LOAD_PREFIX) for name in self.current().names()]

    def _publish(self, schema: StructType, rows: DataFrame | None) -> Table:
        with self.publishing_next() as staging_dir:
            (staging_dir / _SCHEMA_FILE).write_json(schema.toNullable().jsonValue())
            if rows is not None:
                rows.write.parquet(_get_load_dir(staging_dir, "initial").path)
        return self


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` from `rows` by name and cast them to the target types."""
    source_types = {field.name: field.dataType.simpleString() for field in rows.schema}
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    return rows.selectExpr(
        *(
            (
                quoted(name)
                if source_types.get(name) == data_type
                else f"cast({quoted(name)} as {data_type}) as {quoted(name)}"
            )
            for name, data_type in target_types.items()
        )
    )


def _read_stored_schema(snapshot: Location) -> StructType:
    return StructType.fromJson((snapshot / _SCHEMA_FILE).read_json())


def _get_load_dir(snapshot: Location, load_name: str) -> Location:
    return snapshot / f"{_LOAD_PREFIX}{load_name.replace('/', '-')}"
