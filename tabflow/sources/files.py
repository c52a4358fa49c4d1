"""Utilities for small files and directories on any file system supported by Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0] or ".")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the absolute path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def literal(self) -> str:
        """Return the qualified path as an escaped SQL string literal."""
        return "'" + self.qualified().replace("\\", "\\\\").replace("'", "\\'") + "'"

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(path)
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a hidden staging location that is renamed to this path if the block succeeds.

        The commit is a single rename. It is not atomic on object stores such as S3, which copy each file instead.
        """
        staging = self.parent / f".pending/{uuid.uuid4().hex}"
        yield staging
        fs, path = self._resolve()
        if fs.exists(path) or not fs.rename(staging._resolve()[1], path):
            raise FileExistsError(f"{self.path} exists already")
