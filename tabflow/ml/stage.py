"""Transformers that are persisted by serializing their dataclass fields.

They follow Spark ML's `save` and `load` conventions, so they can be combined with built-in stages in a `Pipeline`.
"""

from __future__ import annotations

import dataclasses
import importlib
import io
import json
from typing import Any

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabflow.sources.files import Location
from tabflow.sources.tables import SnapshotStore

_METADATA_FILE = "metadata/part-00000"
_ARRAYS_FILE = "arrays.npz"


class Stage(Transformer, MLWritable, MLReadable):
    """Base class for persistable dataclasses. Fields may be JSON values, NumPy arrays, DataFrames or other stages."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


def save_stage(stage: MLWritable, location: Location) -> None:
    """Save any Spark ML stage atomically: the directory only appears once the write is complete."""
    with location.publishing() as staging_dir:
        _write(stage, staging_dir)


def save_snapshot(stage: MLWritable, directory: Location) -> Location:
    """Save the stage as the latest snapshot in `directory` and return its location."""
    snapshots = SnapshotStore(directory)
    with snapshots.publishing_next() as staging_dir:
        _write(stage, staging_dir)
    return snapshots.current()


def load_stage(location: Location) -> Any:
    """Load the stage saved at `location`, resolving its class from the metadata."""
    if not location.exists():
        raise FileNotFoundError(f"No model is saved at {location}")
    if (location / _METADATA_FILE).exists():
        metadata = (location / _METADATA_FILE).read_json()
    else:
        metadata = json.loads(
            location.spark.read.text(f"{location.path}/metadata").first()[0]
        )
    module_name, _, class_name = (
        metadata["class"].replace("org.apache.spark", "pyspark").rpartition(".")
    )
    stage_cls = getattr(importlib.import_module(module_name), class_name)
    if not issubclass(stage_cls, MLReadable):
        raise TypeError(f"{metadata['class']} is not a saved stage")
    if not issubclass(stage_cls, Stage):
        return stage_cls.read().session(location.spark).load(location.path)
    arrays = (
        _read_arrays(location.spark, f"{location.path}/{_ARRAYS_FILE}")
        if metadata["arrays"]
        else {}
    )
    return stage_cls(
        **{
            name: _decode_field(value, location, arrays)
            for name, value in metadata["fields"].items()
        }
    )


def _write(stage: MLWritable, location: Location) -> None:
    if not isinstance(stage, Stage):
        stage.write().session(location.spark).save(location.path)
        return
    arrays: dict[str, np.ndarray] = {}
    fields = {
        f.name: _encode_field(getattr(stage, f.name), f.name, location, arrays)
        for f in dataclasses.fields(stage)
    }
    if arrays:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **arrays)
        (location / _ARRAYS_FILE).write_bytes(buffer.getvalue())
    class_path = f"{type(stage).__module__}.{type(stage).__name__}"
    (location / _METADATA_FILE).write_json(
        {
            "class": class_path,
            "uid": stage.uid,
            "arrays": bool(arrays),
            "fields": fields,
        }
    )


def _encode_field(
    value: Any, name: str, location: Location, arrays: dict[str, np.ndarray]
) -> dict[str, Any]:
    if isinstance(value, np.ndarray):
        arrays[name] = value
        return {"array": name}
    if isinstance(value, DataFrame):
        value.write.parquet((location / name).path)
        return {"table": name, "schema": value.schema.jsonValue()}
    if isinstance(value, MLWritable):
        _write(value, location / name)
        return {"stage": name}
    if isinstance(value, (list, tuple)) and any(
        isinstance(item, MLWritable) for item in value
    ):
        return {
            "items": [
                _encode_field(item, f"{name}-{index}", location, arrays)
                for index, item in enumerate(value)
            ]
        }
    return {"value": value}


def _decode_field(
    encoded: dict[str, Any], location: Location, arrays: dict[str, np.ndarray]
) -> Any:
    match encoded:
        case {"array": name}:
            return arrays[name]
        case {"table": name, "schema": schema}:
            return location.spark.read.schema(StructType.fromJson(schema)).parquet(
                (location / name).path
            )
        case {"stage": name}:
            return load_stage(location / name)
        case {"items": items}:
            return [_decode_field(item, location, arrays) for item in items]
    return encoded["value"]


def _read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    content = (
        spark.read.format("binaryFile").load(path).select("content").collect()[0][0]
    )
    return dict(np.load(io.BytesIO(content)))


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        _write(self.stage, Location(self.sparkSession, path))


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        return load_stage(Location(self.sparkSession, path))
