"""Moving between Arrow columns and NumPy matrices inside tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long number lists as a matrix with one row each."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of double lists."""
    rows, width = matrix.shape
    offsets = np.arange(rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix, np.float64).ravel()
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def compress_value(value: Any) -> bytes:
    """A value as one compressed cell."""
    content = pickle.dumps(value)
    return len(content).to_bytes(8) + pa.compress(content, "zstd", asbytes=True)


def decompress_value(cell: bytes) -> Any:
    """The value that was `compressed`."""
    return pickle.loads(
        pa.decompress(memoryview(cell)[8:], int.from_bytes(cell[:8]), "zstd")
    )


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed cell of a cache or shuffle. Matrices go column by column, which compresses best."""
    return compress_value([np.asfortranarray(values) for values in arrays])


def unpack_arrays(cell: bytes) -> list[np.ndarray]:
    """The arrays that were `packed`."""
    return [np.ascontiguousarray(values) for values in decompress_value(cell)]


def softmax(margins: np.ndarray) -> np.ndarray:
    """Each row of margins as probabilities."""
    odds = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The summed negative logarithm of the probabilities given to the true classes."""
    return float(
        -np.log(np.maximum(probabilities[np.arange(len(labels)), labels], 1e-30)).sum()
    )
