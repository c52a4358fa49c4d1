"""Helpers for validating embedding columns and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, log

from tabflow.llm.arrays import numbers


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for valid vectors, deduplicated by id by keeping the maximum embedding.

    Drops null ids and vectors that are null, empty or zero, or that contain a null, NaN or infinite component.
    """
    vectors = df.select(col("vec_id").cast("long"), "embedding")
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    # Spark orders NaN above infinity, and a null component makes the sum null.
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & (F.abs(log(squared_norm)) < float("inf"))
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def embeddings_to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a float64 matrix with one row per vector."""
    return numbers(embeddings.flatten()).astype(np.float64).reshape(len(embeddings), -1)


def to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = embeddings_to_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
