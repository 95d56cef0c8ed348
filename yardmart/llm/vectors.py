"""Helpers that prepare embedding tables for the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size, when


def deduplicate_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one row per non-null ``id``, with a null ``vector`` unless it is finite and nonzero.

    If an id has several valid vectors, the lexicographically greatest is kept.
    """
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    valid_vector = when(
        is_finite & exists(vector_col, lambda x: x != 0), col(vector_col)
    )
    return (
        df.select(col(id_col).cast("long").alias("id"), valid_vector.alias("vector"))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of non-null vectors and their maximum dimension (at least 1)."""
    count, dimension = vectors.agg(F.count("vector"), F.max(size("vector"))).first()
    return count, max(dimension or 0, 1)


def to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padding shorter ones."""
    matrix = np.zeros((len(vectors), dimension))
    mask = np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length without overflow. All rows must be nonzero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
