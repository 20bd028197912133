"""Embedding vectors: which are usable, and how they travel as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """One row of doubles per vector; components that a shorter vector lacks are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def widened(matrix: np.ndarray, width: int) -> np.ndarray:
    """``matrix`` with columns of zeros up to ``width``."""
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) if matrix.shape[1] < width else matrix
