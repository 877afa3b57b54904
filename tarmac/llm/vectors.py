"""Embedding columns as matrices, for code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector and all its components are there, without NaN or an infinity. An empty vector is finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A row of doubles for each vector; shorter vectors are filled up with zeros. Null vectors aren't allowed."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    """The same vectors with `width` components at least."""
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))
