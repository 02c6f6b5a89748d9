"""Numeric vector helpers for Spark columns and for NumPy and Arrow code inside tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector() -> Column:
    """Check that a row has a ``vec_id`` and a finite, non-zero ``embedding`` with no nulls."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.coalesce(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero, F.lit(False)
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Stack one or more valid vectors of equal length as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().astype(dtype).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
