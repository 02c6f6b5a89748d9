"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freightdock.runtime import ship_library

Batches = Iterator[pa.RecordBatch]

# Process text in chunks of about this size, because the arrays derived from it are much larger.
CHUNK_BYTES = 8 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` to each group with ``applyInArrow``.

    The caller is responsible for bounding group sizes.
    """
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // chunk_bytes)) + 1
        )
        for start, end in pairwise([0, *boundaries, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
                # Otherwise Arrow retains a chunk's working memory even while the worker is idle.
                pa.default_memory_pool().release_unused()


def group_consecutive(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Batches]]:
    """Group consecutive rows by the ``key`` column, streaming each group without buffering it."""

    def iter_runs() -> Batches:
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch[key]).run_ends.to_pylist()]
            ):
                yield batch.slice(start, end - start)

    return groupby(iter_runs(), lambda run: run[key][0].as_py())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays into a single value for a binary column."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(value: pa.Scalar) -> dict[str, np.ndarray]:
    """Deserialize the arrays written by ``serialize_arrays``."""
    return dict(np.load(io.BytesIO(value.as_py())))
