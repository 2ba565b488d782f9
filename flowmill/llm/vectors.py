"""Embedding columns as matrices of whole numbers, and sums of arrays over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Larger entries than this are not usable: squares of their differences would not fit 64 bits.
LARGEST = 2.0**20


def whole_numbers(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable rows of a list column, and ``floor(256 * entry)`` of each as a matrix.

    A vector is usable when it has ``dimensions`` entries, none of them null, infinite, not a number or beyond
    ``LARGEST``.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dimensions)
    entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    entries = entries.reshape(len(rows), dimensions)
    usable = (np.abs(entries) <= LARGEST).all(axis=1)
    return rows[usable], np.floor(SCALE * entries[usable]).astype(np.int64)


def sum_arrays(parts: DataFrame, key: str, array: str, size: int) -> dict[int, list]:
    """The sums of arrays of ``size`` entries for each of a few keys, added up on the executors."""
    sums = F.array(*[F.sum(F.get(array, i)) for i in range(size)])
    return {r[0]: r[1] for r in parts.groupBy(key).agg(sums).collect()}
