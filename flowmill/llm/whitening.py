"""Whitened embeddings: projections on principal components, scaled to unit variance.

Vectors are taken as whole numbers. The model is fitted to the different
vectors, each once, so that copies carry no weight. Their covariance is added
up on the executors around whole-number centres, which keeps the sums exact
whatever the order of the rows, and its eigenvectors are found in single
precision and then refined (see :mod:`flowmill.llm.eigen`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm.eigen import eigenvectors
from flowmill.llm.tables import map_arrow, record_batch
from flowmill.llm.vectors import sum_arrays, whole_numbers
from flowmill.session import cut_lineage, read_table


@dataclass
class Whitening:
    """``count`` different vectors with sums ``sums``; ``values`` and ``vectors`` of their covariance's components."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def whiten(self, rows: np.ndarray, components: int) -> np.ndarray:
        """Rows on the first components, with unit variance; not a number where a component has no variance."""
        values = self.values[:components]
        scale = np.where(self.varying(components), np.sqrt(np.maximum(values, 0)), np.nan)
        return (rows - self.sums / self.count) @ self.vectors[:, :components] / scale

    def varying(self, components: int) -> np.ndarray:
        return self.values[:components] > 1e-13 * np.abs(self.values).max(initial=0)

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """The exact sum of ``(count * entry - sum)^2`` of every row, for results below 2^63."""
        return ((self.count * rows - self.sums) ** 2).sum(axis=1)


def different_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Every different whole-number vector once, packed as 32-bit numbers in ``vector``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, own = whole_numbers(batch["embedding"], dimensions)
            yield record_batch(vector=pa.array([v.tobytes() for v in own.astype("<i4")], pa.binary()))

    return cut_lineage(map_arrow(vectors.select("embedding"), pack, "vector binary").distinct(), "different-vectors")


def unpack(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch["vector"].to_pylist()), dtype="<i4").reshape(-1, dimensions).astype(np.int64)


def _added(different: DataFrame, dimensions: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the square matrices that ``function`` makes of blocks of vectors."""
    width = function(np.zeros((1, dimensions), dtype=np.int64)).shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            total += function(unpack(batch, dimensions))
        yield record_batch(row=np.arange(len(total)), sums=pa.array(list(total), pa.list_(pa.float64())))

    rows = sum_arrays(map_arrow(different, add, "row bigint, sums array<double>"), "row", "sums", width)
    return np.array([rows[i] for i in range(width)])


def fit_whitening(different: DataFrame, dimensions: int) -> Whitening | None:
    """The components of a table of :func:`different_vectors`; none of an empty table."""
    def count_and_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimensions + 1, dtype=np.int64)
        for batch in batches:
            own = unpack(batch, dimensions)
            total += np.append(own.sum(axis=0), len(own))
        yield record_batch(row=np.zeros(1, dtype=np.int64), sums=pa.array([total], pa.list_(pa.int64())))

    parts = map_arrow(different, count_and_sums, "row bigint, sums array<bigint>")
    totals = np.array(sum_arrays(parts, "row", "sums", dimensions + 1).get(0, [0]), dtype=np.int64)
    sums, count = totals[:-1], int(totals[-1])
    if not count:
        return None
    centre = np.floor(sums / count + 0.5).astype(np.int64)
    rest = (sums - count * centre) / count

    def products(rows: np.ndarray) -> np.ndarray:
        own = (rows - centre).astype(float)
        return own.T @ own

    covariance = _added(different, dimensions, products) / count - np.outer(rest, rest)
    return Whitening(count, sums, *eigenvectors(covariance))


def identity_error(different: DataFrame, model: Whitening, components: int) -> float | None:
    """The largest entry of the whitened vectors' covariance minus the identity; null if no component varies."""
    varying = model.varying(components)

    def products(rows: np.ndarray) -> np.ndarray:
        own = np.column_stack([model.whiten(rows, components)[:, varying], np.ones(len(rows))])
        return own.T @ own

    if not varying.any():
        return None
    total = _added(different, len(model.sums), products) / model.count
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, model: Whitening | None, components: int = 4) -> DataFrame:
    """``vec_id``, ``deviation`` and the list ``whitened`` of every usable row of ``vectors``.

    Rows whose ``embedding`` is null, of another size, or holds null, infinite or very large entries (beyond 2^20)
    are left out. Repeated rows give repeated rows; other columns are not used. A component without variance is null.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own = whole_numbers(batch["embedding"], len(model.sums))
            flat = pa.array(model.whiten(own, components).ravel(), from_pandas=True)
            ends = pa.array(np.arange(len(own) + 1) * min(components, len(model.sums)), pa.int32())
            yield record_batch(vec_id=batch["vec_id"].take(pa.array(rows)), deviation=model.deviations(own),
                               whitened=pa.ListArray.from_arrays(ends, flat))

    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return map_arrow(rows if model else rows.limit(0), apply, "vec_id bigint, deviation bigint, whitened array<double>")


def whitening_report(spark: SparkSession, folder: str, components: int = 4, dimensions: int = 64) -> DataFrame:
    """One row for each usable vector of ``embeddings`` and each of the first components."""
    vectors = read_table(spark, folder, "embeddings")
    different = different_vectors(vectors, dimensions)
    model = fit_whitening(different, dimensions)
    values = model.values if model else np.zeros(0)
    error = identity_error(different, model, components) if model else None
    explained = [float(v) for v in values[:components] / values.sum()] if values.sum() > 0 else [0.0] * components
    return (whiten(vectors, model, components)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"),
                    F.lit(model.count if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(F.array(*[F.lit(v) for v in explained]), F.col("place")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
