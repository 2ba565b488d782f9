"""Clusters of embeddings around centroids, with distances read from tables.

Vectors are whole numbers, so an entry of a vector takes few different
values. For each dimension, the squared difference between every value that
occurs and every centroid is worked out once and then only looked up and added.
All arithmetic is exact: results don't depend on the order or division of the
rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm.tables import map_arrow, record_batch
from flowmill.llm.vectors import sum_arrays, whole_numbers
from flowmill.session import read_table


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector (the first of equally near ones) and its squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for own, centres in zip(vectors.T, centroids.T):
        values, places = np.unique(own, return_inverse=True)
        table = (values[:, None] - centres) ** 2
        distances += table[places]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(vectors)), best]


def first_centroids(vectors: DataFrame, count: int, dimensions: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes of ``seed:id``; rows without an id come last."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own = whole_numbers(batch["embedding"], dimensions)
            yield record_batch(hash=batch["hash"].take(pa.array(rows)), vector=pa.array(list(own), pa.list_(pa.int64())))

    hashed = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"),
                            "embedding")
    chosen = (map_arrow(hashed, usable, "hash string, vector array<bigint>")
              .orderBy(F.asc_nulls_last("hash"), "vector").limit(count).collect())
    return np.array([r["vector"] for r in chosen], dtype=np.int64).reshape(len(chosen), dimensions)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, np.ndarray]:
    """For every centroid with vectors: their number, the sum of their distances, and their sum by dimension."""
    count, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, dimensions + 2), dtype=np.int64)
        for batch in batches:
            _, own = whole_numbers(batch["embedding"], dimensions)
            best, distance = nearest(own, centroids)
            np.add.at(sums, best, np.column_stack([np.ones(len(own), dtype=np.int64), distance, own]))
        used = np.flatnonzero(sums[:, 0])
        yield record_batch(cluster=used, sums=pa.array(list(sums[used]), pa.list_(pa.int64())))

    parts = map_arrow(vectors.select("embedding"), add, "cluster bigint, sums array<bigint>")
    return {c: np.array(s, dtype=np.int64) for c, s in sum_arrays(parts, "cluster", "sums", dimensions + 2).items()}


def fit_centroids(vectors: DataFrame, clusters: int = 40, dimensions: int = 64, rounds: int = 5,
                  seed: int = 2) -> np.ndarray:
    """Centroids after ``rounds`` of assigning every vector and moving each centroid to the floor of its mean.

    A centroid without vectors stays. With fewer usable vectors than ``clusters`` there are as many centroids as
    vectors.
    """
    centroids = first_centroids(vectors, clusters, dimensions, seed)
    for _ in range(rounds if len(centroids) else 0):
        for cluster, sums in cluster_sums(vectors, centroids).items():
            centroids[cluster] = sums[2:] // sums[0]
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` to its centroid of every usable row of ``vectors``.

    Rows whose ``embedding`` is null, of another size, or holds null, infinite or very large entries (beyond 2^20)
    are left out. Repeated rows give repeated rows; other columns are not used.
    """
    dimensions = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own = whole_numbers(batch["embedding"], dimensions)
            best, distance = nearest(own, centroids)
            yield record_batch(vec_id=batch["vec_id"].take(pa.array(rows)), cluster=best.astype(np.int32),
                               distance=distance)

    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return map_arrow(rows if len(centroids) else rows.limit(0), assign, "vec_id bigint, cluster int, distance bigint")


def centroid_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, with the inertia of its cluster and of all, and its centroid."""
    vectors = read_table(spark, folder, "embeddings")
    centroids = fit_centroids(vectors)
    found = assign_clusters(vectors, centroids)
    if not len(centroids):
        return found.selectExpr("*", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    inertia = [0] * len(centroids)
    for cluster, sums in cluster_sums(vectors, centroids).items():
        inertia[cluster] = int(sums[1])
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values: list) -> F.Column:
        return F.get(F.array(*[F.lit(v) for v in values]), F.col("cluster"))

    return found.select("*", of_cluster(inertia).cast("bigint").alias("cluster_inertia"),
                        F.lit(sum(inertia)).cast("bigint").alias("inertia"), of_cluster(hashes).alias("centroid_sha256"))
