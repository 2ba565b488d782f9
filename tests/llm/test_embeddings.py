"""Whitening and clustering of embeddings against plain numpy, on vectors that the tests draw."""

import hashlib
import math

import numpy as np
import pytest

from flowmill.llm.centroids import assign_clusters, centroid_report, first_centroids, fit_centroids, nearest
from flowmill.llm.eigen import eigenvectors
from flowmill.llm.vectors import LARGEST
from flowmill.llm.whitening import different_vectors, fit_whitening, identity_error, whiten, whitening_report

COLUMNS = "vec_id bigint, embedding array<float>, cluster string, vector int"


def table(spark, vectors, first=0):
    """Vectors with ids and two columns whose names the operators also use."""
    return spark.createDataFrame([(first + i, v, "x", i) for i, v in enumerate(vectors)], COLUMNS)


def drawn(count, size, seed=1):
    return np.random.default_rng(seed).normal(0, 0.2, (count, size)).astype(np.float32)


def unusable(size):
    return [None, [], [0.5] * (size + 1), [None] + [0.5] * (size - 1), [math.nan] + [0.5] * (size - 1),
            [math.inf] + [0.5] * (size - 1), [2 * LARGEST] + [0.5] * (size - 1)]


@pytest.mark.parametrize("values", [np.linspace(1, 50, 30), np.r_[np.full(15, 5.0), 5 + 1e-9 * np.arange(15)],
                                    np.r_[np.zeros(20), np.ones(10)], 10.0**-np.arange(0, 15, 0.5), np.zeros(30)],
                         ids=["apart", "close", "equal", "falling", "zero"])
def test_eigenvectors_to_double_precision(values):
    base = np.linalg.qr(np.random.default_rng(3).normal(size=(30, 30)))[0]
    matrix = (base * values) @ base.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    scale = max(np.abs(values).max(), 1e-300)
    exact = matrix.astype(np.longdouble)
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-14
    assert np.abs(exact @ vectors - vectors * found).max() / scale < 1e-15
    assert (np.diff(found) <= 0).all()


def test_whitening_matches_numpy(spark):
    vectors = drawn(300, 6)
    rows = [*vectors.tolist(), *vectors[:5].tolist(), *[vectors[7].tolist()] * 200, *unusable(6)]
    embeddings = table(spark, rows)
    different = different_vectors(embeddings, 6)
    model = fit_whitening(different, 6)
    whole = np.floor(256 * vectors.astype(float)).astype(np.int64)
    each = np.unique(whole, axis=0)
    values, base = np.linalg.eigh(np.cov(each.T, bias=True))
    assert model.count == len(each) and model.sums.tolist() == each.sum(axis=0).tolist()
    assert np.allclose(model.values, values[::-1], rtol=1e-12)
    expected = (whole - each.mean(axis=0)) @ base[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = {r.vec_id: r for r in whiten(embeddings, model, 4).collect()}
    assert sorted(found) == list(range(505))
    own = np.array([found[i].whitened for i in range(300)])
    assert np.abs(np.abs(own) - np.abs(expected)).max() < 1e-10
    assert found[7].whitened == found[400].whitened
    for i in (0, 299):
        assert found[i].deviation == sum((len(each) * int(x) - int(s)) ** 2 for x, s in zip(whole[i], model.sums))
    assert identity_error(different, model, 4) < 1e-10


def test_whitening_without_variance_or_rows(spark):
    flat = table(spark, [[0.5, 1.0], [0.5, 2.0], [0.5, 2.0]])
    model = fit_whitening(different_vectors(flat, 2), 2)
    rows = whiten(flat, model, 4).collect()
    assert [r.whitened[1] for r in rows] == [None] * 3 and {round(abs(r.whitened[0]), 9) for r in rows} == {1.0}
    same = table(spark, [[0.5, 1.0]] * 3)
    model = fit_whitening(different_vectors(same, 2), 2)
    assert [r.whitened for r in whiten(same, model, 4).collect()] == [[None, None]] * 3
    assert identity_error(different_vectors(same, 2), model, 4) is None
    assert fit_whitening(different_vectors(flat.limit(0), 2), 2) is None
    assert whiten(flat, None).collect() == []


def test_clusters_match_plain_distances(spark):
    vectors = drawn(200, 64)
    rows = [*vectors.tolist(), *[vectors[3].tolist()] * 100, *unusable(64)]
    embeddings = table(spark, rows)
    whole = np.floor(256 * np.array(rows[:300], dtype=np.float32).astype(float)).astype(np.int64)
    order = sorted(range(300), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = whole[order[:40]].copy()
    assert first_centroids(embeddings, 40, 64, 2).tolist() == centres.tolist()
    for _ in range(5):
        best = ((whole[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for c in set(best.tolist()):
            own = whole[best == c]
            centres[c] = [int(s) // len(own) for s in own.sum(axis=0)]
    found = fit_centroids(embeddings)
    assert found.tolist() == centres.tolist()
    distances = ((whole[:, None] - centres) ** 2).sum(axis=2)
    assert (sorted(map(tuple, assign_clusters(embeddings, found).collect()))
            == [(i, int(d.argmin()), int(d.min())) for i, d in enumerate(distances)])


def test_nearest_takes_the_first_of_equally_near_centroids():
    best, distance = nearest(np.array([[0, 0], [5, 5], [2, 0]]), np.array([[4, 0], [0, 0], [0, 0], [4, 0]]))
    assert best.tolist() == [1, 0, 0] and distance.tolist() == [0, 26, 4]


def test_reports_over_tables(spark, tmp_path):
    """Fewer vectors than centroids, then no usable vector at all."""
    vectors = drawn(10, 64)
    table(spark, vectors.tolist()).write.parquet(f"{tmp_path}/few/embeddings.parquet")
    clusters = centroid_report(spark, f"{tmp_path}/few").collect()
    assert sorted(r.distance for r in clusters) == [0] * 10 and len({r.centroid_sha256 for r in clusters}) == 10
    rows = whitening_report(spark, f"{tmp_path}/few").collect()
    assert len(rows) == 40 and {r.n for r in rows} == {10} and {r.component for r in rows} == {1, 2, 3, 4}
    table(spark, unusable(64)).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    for report in (centroid_report, whitening_report):
        assert report(spark, f"{tmp_path}/none").collect() == []
        assert report(spark, f"{tmp_path}/none").schema.simpleString() == report(spark, f"{tmp_path}/few").schema.simpleString()
