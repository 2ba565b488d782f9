"""Eigenvectors of symmetric matrices: a fast rough solution, refined by matrix products in higher precision."""

from __future__ import annotations

import numpy as np


def refine(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) from approximate ``vectors``.

    Every round measures how far the vectors are from being orthogonal and from making ``matrix`` diagonal, and
    corrects both to first order, so errors are squared (Ogita and Aishima, 2018). Where eigenvalues lie too close
    together for that, their vectors are turned by the solution of the small problem within their common space.
    """
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    unit = np.eye(len(a), dtype=np.longdouble)
    size = np.abs(a).sum(axis=1).max(initial=0)
    rounding = 4 * len(a) * np.finfo(np.longdouble).eps * size
    for _ in range(rounds):
        lack = unit - x.T @ x
        image = x.T @ a @ x
        lack, image = (lack + lack.T) / 2, (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(lack))
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        lack, image = lack[np.ix_(order, order)], image[np.ix_(order, order)]
        error = 100 * (np.linalg.norm((image - np.diag(values)).astype(float)) + size * np.linalg.norm(lack.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = (np.abs(gaps) > error) & (np.abs(image) > rounding)
        change = np.where(apart, (image + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
        x = x + x @ change
        edges = np.flatnonzero(np.diff(values) < -error) + 1
        for group in np.split(np.arange(len(values)), edges):
            if len(group) > 1:
                x[:, group] = turn_group(a, x[:, group], values[group].mean())
        if np.abs(change).max(initial=0) < 1e-17:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def turn_group(matrix: np.ndarray, vectors: np.ndarray, centre: np.longdouble) -> np.ndarray:
    """Vectors of close eigenvalues, turned within the space they span so that each fits its own eigenvalue."""
    inner = vectors.T @ (matrix @ vectors - centre * vectors)
    scale = np.abs(inner).max()
    if not scale:
        return vectors
    _, turns = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(float))
    return vectors @ turns[:, ::-1].astype(np.longdouble)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to double precision."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    _, rough = np.linalg.eigh((matrix / scale).astype(np.float32))
    values, vectors = refine(matrix / scale, rough)
    return values * scale, vectors
