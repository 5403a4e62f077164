"""Leading eigenpairs of a symmetric matrix that is only known by its products.

A search space grows by the solutions of projected correction equations, one for
each pair that has not converged. All of these advance together, so that one
product with several vectors serves every pair. Pairs that have converged are locked:
they stay in the space, and corrections are kept orthogonal to them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

INNER_STEPS, INNER_TOLERANCE = 4, 0.1
#: The search space is restarted from its best vectors at so many times the wanted pairs.
SPACE = 12

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int = INNER_STEPS, tolerance: float = INNER_TOLERANCE) -> np.ndarray:
    """Minimal-residual solutions for every column of ``right``, each of which may have a matrix of its own."""

    def divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a / np.where(b == 0, 1, b)

    none, columns = np.zeros_like(right), right.shape[1]
    size = np.linalg.norm(right, axis=0)
    left, goal, link = size.copy(), tolerance * size, np.zeros(columns)
    found, before, now = none.copy(), none, divide(right, size)
    path_before, path = none, none
    cos_before, cos, sin_before, sin = np.ones(columns), np.ones(columns), np.zeros(columns), np.zeros(columns)
    for _ in range(steps):
        image = product(now)
        along = (now * image).sum(axis=0)
        after = image - along * now - link * before
        next_link = np.linalg.norm(after, axis=0)
        pivot = cos * along - cos_before * sin * link
        scale = np.hypot(pivot, next_link)
        step = now - sin_before * link * path_before - (sin * along + cos_before * cos * link) * path
        path_before, path = path, divide(step, scale)
        cos_before, cos, sin_before, sin = cos, divide(pivot, scale), sin, divide(next_link, scale)
        found = found + cos * left * path
        left = -sin * left
        before, now, link = now, divide(after, next_link), next_link
        if (np.abs(left) <= goal).all():
            break
    return found


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix, which has ``size`` rows and no negative
    eigenvalue, with the columns of an array. Ends when all residuals have come down to
    the rounding errors of a product in double precision.
    """
    rounding = 4 * np.sqrt(size) * np.finfo(float).eps
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((size, wanted)))[0]
    image = product(space)
    best, stalled = np.inf, 0
    while True:
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        turn = turn[:, ::-1]
        pairs, ritz = values[::-1][:wanted], space @ turn[:, :wanted]
        residuals = image @ turn[:, :wanted] - ritz * pairs
        errors = np.linalg.norm(residuals, axis=0)
        open_pairs = np.flatnonzero(errors > rounding * pairs[0])
        # Near the level of rounding errors, residuals can stop falling just above the goal.
        stalled = 0 if errors.max() < best / 2 else stalled + 1
        best = min(best, errors.max())
        if not len(open_pairs) or space.shape[1] == size or (stalled > 2 and best <= 100 * rounding * pairs[0]):
            return pairs, ritz
        if space.shape[1] + len(open_pairs) > max(SPACE * wanted, 2 * wanted + len(open_pairs)):
            space, image = space @ turn[:, : 2 * wanted], image @ turn[:, : 2 * wanted]

        def outside(vectors: np.ndarray) -> np.ndarray:
            return vectors - ritz @ (ritz.T @ vectors)

        def shifted(vectors: np.ndarray) -> np.ndarray:
            vectors = outside(vectors)
            return outside(product(vectors) - vectors * pairs[open_pairs])

        more = minres(shifted, -outside(residuals[:, open_pairs]))[:, : size - space.shape[1]]
        for _ in range(3):
            more = np.linalg.qr(more - space @ (space.T @ more))[0]
        space, image = np.hstack([space, more]), np.hstack([image, product(more)])
