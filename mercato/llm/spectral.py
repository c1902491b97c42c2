"""Leading components of a symmetric matrix by spectral divide and conquer.

The polar factor of ``A - sI`` has eigenvalue 1 where those of A lie above s and
-1 where they lie below, so it yields the projector onto everything above s.
That splits the matrix in two smaller ones, over and over, down to single
components.  Polar factors come from the dynamically weighted Halley iteration
in its form with QR factors, which needs no inverse.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Where to split, in standard deviations of the eigenvalues from their mean; later ones serve if an
#: eigenvalue lies right on the cut.
CUTS = (0.0, 0.13, -0.13, 0.31, -0.31, 0.57, -0.57, 0.83, -0.83)


def polar_factor(a: np.ndarray, max_steps: int = 30) -> np.ndarray:
    """The orthogonal factor of a square matrix (for a symmetric one: its matrix sign)."""
    size = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the least singular value is enough; a smaller one costs a step or two.
    lowest = EPS
    for _ in range(max_steps):
        d = np.cbrt(4 * (1 - lowest**2) / lowest**4)
        root = np.sqrt(1 + d)
        f = root + np.sqrt(8 - 4 * d + 8 * (2 - lowest**2) / (lowest**2 * root)) / 2
        g = (f - 1) ** 2 / 4
        h = f + g - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(h) * x, np.eye(size)]))
        last, x = x, g / h * x + (f - g / h) / np.sqrt(h) * q[:size] @ q[size:].T
        lowest = min(1.0, lowest * (f + g * lowest**2) / (1 + h * lowest**2))
        if np.linalg.norm(x - last) <= np.cbrt(EPS) and 1 - lowest < 10 * EPS:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """An orthonormal basis whose first columns span everything above a cut, and how many they are.

    None if all eigenvalues are equal as far as numbers of this size can tell.
    """
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * size * EPS * scale:
        return None
    for cut in CUTS:
        above = (np.eye(size) + polar_factor(a - (mean + cut * spread) * np.eye(size))) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            draw = np.random.default_rng(size).standard_normal((size, rank))
            draw, _ = np.linalg.qr(above @ draw)
            return np.linalg.qr(above @ draw, mode="complete")[0], rank
    raise ArithmeticError("no cut parts the eigenvalues of this matrix; is it symmetric and finite?")


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Parts that can't hold any of these are not split further.  Each vector's
    largest entry is positive.  Equal eigenvalues get some orthonormal basis.
    """
    scale = np.linalg.norm(matrix)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    parts = [(matrix, np.eye(len(matrix)))]
    while parts and len(values) < wanted:
        a, basis = parts.pop()
        cut = _split(a, scale) if len(a) > 1 else None
        if cut is None:
            values += list(np.diag(a))
            vectors += list(basis.T)
            continue
        turned, rank = cut
        for own in (turned[:, rank:], turned[:, :rank]):
            part = own.T @ a @ own
            parts.append(((part + part.T) / 2, basis @ own))
    order = np.argsort(-np.array(values), kind="stable")[:wanted]
    rows = np.array(vectors)[order].reshape(-1, len(matrix))
    signs = np.sign(rows[np.arange(len(rows)), np.abs(rows).argmax(axis=1)])
    return np.array(values)[order], rows * signs[:, None]
