"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of ``A - shift * I`` maps eigenvalues of ``A`` above the shift to 1 and the rest to -1,
which gives the projector onto an invariant subspace. ``A`` is restricted to that subspace and to its complement, and
both blocks are split recursively. Only QR factorisations and matrix products are needed.
"""

import math
from collections.abc import Iterator

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# Six iterations suffice for any matrix that is nonsingular in double precision. This limit stops singular inputs.
_MAX_ITERATIONS = 12
_MAX_SHIFTS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley (QDWH) iteration."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    for _ in range(_MAX_ITERATIONS):
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)])).Q
        previous = factor
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        lower_bound = min(
            lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2), 1.0
        )
        if 1 - lower_bound <= 10 * EPSILON and np.linalg.norm(
            factor - previous
        ) <= math.cbrt(EPSILON):
            break
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights that map singular values in ``[lower_bound, 1]`` closest to 1 in one iteration."""
    gamma = math.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = math.sqrt(1 + gamma)
    a = (
        root
        + math.sqrt(8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root))
        / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Subspaces that contain none of them are not split. Each eigenvector's sign is chosen so that its largest-magnitude
    entry is positive.
    """
    size = len(matrix)
    tolerance = 10 * EPSILON * math.sqrt(size) * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    eigenvalues, eigenvectors = np.zeros(0), np.zeros((size, 0))
    stack = [(matrix, np.eye(size))]
    while stack and len(eigenvalues) < k:
        block, basis = stack.pop()
        if np.linalg.norm(block - np.diag(np.diag(block))) <= tolerance:
            eigenvalues, eigenvectors = np.append(
                eigenvalues, np.diag(block)
            ), np.hstack([eigenvectors, basis])
            continue
        for subspace in reversed(_split(block, tolerance, rng)):
            restricted = subspace.T @ block @ subspace
            stack.append(((restricted + restricted.T) / 2, basis @ subspace))
    top_indices = np.argsort(-eigenvalues, kind="stable")[:k]
    signs = [
        np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[top_indices]
    ]
    return eigenvalues[top_indices], eigenvectors[:, top_indices] * signs


def _split(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces for the eigenvalues above and below a shift."""
    identity = np.eye(len(block))
    # Centre the spectrum first so that shifts stay numerically distinct within a tight cluster of large eigenvalues.
    centred = block - np.trace(block) / len(block) * identity
    for shift in _candidate_shifts(centred, rng):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < len(block) or np.linalg.norm(
            projector @ projector - projector
        ) > math.sqrt(EPSILON):
            continue
        basis = rng.standard_normal((len(block), rank))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
        upper_basis = basis[:, :rank]
        lower_basis = basis[:, rank:]
        if np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tolerance:
            return upper_basis, lower_basis
    raise np.linalg.LinAlgError("no shift splits the spectrum")


def _candidate_shifts(centred: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the diagonal's median, which roughly bisects the spectrum, then random shifts in case it is an eigenvalue."""
    yield float(np.median(np.diag(centred)))
    yield from rng.uniform(-1, 1, _MAX_SHIFTS) * np.linalg.norm(centred) / len(centred)
