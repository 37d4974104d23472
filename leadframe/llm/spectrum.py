"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The signs of the pivots of an LDLᵀ factorisation tell how many eigenvalues lie above a shift.
Halving with these counts leaves each wanted eigenvalue alone in an interval; from there
Rayleigh quotient iteration converges cubically, and two more counts confirm its number.
"""

from __future__ import annotations

import numpy as np

# Least size of a single pivot against the largest entry; below it a pair is factored at once.
_SINGLE_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of the symmetric ``matrix`` that are greater than ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        largest, best = sizes.max(), int(np.diag(sizes).argmax())
        if largest == 0:
            break
        if sizes[best, best] >= _SINGLE_PIVOT * largest:
            pivot = [best]
            above += int(rest[best, best] > 0)
        else:  # such a pair has one eigenvalue of each sign
            pivot = [int(i) for i in np.unravel_index(sizes.argmax(), sizes.shape)]
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def _refine(matrix: np.ndarray, low: float, high: float, found: np.ndarray, error: float) -> tuple[float, np.ndarray]:
    """An eigenpair near the interval, at right angles to the ``found`` vectors."""
    shift, value = (low + high) / 2, np.nan
    vector = np.random.default_rng(len(found.T)).normal(size=len(matrix))
    for _ in range(30):
        vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += error
            continue
        vector /= np.linalg.norm(vector)
        vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - value * vector) <= error:
            break
        if low <= value <= high:
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that are zero up to rounding are left out, so there may be fewer. Equal ones
    get any vectors at right angles.
    """
    bound = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    error = bound * max(1, len(matrix)) * np.finfo(float).eps
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(most, count_above(matrix, error)) + 1 if bound else 1):
        low, high = error, bound + error
        above_low, above_high = count_above(matrix, low), 0
        while True:
            alone = above_low == number and above_high == number - 1
            narrow = high - low <= 4 * error
            if alone or narrow:
                value, vector = _refine(matrix, low, high, vectors, error)
                if narrow or count_above(matrix, value + 2 * error) < number <= count_above(matrix, value - 2 * error):
                    break
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
