"""Leading eigenpairs of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared side diagonal of a matrix with the same eigenvalues, by Householder reflections."""
    rest, diagonal, side = matrix.astype(float), [], []
    while len(rest) > 2:
        diagonal.append(float(rest[0, 0]))
        mirror = rest[1:, 0].copy()
        length = float(np.linalg.norm(mirror))
        side.append(length**2)
        mirror[0] += np.copysign(length, mirror[0])
        rest = rest[1:, 1:]
        square = float(mirror @ mirror)
        if square:
            moved = rest @ mirror * (2 / square)
            moved -= mirror * (float(mirror @ moved) / square)
            rest = rest - np.outer(mirror, moved) - np.outer(moved, mirror)
    diagonal += np.diag(rest).tolist()
    return diagonal, side + [x * x for x in np.diag(rest, 1).tolist()]


def count_above(diagonal: list[float], side: list[float], shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are greater than ``shift``.

    By Sylvester's law of inertia they are as many as the positive pivots in
    the LDLᵀ factorisation of the shifted matrix.
    """
    pivot, above = 1.0, 0
    for entry, square in zip(diagonal, [0.0, *side]):
        pivot = entry - shift - square / pivot
        if pivot == 0:
            pivot = -1e-290
        above += pivot > 0
    return above


def _refined(matrix: np.ndarray, value: float, found: np.ndarray, number: int) -> tuple[float, np.ndarray]:
    """An eigenpair near ``value`` by Rayleigh quotient iteration, at right angles to those ``found``."""
    one = np.eye(len(matrix))
    scale = np.abs(matrix).sum(axis=1).max()
    vector = np.random.default_rng(number).normal(size=len(matrix))
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - value * one, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 4e-16 * scale) * one, vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if turn < 2:  # first towards the slice's own vector, with a fixed shift
            continue
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-14 * scale:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues, falling, and their unit vectors as rows.

    Bisection by counts narrows a slice of the spectrum down to the next
    eigenvalue, iteration finds it to full precision, and counts on both of
    its sides certify its number; if they don't, the slice is narrowed
    further.  Equal eigenvalues get orthogonal vectors.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue lies beyond it
    if not scale:
        return np.zeros(min(most, size)), np.eye(size)[:most]
    shape = tridiagonal(matrix)
    margin = 1e-13 * size * scale
    values, vectors = np.zeros(0), np.zeros((0, size))
    for number in range(1, min(most, size) + 1):
        # Eigenvalue ``number`` lies between low and high; with one above high less than
        # above low, it is the only one there.
        low, high = -1.01 * scale, (values[-1] if len(values) else scale) + margin
        above_low, above_high = size, count_above(*shape, high)
        while True:
            while high - low > margin and above_low - above_high > 1:
                low, high, above_low, above_high = _halved(shape, low, high, above_low, above_high, number)
            value, vector = _refined(matrix, (low + high) / 2, vectors, number)
            if count_above(*shape, value + margin) < number <= count_above(*shape, value - margin):
                break
            if high - low <= margin:
                raise ArithmeticError(f"eigenvalue {number} could not be certified")
            low, high, above_low, above_high = _halved(shape, low, high, above_low, above_high, number)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _halved(shape: tuple, low: float, high: float, above_low: int, above_high: int, number: int) -> tuple:
    """The half of a slice that holds eigenvalue ``number``, with the counts at its ends."""
    middle = (low + high) / 2
    above = count_above(*shape, middle)
    return (middle, high, above, above_high) if above >= number else (low, middle, above_low, above)
