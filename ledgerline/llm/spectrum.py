"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

A symmetric factorisation LDL' of ``matrix - shift`` has as many positive
values in D as the matrix has eigenvalues above the shift.  Such counts
isolate each eigenvalue; Rayleigh quotient iteration then finds it and its
vector, and two more counts certify its number.  The matrices here are as
large as a vector is long, whatever the number of vectors.
"""

from __future__ import annotations

import math

import numpy as np

#: A diagonal pivot is taken if it reaches this share of the largest entry beside the diagonal.
PIVOT_SHARE = (1 + math.sqrt(17)) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        beside = np.abs(np.tril(rest, -1))
        at = int(diagonal.argmax())
        row, column = np.unravel_index(int(beside.argmax()), beside.shape)
        if diagonal[at] >= PIVOT_SHARE * beside[row, column]:
            if diagonal[at] == 0:
                return above
            taken = [at]
            above += int(rest[at, at] > 0)
        else:
            # A block of two with a small diagonal has one positive and one negative eigenvalue.
            taken = [column, row]
            above += 1
        left = np.delete(np.arange(len(rest)), taken)
        sides = rest[np.ix_(left, taken)]
        rest = rest[np.ix_(left, left)] - sides @ np.linalg.solve(rest[np.ix_(taken, taken)], sides.T)
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    size = len(matrix)
    radius = np.abs(matrix).sum(axis=1).max(initial=0.0)
    width = 8 * size * np.finfo(float).eps * (radius or 1.0)
    counts = {-radius - width: size, radius + width: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(matrix, shift)
        return counts[shift]

    values, vectors = np.empty(0), np.empty((size, 0))
    for number in range(1, min(count, size) + 1):
        low = max(shift for shift, n in counts.items() if n >= number)
        high = min(shift for shift, n in counts.items() if n < number)
        while True:
            middle = (low + high) / 2
            narrow = high - low <= width
            if narrow or (above(low) == number and above(high) == number - 1):
                value, vector = _refined(matrix, middle, vectors, width)
                certain = above(value + width) < number <= above(value - width)
                if certain or narrow:
                    break
            if above(middle) >= number:
                low = middle
            else:
                high = middle
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def _refined(matrix: np.ndarray, value: float, found: np.ndarray, width: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvalue nearest to ``value``, across from the vectors found."""
    vector = np.cos(np.arange(1.0, len(matrix) + 1) ** 2)

    def across(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - found @ (found.T @ x)
        return x / np.linalg.norm(x)

    vector = across(vector)
    for step in range(30):
        try:
            vector = across(np.linalg.solve(matrix - value * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:  # the value is an eigenvalue to the last bit
            vector = across(np.linalg.solve(matrix - (value + width) * np.eye(len(matrix)), vector))
        quotient = float(vector @ matrix @ vector)
        done = np.linalg.norm(matrix @ vector - quotient * vector) <= width / 4
        if step >= 2:  # the first steps stay at the given value and settle on the nearest vector
            value = quotient
            if done:
                break
    return quotient, vector
