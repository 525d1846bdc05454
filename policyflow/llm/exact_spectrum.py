"""Eigenvalues and eigenvectors of a positive semidefinite matrix of whole numbers, from its exact polynomial.

The characteristic polynomial has whole coefficients.  It is computed modulo
many primes, one small Hessenberg reduction each, and put together by the
Chinese remainder theorem.  All of its roots are real, so the sign changes of
the polynomial moved by t count exactly how many lie above t.  That isolates
the largest roots and narrows them down to any precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

Matrix = list[list[int]]


def _is_prime(n: int) -> bool:
    """Whether an odd n below 2**32 is prime (Miller-Rabin; the bases 2, 7 and 61 are exact there)."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes() -> Iterator[int]:
    """Primes below 2**31, the largest first; products of two remainders fit into 64 bits."""
    return (n for n in range(2**31 - 1, 2**30, -2) if _is_prime(n))


def enough_primes(matrix: Matrix) -> list[int]:
    """Primes whose product exceeds twice any coefficient of the characteristic polynomial.

    Of a positive semidefinite matrix no coefficient exceeds the product of all 1 + m[i][i].
    """
    bound, product, chosen = 2, 1, []
    for i, row in enumerate(matrix):
        bound *= 1 + row[i]
    source = primes()
    while product <= bound:
        chosen.append(next(source))
        product *= chosen[-1]
    return chosen


def _inverses(values: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(values, p)], dtype=np.int64)


def polynomials(matrix: Matrix, chosen: list[int]) -> np.ndarray:
    """The characteristic polynomial modulo each prime, lowest power first (one row a prime).

    All primes are reduced together: similarity transforms bring the matrix to
    Hessenberg form, and a recurrence over its leading blocks gives the polynomial.
    """
    d, p = len(matrix), np.array(chosen, dtype=np.int64)
    h = np.array([[[v % q for v in row] for row in matrix] for q in chosen], dtype=np.int64)
    every, q2, q3 = np.arange(len(p)), p[:, None], p[:, None, None]
    for k in range(1, d - 1):
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        rows = h[every, pivot].copy()
        h[every, pivot], h[:, k] = h[:, k].copy(), rows
        columns = h[every, :, pivot].copy()
        h[every, :, pivot], h[:, :, k] = h[:, :, k].copy(), columns
        factor = h[:, k + 1:, k - 1] * _inverses(h[:, k, k - 1], p)[:, None] % q2
        h[:, k + 1:] = (h[:, k + 1:] - factor[:, :, None] * h[:, None, k] % q3) % q3
        added = np.zeros((len(p), d), dtype=np.int64)
        for i in range(factor.shape[1]):
            added = (added + h[:, :, k + 1 + i] * factor[:, i, None]) % q2
        h[:, :, k] = (h[:, :, k] + added) % q2
    block = np.zeros((d + 1, len(p), d + 1), dtype=np.int64)  # of the leading blocks, by size
    block[0, :, 0] = 1
    for k in range(1, d + 1):
        block[k, :, 1:] = block[k - 1, :, :-1]
        block[k] = (block[k] - h[:, k - 1, k - 1, None] * block[k - 1]) % q2
        chain = np.ones(len(p), dtype=np.int64)
        for i in range(k - 1, 0, -1):
            chain = chain * h[:, i, i - 1] % p
            block[k] = (block[k] - (chain * h[:, i - 1, k - 1] % p)[:, None] * block[i - 1]) % q2
    return block[d]


def combine(images: list[list[int]], chosen: list[int]) -> list[int]:
    """Whole coefficients from their remainders modulo each prime (Chinese remaindering)."""
    total = math.prod(chosen)
    weights = [(total // p) * pow(total // p, -1, p) for p in chosen]
    found = [sum(w * row[i] for w, row in zip(weights, images)) % total for i in range(len(images[0]))]
    return [c - total if 2 * c > total else c for c in found]


def _roots_above(coefficients: list[int], at: int, scale: int) -> int:
    """How many roots of a polynomial with only real roots exceed at / 2**scale."""
    d = len(coefficients) - 1
    moved = [c << scale * (d - i) for i, c in enumerate(coefficients)]  # roots times 2**scale
    for i in range(d):
        for k in range(d - 1, i - 1, -1):
            moved[k] += at * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(coefficients: list[int], at: int, scale: int) -> int:
    value, d = 0, len(coefficients) - 1
    for i in range(d, -1, -1):
        value = value * at + (coefficients[i] << scale * (d - i))
    return (value > 0) - (value < 0)


def largest_roots(coefficients: list[int], most: int, bits: int = 100) -> list[tuple[int, int, int]]:
    """Up to `most` positive roots as (numerator, scale, times), the largest first.

    A root is numerator / 2**scale, exact to `bits` binary digits; `times` roots
    coincide to that precision.  The polynomial has whole coefficients, no
    negative and no complex roots.
    """
    top = 1 + abs(coefficients[-2]) if len(coefficients) > 1 else 1  # more than the sum of all roots
    # Intervals (low, high] with the number of roots above each end; the upper ones first.
    open_, out, found = [(0, top, 0, _roots_above(coefficients, 0, 0), 0)], [], 0
    while open_ and found < most:
        low, high, scale, above_low, above_high = open_.pop()
        if above_low == above_high:
            continue
        if (high - low) << bits <= high:
            out.append((high, scale, above_low - above_high))
            found += above_low - above_high
            continue
        if high - low == 1:
            low, high, scale = 2 * low, 2 * high, scale + 1
        middle = (low + high) // 2
        if above_low - above_high == 1:  # one root: the sign tells its side
            sign = _sign(coefficients, middle, scale)
            above = above_high if sign in (0, (-1) ** above_high) else above_low
        else:
            above = _roots_above(coefficients, middle, scale)
        open_.append((low, middle, scale, above_low, above))
        open_.append((middle, high, scale, above, above_high))
    return out


def eigenvectors(matrix: Matrix, roots: list[tuple[int, int, int]], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (rows) for `roots`, by inverse iteration on each null space.

    Each step solves in double precision, but takes the remaining error from the
    exact matrix, so neighbouring eigenvalues do not blur their vectors.
    """
    d, bits = len(matrix), 160
    exact = np.array(matrix, dtype=object)
    size = max(sum(row[i] for i, row in enumerate(matrix)), 1)
    plain = np.array([[v / size for v in row] for row in matrix])
    values, vectors = [], []
    draw = np.random.default_rng(5)
    for top, scale, times in roots:
        value = top / (size << scale)
        group: list[np.ndarray] = []
        for _ in range(min(times, most - len(vectors))):
            v = draw.normal(size=d)
            moved = plain - (value * (1 + 1e-13) + 1e-300) * np.eye(d)
            for _ in range(4):
                for other in group:
                    v -= (v @ other) * other
                try:
                    v = np.linalg.solve(moved, v)
                except np.linalg.LinAlgError:
                    v = np.linalg.lstsq(moved, v, rcond=None)[0]
                v /= np.linalg.norm(v)
            for other in group:
                v -= (v @ other) * other
            v /= np.linalg.norm(v)
            if times == 1:
                v = _refined(exact, plain, top, scale, size, value, v, bits)
            group.append(v)
            vectors.append(v)
            values.append(value * size)
    return np.array(values), np.array(vectors).reshape(-1, d)


def _refined(exact: np.ndarray, plain: np.ndarray, top: int, scale: int, size: int, value: float,
             v: np.ndarray, bits: int) -> np.ndarray:
    """Correct a unit eigenvector by its exact error until a step changes nothing."""
    d = len(v)
    bordered = np.zeros((d + 1, d + 1))
    bordered[:d, :d] = plain - value * np.eye(d)
    bordered[:d, d], bordered[d, :d] = v, v
    fixed = np.array([int(x * 2.0**60) << bits - 60 for x in v], dtype=object)
    for _ in range(6):
        error = (exact.dot(fixed) << scale) - top * fixed
        error = np.array([e / (size << scale + bits) for e in error])
        step = np.linalg.solve(bordered, np.append(-error, 0.0))[:d]
        fixed = fixed + np.array([int(x * 2.0**100) << bits - 100 for x in step], dtype=object)
        if np.abs(step).max() < 1e-18:
            break
    out = np.array([x / (1 << bits) for x in fixed])
    return out / np.linalg.norm(out)
