import math

import numpy as np
import pytest

from policyflow.llm import exact_spectrum, whitening


def spectrum(matrix, most=16):
    chosen = exact_spectrum.enough_primes(matrix)
    polynomial = exact_spectrum.combine(exact_spectrum.polynomials(matrix, chosen).tolist(), chosen)
    roots = exact_spectrum.largest_roots(polynomial, most)
    return polynomial, roots, *exact_spectrum.eigenvectors(matrix, roots, most)


def test_polynomial_and_repeated_roots():
    polynomial, roots, values, vectors = spectrum([[2, 0, 0, 0], [0, 2, 0, 0], [0, 0, 0, 0], [0, 0, 0, 5]])
    assert polynomial == [0, -20, 24, -9, 1]
    assert [(top / 2**scale, times) for top, scale, times in roots] == [(5, 1), (2, 2)]
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-14)
    assert np.allclose(values, [5, 2, 2])


def test_close_eigenvalues_keep_their_vectors():
    # Two variances that differ by one part in 10**12, turned by an exact angle (3-4-5).
    big = 25 * 10**12
    a, b = big, big + 25
    matrix = [[(9 * a + 16 * b) // 25, 12 * (a - b) // 25], [12 * (a - b) // 25, (16 * a + 9 * b) // 25]]
    _, _, values, vectors = spectrum(matrix)
    assert np.abs(np.abs(vectors) - [[0.8, 0.6], [0.6, 0.8]]).max() < 1e-12


def by_numpy(rows, steps=64):
    """Whitened values up to sign, from whole vectors at once."""
    x = np.floor(np.array(rows, dtype=float) * steps)
    fit = np.unique(x, axis=0)
    centre = x - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    keep = np.argsort(-values)[:16]
    n = len(fit)
    dev = [sum(int(n * a - s) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
    return n, dev, np.abs(centre @ vectors[:, keep] / np.sqrt(values[keep])), values[keep] / values.sum()


def test_as_by_numpy(table):
    draw = np.random.default_rng(3)
    rows = (draw.normal(size=(300, 20)) * np.linspace(0.2, 3, 20)).astype(np.float32).astype(float).tolist()
    rows += [rows[0]] * 200  # one vector many times
    got = whitening.whiten(table([(i, r, 1) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, x int"))
    got = sorted(got.collect(), key=lambda r: r.vec_id)
    n, dev, white, shares = by_numpy(rows)
    assert [r.n for r in got] == [n] * len(rows) and [int(r.deviation) for r in got] == dev
    assert np.allclose(np.abs([r.whitened for r in got]), white, atol=1e-9)
    assert np.allclose(got[0].explained, shares) and got[0].identity_error < 1e-10


def test_odd_vectors(table):
    schema = "vec_id long, embedding array<double>"
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [2.0, 1.0]), (3, None), (4, [math.nan, 1.0]), (5, [None, 1.0]),
            (6, [math.inf, 1.0]), (7, [1e300, 0.0]), (8, []), (9, [1.0, 2.0, 3.0])]
    got = whitening.whiten(table(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n, len(r.whitened)) for r in got) == [(0, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert [abs(r.whitened[0]) for r in got] == pytest.approx([1, 1, 1])
    assert [list(r.whitened) for r in whitening.whiten(table(rows[:2], schema)).collect()] == [[], []]
    assert whitening.whiten(table(rows[3:7], schema)).count() == 0


def test_large_entries_stay_exact(table):
    rows = [(i, [float(i * 10**12), float(i * i), 1.0]) for i in range(5)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(
        table(rows, "vec_id long, embedding array<double>"), steps=1).collect()}
    assert got == {i: (5 * i - 10) ** 2 * 10**24 + (5 * i * i - 30) ** 2 for i in range(5)}
