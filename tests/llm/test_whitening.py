"""Whitening against numpy's eigenvectors and exact whole-number sums."""

import math

import numpy as np
import pytest

from eventstrata.llm.spectrum import leading_eigenpairs
from eventstrata.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def symmetric(values, rng):
    basis = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize(
    "values",
    [np.arange(1.0, 65), np.ones(20), [5, 5, 5, 3, 3, 1e-9, 0, 0], [1e8, 1, 1 - 1e-12, 1e-3], [2.0], [3, -4, 2], np.geomspace(1, 1e-14, 40),
     np.repeat([7.0, 2.0], 15) + np.arange(30) * 1e-13, [0.0, 0.0]],
)
def test_eigenpairs(values):
    rng = np.random.default_rng(len(values))
    for _ in range(5):
        matrix = symmetric(np.asarray(values, float), rng)
        matrix = (matrix + matrix.T) / 2
        expected = np.linalg.eigvalsh(matrix)[::-1]
        norm = np.abs(expected).max()
        found, vectors = leading_eigenpairs(matrix, 32)
        assert len(found) >= np.count_nonzero(expected[:32] > 1e-11 * norm)
        assert np.allclose(found, expected[: len(found)], rtol=0, atol=1e-12 * norm)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * norm)


def test_diagonal_matrices():
    for matrix in (np.eye(5), np.diag([3.0, 0, 1]), np.zeros((3, 3)), np.diag([1.0, 2, 2, 0, 9])):
        found, _ = leading_eigenpairs(matrix, 4)
        expected = np.sort(np.diag(matrix))[::-1][:4]
        assert np.allclose(found, expected[expected > 0])


def test_components_of_odd_rows(spark):
    rng = np.random.default_rng(2)
    spread = rng.standard_normal((6, 6))
    rows = [(i, (rng.standard_normal(6) @ spread + 3).tolist()) for i in range(500)] + [(i, [0.5] * 6) for i in range(500, 700)]
    rows += [(None, [1.0] * 6), (700, [1.0, 2.0]), (1, rows[1][1])]
    unfit = [(701, None), (702, [None] * 6), (703, [math.nan] * 6), (704, [math.inf] + [0.0] * 5)]
    table = spark.createDataFrame([(i, v, 4, "x") for i, v in rows + unfit], SCHEMA)
    got = whitened_components(table.repartition(5)).collect()

    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] + [1_000_000] * (6 - len(v)) for _, v in rows])
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == n * 6 and not {701, 702, 703, 704} & {r.vec_id for r in got}
    deviation = {i: int(d) for (i, _), d in zip(rows, ((n * x - sums) ** 2).sum(axis=1))}
    place = {i: at for at, (i, _) in enumerate(rows)}
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert abs(r.whitened * signs[r.component] - expected[place[r.vec_id], r.component - 1]) < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None, 1, "x")], [(1, [1.0, 2.0], 1, "x")] * 3, [(1, [], 1, "x")]):
        assert whitened_components(spark.createDataFrame(rows, SCHEMA)).count() == 0
