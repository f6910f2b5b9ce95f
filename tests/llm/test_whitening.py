from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm.spectral import leading_eigenpairs, polar_factor
from ledgerline.llm.whitening import fit_whitening, moments, usable_vectors, whiten

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def symmetric(values, seed: int) -> np.ndarray:
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize(
    "values",
    [[3], [1, 2], [5, 5, 5], [0, 0, 0, 0], [1, 2, 3, 4, 5], [7] * 10 + [2] * 20 + [0] * 5, [1, 1e-6, 1e-12, 0], np.arange(90) ** 2, [-3, -1, 0, 1, 3]],
)
def test_eigenpairs_match_a_plain_solver(values):
    matrix = symmetric(np.array(values, float), len(values))
    matrix = (matrix + matrix.T) / 2
    scale = max(np.abs(matrix).max(), 1)
    for wanted in (1, 3, len(values)):
        found, vectors = leading_eigenpairs(matrix, wanted)
        assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:wanted], atol=1e-13 * scale * len(values))
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * scale * len(values))
        assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-13)


def test_polar_factor_is_orthogonal_and_leaves_a_symmetric_part():
    matrix = np.random.default_rng(5).standard_normal((20, 20))
    factor = polar_factor(matrix)
    rest = factor.T @ matrix
    assert np.allclose(factor.T @ factor, np.eye(20), atol=1e-13)
    assert np.allclose(rest, rest.T, atol=1e-12) and np.linalg.eigvalsh(rest).min() > 0


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    points = draw.standard_normal((400, 12)) @ draw.standard_normal((12, 12)) + 1000
    rows = [(i, [float(np.float32(x)) for x in p], "taken") for i, p in enumerate(points)]
    odd = [None, [], [1.0, 2.0], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    return spark.createDataFrame([*rows, rows[0], (None, rows[1][1], None), *((1000 + i, v, None) for i, v in enumerate(odd))], SCHEMA).repartition(5)


def test_whitened_vectors_match_numpy(vectors):
    usable = usable_vectors(vectors, "embedding")
    fitted = fit_whitening(usable, components=5)
    rows = whiten(usable, fitted).collect()
    assert len(rows) == 402
    points = np.array([r.embedding for r in rows])
    placed = np.array([r.whitened for r in rows])
    values, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    want = (points - points.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(placed), np.abs(want), atol=1e-8)
    assert np.allclose(fitted.explained, values[::-1][:5] / values.sum())
    again = moments(whiten(usable, fitted), "whitened")
    assert np.allclose(again.covariance, np.eye(5), atol=1e-9)


def test_sums_of_whole_numbers_are_exact(spark):
    rows = [([2**40 + i, -i],) for i in range(1000)]
    found = moments(spark.createDataFrame(rows, "v array<bigint>"), "v")
    assert found.count == 1000 and found.sums.tolist() == [1000 * 2**40 + 499_500, -499_500]


def test_equal_single_and_missing_vectors(spark, vectors):
    for rows in ([(1, [1.0, 2.0], None)] * 3, [(1, [4.0], None)]):
        same = usable_vectors(spark.createDataFrame(rows, SCHEMA), "embedding")
        assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * len(rows)
    none = usable_vectors(vectors.where("vec_id >= 1003"), "embedding")
    assert whiten(none, fit_whitening(none)).collect() == []
