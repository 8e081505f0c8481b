import math

import numpy as np
import pytest

from playmart.llm.whitening import fit_whitening, leading_components, whiten

SCHEMA = "vec_id long, embedding array<double>, component string, n string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0, 0.5], [2.0, 2.0, 1.0, 1.0, 1.0], [1.0] * 6, [0.0] * 3, [1e6, 1.0, 1e-6, 0.0], [5.0]])
def test_components_match_a_direct_solution(values):
    n = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    matrix = (turn * np.array(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 3)
    size = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True)[:3], atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * size)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((700, 12)) * np.linspace(3, 0.2, 12) + 5000).tolist()
    vectors[7] = [1e6] + vectors[7][1:]  # far out, but finite
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0, 2.0]]
    frame = _frame(spark, vectors + odd).repartition(5)
    fitted = fit_whitening(frame)
    rows = whiten(frame, fitted).collect()
    assert len(rows) == 700 * 8 and {r["n"] for r in rows} == {700}

    steps = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    sums = [sum(column) for column in zip(*steps, strict=True)]
    exact = np.array(steps, float) - np.array(sums) / 700
    covariance = exact.T @ exact / 700
    values, directions = np.linalg.eigh(covariance)
    want = exact @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.zeros((700, 8))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum((700 * x - s) ** 2 for x, s in zip(steps[r["vec_id"]], sums, strict=True))
        assert math.isclose(r["explained"], values[::-1][r["component"] - 1] / np.trace(covariance), rel_tol=1e-9)
        assert r["identity_error"] < 1e-9
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-7)
    assert np.abs(got.T @ got / 700 - np.eye(8)).max() < 1e-9


def test_vectors_that_do_not_vary_or_do_not_exist(spark):
    same = _frame(spark, [[1.0, 2.0]] * 3)
    rows = whiten(same, fit_whitening(same)).collect()
    assert len(rows) == 6 and {(r["whitened"], r["explained"], r["deviation"], r["identity_error"]) for r in rows} == {(None, 0.0, 0, 0.0)}
    for nothing in (_frame(spark, []), _frame(spark, [None, []]), _frame(spark, [[math.nan]])):
        assert fit_whitening(nothing) is None and whiten(nothing, None).count() == 0


def test_more_rows_than_64_bits_hold(spark):
    """Distances beyond a long stay exact."""
    frame = _frame(spark, [[3e14, 0.0], [-3e14, 1.0], [0.0, 2.0]])
    rows = {r["vec_id"]: r["deviation"] for r in whiten(frame, fit_whitening(frame)).collect()}
    steps = [[math.floor(1024 * c) + 100_000 for c in v] for v in ([3e14, 0.0], [-3e14, 1.0], [0.0, 2.0])]
    sums = [sum(c) for c in zip(*steps, strict=True)]
    assert rows == {i: sum((3 * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for i, v in enumerate(steps)}
