"""Whitening against a dense eigendecomposition and exact integer sums."""

import math

import numpy as np
import pytest

from ringtally.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("spread", [1.0, 30.0])
def test_against_dense_eigenvectors(spark, spread):
    rng = np.random.default_rng(5)
    raw = rng.normal(size=(700, 50)).astype(np.float32)
    raw[:, 0] *= spread
    rows = [(i % 690, [float(c) for c in v]) for i, v in enumerate(raw)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [-math.inf]), (None, rows[3][1]), (904, []), (905, [0.5])]
    got = whitening.whiten(spark, frame(spark, rows + odd), scale=1024, offset=100_000).collect()
    kept = rows + [(None, rows[3][1]), (904, []), (905, [0.5])]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v + [0.0] * (50 - len(v))] for _, v in kept])
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = (x - x.mean(0)) @ axes / np.sqrt(values)
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.deviation) for r in got) == sorted((-1 if i is None else i, d) for (i, _), d in zip(kept, deviation) for _ in range(8))
    for k in range(8):
        mine = sorted((-1 if r.vec_id is None else r.vec_id, round(abs(r.whitened), 6)) for r in got if r.component == k + 1)
        assert np.allclose([v for _, v in mine], [v for _, v in sorted(
            (-1 if i is None else i, round(abs(w), 6)) for (i, _), w in zip(kept, want[:, k]))], atol=1e-5)
        assert math.isclose(next(r.explained for r in got if r.component == k + 1),
                            values[k] / np.trace(np.cov(x.T, bias=True)), rel_tol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_close_eigenvalues_are_told_apart():
    """Eigenvectors to double precision where neighbours differ by a thousandth."""
    rng = np.random.default_rng(6)
    basis = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    spectrum = np.concatenate([[5.0], 2 - np.arange(9) / 1000, np.linspace(1.7, 0, 190)])
    matrix = basis * spectrum @ basis.T
    passes = []
    values, axes = whitening.principal_axes(lambda b: (passes.append(1), matrix @ b)[1:], 200, 8)
    assert np.allclose(values, spectrum[:8], rtol=1e-12) and len(passes) < 150
    assert np.abs(np.abs(np.sum(axes * basis[:, :8], 0)) - 1).max() < 1e-12


def test_large_entries_stay_exact(spark):
    rows = [(i, [float(i * 10 ** 9), float(i % 3)]) for i in range(5)]
    got = whitening.whiten(spark, frame(spark, rows), scale=1024).collect()
    x = [[int(1024 * c) for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    assert {(r.vec_id, int(r.deviation)) for r in got} == {
        (i, sum((5 * a - s) ** 2 for a, s in zip(v, sums))) for i, v in enumerate(x)}
    with pytest.raises(Exception, match="too large for fixed point"):
        whitening.whiten(spark, frame(spark, [(1, [1e30]), (2, [0.0])])).collect()


def test_no_variance_gives_no_component(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [2.0, 3.0])], [(1, [2.0]), (2, [2.0])]):
        assert whitening.whiten(spark, frame(spark, rows)).count() == 0
    line = whitening.whiten(spark, frame(spark, [(i, [float(i), 2.0 * i, 0.0]) for i in range(4)])).collect()
    assert {r.component for r in line} == {1} and np.isclose(sum(r.whitened ** 2 for r in line), 4)
