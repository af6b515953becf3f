"""Whitening against the eigenvectors of the whole covariance matrix."""

import numpy as np

from burstwatch.llm.whitening import bidiagonalise, fit, whiten


def test_singular_values_of_repeated_and_missing_directions():
    random = np.random.default_rng(2)
    left = np.linalg.qr(random.standard_normal((40, 6)))[0]
    right = np.linalg.qr(random.standard_normal((6, 6)))[0]
    x = left @ np.diag([3, 3, 3, 1, 0.5, 0]) @ right
    small, rows = bidiagonalise(lambda w: ((x @ w) @ (x @ w), x.T @ (x @ w)), 6, 1)
    assert np.allclose(np.linalg.svd(small)[1], [3, 3, 3, 1, 0.5, 0], atol=1e-12)
    assert np.allclose(rows @ rows.T, np.eye(6), atol=1e-13)


def test_whitened_vectors_equal_a_full_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 5)) * [5, 4, 3, 2, 1]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), "copy") for i in range(200)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string")
    model = fit(frame, n_components=3)
    grid = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = grid - grid.mean(0)
    values, turned = np.linalg.eigh(centred.T @ centred / 300)
    assert model.n == 300 and np.allclose(model.explained, values[::-1][:3] / values.sum(), rtol=1e-10) and model.identity_error < 1e-10
    got = {r.vec_id: r for r in whiten(frame, model).collect()}
    wanted = centred @ turned[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs([got[i].whitened for i in range(300)]), np.abs(wanted), atol=1e-9)
    assert got[1100].whitened == got[0].whitened
    exact = ((300 * grid - grid.sum(0)) ** 2).sum(1)
    assert [got[i].deviation for i in range(300)] == exact.tolist()


def test_vectors_that_cannot_be_placed(spark):
    rows = [
        (1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
        (7, []), (8, [1.0]), (9, [1e300, 0.0]), (10, [1.0, 2.0]),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = fit(frame)
    assert model.n == 2 and len(model.components) == 1  # the second dimension never varies
    got = {r.vec_id: (r.whitened, r.deviation) for r in whiten(frame, model).collect()}
    assert got[1] == got[10] and abs(abs(got[1][0][0]) - 1) < 1e-12 and got[1][1] == 128**2
    assert all(got[i] == (None, None) for i in range(3, 10))
    assert fit(frame.limit(0)) is None
    single = fit(frame.where("vec_id = 1"))
    assert single.n == 1 and not len(single.components)
    assert whiten(frame, single).where("vec_id = 1").first().whitened == []
