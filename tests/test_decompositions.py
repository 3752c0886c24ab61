"""Decompositions checked against a dense NumPy SVD of the same rows.

The operator tests build a small matrix in the test, with an empty row, a
row of stored zeros and repeated rows; the job tests densify the usable
rows of the stored tables (a few dozen rows) and decompose them directly.
"""

from __future__ import annotations

import numpy as np
import pytest

from cellframe import with_width
from cellframe.operators.linalg import Decomposition, multiply, sign_fixed, truncated_svd
from cellframe.operators.subset import usable_rows, valid_rows
from cellframe.plans import decompositions as D
from cellframe.plans import tables
from conftest import odd_dir

WIDTH = 12


def _rows():
    """A made-up 9 x 12 matrix with odd rows."""
    return [
        ("a", [0, 3, 5], [4.0, 1.0, 2.0]),
        ("b", [1, 3, 11], [1.0, 6.0, 0.5]),
        ("c", [], []),                                 # nothing measured
        ("d", [2, 4], [0.0, 0.0]),                     # only stored zeros
        ("e", [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11], [float(i % 5) for i in range(12)]),
        ("f", [0, 3, 5], [4.0, 1.0, 2.0]),             # repeat of a
        ("g", [7, 9], [3.0, -2.0]),
        ("h", [5, 6, 10], [9.0, 1.0, 1.0]),
        ("i", [0, 11], [2.5, 7.0]),
    ]


def _dense(rows, n=WIDTH):
    a = np.zeros((len(rows), n))
    for i, (_, idx, quant) in enumerate(rows):
        a[i, idx] = quant
    return a


@pytest.fixture(scope="module")
def small(spark):
    df = spark.createDataFrame(_rows(), "id string, idx array<int>, quant array<double>")
    return with_width(df.repartition(3), WIDTH)


def _expected(a, k, center):
    mu = a.mean(axis=0)
    x = a - mu if center else a
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    return s[:k], sign_fixed(vt[:k].T), mu


@pytest.mark.parametrize("center", [False, True])
def test_truncated_svd_matches_numpy(small, center):
    a = _dense(_rows())
    s, v, mu = _expected(a, 2, center)
    model = truncated_svd(small, k=2, center=center)
    np.testing.assert_allclose(model.singular_values, s, rtol=1e-8)
    np.testing.assert_allclose(model.components, v, atol=1e-8)
    if center:
        np.testing.assert_allclose(model.means, mu, atol=1e-12)
        var = np.var(a, axis=0, ddof=1).sum()
        np.testing.assert_allclose(model.total_variance, var, rtol=1e-10)


def test_projection_and_product(small):
    a = _dense(_rows())
    model = truncated_svd(small, k=2, center=True)
    got = {r.id: r.u for r in model.project(small, scale=True, centre=True).collect()}
    want = (a - model.means) @ model.components / model.singular_values
    for i, (rid, _, _) in enumerate(_rows()):
        np.testing.assert_allclose(got[rid], want[i], atol=1e-9)
    w = np.arange(WIDTH * 3, dtype=float).reshape(WIDTH, 3) / 7.0
    prod = {r.id: r.y for r in multiply(small, w, output="y").collect()}
    for i, (rid, _, _) in enumerate(_rows()):
        np.testing.assert_allclose(prod[rid], a[i] @ w, atol=1e-9)


def test_model_round_trip(spark, small, tmp_path):
    model = truncated_svd(small, k=2)
    model.save(spark, str(tmp_path / "model"))
    back = Decomposition.load(spark, str(tmp_path / "model"))
    np.testing.assert_allclose(back.components, model.components)
    np.testing.assert_allclose(back.singular_values, model.singular_values)


def test_all_zero_matrix_gives_empty_model(spark):
    df = with_width(spark.createDataFrame([("z", [1], [0.0]), ("y", [], [])],
                                          "id string, idx array<int>, quant array<double>"), 4)
    model = truncated_svd(df, k=2)
    assert model.k == 0


def matrix(spark, a):
    """Rows of a dense array, every value stored."""
    rows = [(str(i), list(range(a.shape[1])), r.tolist()) for i, r in enumerate(a)]
    return with_width(spark.createDataFrame(rows, "id string, idx array<int>, quant array<double>"), a.shape[1])


@pytest.mark.parametrize("rows", [1, 7])
def test_equal_rows_have_no_centred_components(spark, rows):
    a = np.tile(np.arange(12) * 1000.1, (rows, 1))
    assert truncated_svd(matrix(spark, a), center=True).k == 0
    kept = truncated_svd(matrix(spark, a), center=True, keep_zero=True)
    assert kept.k == 2 and not kept.singular_values.any()


def test_two_rows_have_two_principal_components(spark):
    a = np.random.default_rng(0).normal(size=(2, 12))
    model = truncated_svd(matrix(spark, a), center=True, keep_zero=True)
    np.testing.assert_allclose(model.singular_values, [np.linalg.svd(a - a.mean(0))[1][0], 0], atol=1e-12)
    np.testing.assert_allclose(model.components.T @ model.components, np.eye(2), atol=1e-12)
    assert model.pca_table(spark).count() == 24


def test_means_far_above_the_spread_cost_no_precision(spark):
    rng = np.random.default_rng(1)
    spread = rng.normal(size=(60, 3)) @ np.diag([9, 5, 1]) @ np.linalg.qr(rng.normal(size=(20, 3)))[0].T
    a = 1e5 + spread
    model = truncated_svd(matrix(spark, a), center=True)
    s, v, _ = _expected(a, 2, True)
    np.testing.assert_allclose(model.singular_values, s, rtol=1e-8)
    np.testing.assert_allclose(model.components, v, atol=1e-7)
    assert model.iterations <= 6


def test_small_singular_values_stay(spark):
    a = np.diag([1e4, 1.0, 1e-3]) @ np.linalg.qr(np.random.default_rng(2).normal(size=(14, 3)))[0].T
    np.testing.assert_allclose(truncated_svd(matrix(spark, a)).singular_values, [1e4, 1], rtol=1e-6)


def test_estimates_hold_on_a_slow_decay(spark):
    rng = np.random.default_rng(3)
    s = 0.995 ** np.arange(150)
    a = np.linalg.qr(rng.normal(size=(160, 150)))[0] * s @ np.linalg.qr(rng.normal(size=(150, 150)))[0].T
    model = truncated_svd(matrix(spark, a), value_tol=1e-3)
    np.testing.assert_allclose(model.singular_values, s[:2], rtol=0.01)


def test_a_fit_that_does_not_converge_is_an_error(spark):
    with pytest.raises(RuntimeError, match="no convergence"):
        truncated_svd(matrix(spark, np.random.default_rng(4).normal(size=(50, 40))), max_iter=2)


# Jobs over the stored tables.

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf_dir):
    if request.param == "sf0.01":
        return sf_dir
    path = odd_dir()
    if path is None:
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="module")
def usable(spark, data_dir):
    cells = tables.cells(spark, data_dir)
    rows = [(r.id, list(r.idx), list(r.quant))
            for r in usable_rows(valid_rows(cells)).collect()]
    return rows, _dense(rows, tables.width(spark, data_dir))


def test_svd_uncentred_job(spark, data_dir, usable):
    _, a = usable
    s, v, _ = _expected(a, 2, False)
    got = D.svd_uncentred(spark, data_dir).collect()
    for r in got:
        assert r.singular_value == pytest.approx(s[r.component], rel=1e-8)
        assert r.loading == pytest.approx(v[r.feature, r.component], abs=1e-8)
    assert len(got) == 2 * a.shape[1]


def test_centred_svd_and_pca_jobs(spark, data_dir, usable):
    _, a = usable
    s, v, _ = _expected(a, 2, True)
    for r in D.centred_svd(spark, data_dir).filter("abs(loading) > 1e-3").collect():
        assert r.singular_value == pytest.approx(s[r.component], rel=1e-8)
        assert r.loading == pytest.approx(v[r.feature, r.component], abs=1e-8)
    share = s ** 2 / (a.shape[0] - 1) / np.var(a, axis=0, ddof=1).sum()
    for r in D.pca_fit(spark, data_dir).filter("feature < 50").collect():
        assert r.share == pytest.approx(share[r.component], rel=1e-8)
        assert r.loading == pytest.approx(v[r.feature, r.component], abs=1e-8)


def test_scores_and_left_vectors(spark, data_dir, usable):
    rows, a = usable
    _, v, mu = _expected(a, 2, True)
    index = {rid: i for i, (rid, _, _) in enumerate(rows)}
    raw = {r.id: (r.pc1, r.pc2) for r in D.pca_scores(spark, data_dir).collect()}
    centred = {r.id: (r.pc1, r.pc2) for r in D.pca_scores_centred(spark, data_dir).collect()}
    for rid, i in index.items():
        np.testing.assert_allclose(raw[rid], a[i] @ v, rtol=1e-7, atol=1e-7)
        np.testing.assert_allclose(centred[rid], (a[i] - mu) @ v, rtol=1e-7, atol=1e-7)
    s, vu, _ = _expected(a, 2, False)
    left = {r.id: (r.u1, r.u2) for r in D.left_vectors(spark, data_dir).collect()}
    for rid, i in index.items():
        np.testing.assert_allclose(left[rid], a[i] @ vu / s, rtol=1e-7, atol=1e-9)


def test_approx_singular_values_within_one_percent(spark, data_dir, usable):
    _, a = usable
    s, _, _ = _expected(a, 2, False)
    for r in D.approx_singular_values(spark, data_dir).collect():
        assert abs(r.singular_value - s[r.component]) <= 0.01 * s[r.component]


def test_top_loading_genes_and_dominant(spark, data_dir, usable):
    _, a = usable
    _, v, _ = _expected(a, 2, False)
    top = D.top_loading_genes(spark, data_dir).collect()
    for c in range(2):
        order = sorted(range(a.shape[1]), key=lambda f: (-abs(v[f, c]), f))[:10]
        got = [r.feature for r in sorted((r for r in top if r.component == c), key=lambda r: r.rank)]
        assert got == order
    dom = {r.component: r.feature for r in D.dominant_features(spark, data_dir).collect()}
    for c in range(2):
        assert dom[c] == int(np.argmax(v[:, c]))


def test_embedding_grid_counts_every_usable_row(spark, data_dir, usable):
    rows, _ = usable
    grid = D.embedding_grid(spark, data_dir).collect()
    assert sum(r.n_samples for r in grid) == len(rows)
    assert all(1 <= r.x_bin <= 20 and 1 <= r.y_bin <= 20 for r in grid)
