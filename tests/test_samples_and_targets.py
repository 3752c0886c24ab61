"""Jobs over samples with a share that keeps rows, centred coordinates, and writing to a used folder."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cellframe import with_width
from cellframe.operators.linalg import sign_fixed
from cellframe.operators.subset import usable_rows, valid_rows
from cellframe.plans import decompositions, profiles, subsets, tables
from cellframe.sources.matrix_io import write_matrix

SHARE = 0.4


def in_share(cell_id: str) -> bool:
    return int(hashlib.md5(f"0:{cell_id}".encode()).hexdigest()[:8], 16) < SHARE * 2**32


@pytest.fixture(scope="module")
def usable(spark, sf_dir):
    """Ids and the dense matrix of the usable rows."""
    rows = usable_rows(valid_rows(tables.cells(spark, sf_dir))).collect()
    dense = np.zeros((len(rows), tables.width(spark, sf_dir)))
    for i, r in enumerate(rows):
        dense[i, r.idx] = r.quant
    return [r.id for r in rows], dense


@pytest.fixture(scope="module")
def sample(usable):
    keep = np.array([in_share(i) for i in usable[0]])
    assert 2 < keep.sum() < len(keep)
    return [i for i in usable[0] if in_share(i)], usable[1][keep]


def test_sampled_cells(spark, sf_dir):
    stored = sorted(r.id for r in tables.cells(spark, sf_dir).collect() if in_share(r.id))
    assert stored and sorted(r.id for r in subsets.sample_cells(spark, sf_dir, SHARE).collect()) == stored


def test_sampled_feature_means(spark, sf_dir, sample):
    found = {r.feature: r.mean for r in profiles.sampled_feature_means(spark, sf_dir, SHARE).collect()}
    np.testing.assert_allclose([found[f] for f in range(len(found))], sample[1].mean(axis=0), atol=1e-12)


def test_centred_sample(spark, sf_dir, sample, monkeypatch):
    monkeypatch.setattr(decompositions, "SAMPLE_FRACTION", SHARE)
    ids, dense = sample
    centred = dense - dense.mean(axis=0)
    found = decompositions.center_sampled_rows(spark, sf_dir).collect()
    assert sorted(r.id for r in found) == sorted(ids)
    by_sum = sorted((np.asarray(r.centred) for r in found), key=lambda x: tuple(x[:2000]))
    for x, y in zip(by_sum, sorted(centred, key=lambda x: tuple(x[:2000])), strict=True):
        np.testing.assert_allclose(x, y, atol=1e-9)

    _, s, v = np.linalg.svd(centred, full_matrices=False)
    loadings = np.zeros((2, dense.shape[1]))
    for r in decompositions.centred_svd_sampled(spark, sf_dir).collect():
        loadings[r.component, r.feature] = r.loading
        assert abs(r.singular_value - s[r.component]) < 1e-6 * s[0]
    np.testing.assert_allclose(loadings.T, sign_fixed(v[:2].T), atol=1e-6)


def test_centred_left_vectors(spark, sf_dir, usable):
    ids, dense = usable
    centred = dense - dense.mean(axis=0)
    _, s, v = np.linalg.svd(centred, full_matrices=False)
    expected = centred @ sign_fixed(v[:2].T) / s[:2]
    found = [(r.id, r.u1, r.u2) for r in decompositions.left_vectors_centred(spark, sf_dir).collect() if r.u1 is not None]
    assert len(found) == len(ids)
    for (a, *x), (b, *y) in zip(sorted(found), sorted((i, *map(float, e)) for i, e in zip(ids, expected, strict=True)), strict=True):
        assert a == b
        np.testing.assert_allclose(x, y, atol=1e-6)


def test_a_used_folder_is_an_error(spark, tmp_path):
    rows = with_width(spark.createDataFrame([("a", [0], [1.0])], "id string, idx array<int>, quant array<double>"), 3)
    write_matrix(rows, f"{tmp_path}/matrix")
    with pytest.raises(AnalysisException, match="already exists"):
        write_matrix(rows, f"{tmp_path}/matrix")
    assert spark.read.parquet(f"{tmp_path}/matrix").count() == 1


@pytest.mark.parametrize("values", [[1.0, 2.0, 4.0], [0.0, 0.0, 0.0]])
def test_grid_of_a_matrix_with_few_directions(spark, tmp_path, values):
    """Rows that are multiples of one row, or all zero, still lie in the grid."""
    rows = [(f"c{i}", [0, 2], [v, 2 * v]) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "id string, idx array<int>, quant array<double>").write.parquet(f"{tmp_path}/cells.parquet")
    spark.createDataFrame([(i, f"G{i}", f"g{i}") for i in range(4)], "feature int, gene_id string, gene_name string").write.parquet(f"{tmp_path}/genes.parquet")
    grid = decompositions.embedding_grid(spark, str(tmp_path)).collect()
    assert sum(r.n_samples for r in grid) == 3 and {r.y_bin for r in grid} == {1}
