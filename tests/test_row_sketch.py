"""The sketch of arriving rows keeps its error bound in any order and any parts."""

from __future__ import annotations

import numpy as np
import pytest

from cellframe import streaming
from cellframe.operators.row_sketch import svd_of_sketch, write_sketch

N = 60


def sparse(spark, matrix, parts):
    rows = [(np.flatnonzero(r).tolist(), r[r != 0].tolist()) for r in matrix]
    return spark.createDataFrame(rows, "idx array<int>, quant array<double>").repartition(parts)


def check_bounds(matrix, model, size):
    exact = np.linalg.svd(matrix, compute_uv=False) ** 2
    rest, slack = exact[2:].sum() / (size - 1), 1e-6 * exact[0]
    found = model.singular_values**2
    assert (found <= exact[:2] + slack).all() and (found >= exact[:2] - rest - slack).all()
    assert np.allclose(model.components.T @ model.components, np.eye(2))
    assert ((matrix @ model.components) ** 2).sum() >= exact[:2].sum() - 2 * rest - slack


@pytest.mark.parametrize("parts", [1, 6])
def test_sketch_keeps_its_bound(spark, tmp_path, parts):
    rng = np.random.default_rng(parts)
    matrix = rng.poisson(0.3, (400, N)) * rng.gamma(1, 2, N) + np.outer(rng.random(400) < 0.3, rng.random(N) < 0.2) * 3.0
    sketch, _ = write_sketch(sparse(spark, matrix, parts), N, str(tmp_path / "sketch"), size=12)
    assert sketch.count() <= 12
    check_bounds(matrix, svd_of_sketch(sketch, N), 12)


def test_components_without_length_are_left_out(spark, tmp_path):
    one = np.outer(np.arange(5.0), np.arange(N) % 3)
    assert svd_of_sketch(write_sketch(sparse(spark, one, 2), N, str(tmp_path / "one"))[0], N).k == 1
    none = sparse(spark, one[:1], 1)  # its only row has no entries
    assert svd_of_sketch(write_sketch(none, N, str(tmp_path / "none"))[0], N).k == 0


def test_stream_goes_on_from_its_last_sketch(spark, tmp_path):
    rng = np.random.default_rng(3)
    matrix = rng.poisson(0.5, (300, N)).astype(float)
    spark.createDataFrame([(i, f"g{i}", f"n{i}") for i in range(N)], "feature int, gene_id string, gene_name string").write.parquet(str(tmp_path / "genes.parquet"))
    for start in (0, 100, 200):
        rows = [(str(start + i), np.flatnonzero(r).tolist(), r[r != 0].tolist()) for i, r in enumerate(matrix[start : start + 100])]
        spark.createDataFrame([*rows, ("invalid", [1, 1], [5.0, 5.0])], "id string, idx array<int>, quant array<double>").coalesce(1).write.mode("append").parquet(str(tmp_path / "cells.parquet"))
        found = streaming.stream_svd(spark, str(tmp_path), str(tmp_path / "out")).toPandas()
        exact = np.linalg.svd(matrix[: start + 100], compute_uv=False)[:2]
        assert len(found) == 2 * N
        assert np.allclose(found.groupby("component").singular_value.first(), exact)
