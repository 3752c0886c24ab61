"""Neighbours, communities, doublets and aligned libraries against NumPy, on made-up cells."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from cellframe.operators.subset import valid_rows
from cellframe.plans import conversions, tables

GENES, KINDS = 80, 3


@pytest.fixture(scope="module")
def counts():
    """Counts of 150 cells of three kinds in three libraries; a library measures some genes too high."""
    rng = np.random.default_rng(5)
    profiles = rng.gamma(0.6, 6, (KINDS, GENES))
    factor = np.ones((4, GENES))
    factor[2, :12], factor[3, 12:20] = 4, 5
    out = {}
    for i in range(150):
        library = 1 + int(i >= 70) + int(i >= 115)
        out[f"{'ACGT'[i % 4]}{i:03d}A{library}"] = rng.poisson(profiles[i % KINDS] * factor[library] + 0.2).astype(float)
    return out


@pytest.fixture(scope="module")
def folder(spark, counts, tmp_path_factory):
    path = tmp_path_factory.mktemp("cells")
    rows = [(i, np.flatnonzero(c).tolist(), c[c > 0].tolist()) for i, c in counts.items()]
    odd = [rows[0], (rows[1][0], [0], [1.0]), ("none", [], []), ("zero1", [3], [0.0]), ("nan1", [3], [float("nan")]), ("less1", [3], [-1.0]), ("null1", None, None)]
    spark.createDataFrame(rows + odd, "id string, idx array<int>, quant array<double>").repartition(3).write.parquet(f"{path}/cells.parquet")
    spark.createDataFrame([(i, f"G{i}", f"g{i}") for i in range(GENES)], "feature int, gene_id string, gene_name string").write.parquet(f"{path}/genes.parquet")
    new = [(f"new{i}", {g: float(v) for g, v in enumerate(c)}) for i, c in enumerate(list(counts.values())[:9])] + [("empty", {}), ("null", None)]
    spark.createDataFrame(new, "id string, counts map<int, double>").write.parquet(f"{path}/cell_maps.parquet")
    return str(path)


def normalised(c):
    return np.log1p(1e4 * c / c.sum(axis=-1, keepdims=True))


@pytest.fixture(scope="module")
def space(counts):
    """Ids, coordinates, and how raw counts get theirs."""
    ids, x = list(counts), normalised(np.array(list(counts.values())))
    mean = x.mean(axis=0)
    axes = np.linalg.svd(x - mean, full_matrices=False)[2][:10].T
    return ids, (x - mean) @ axes, lambda c: (normalised(c) - mean) @ axes


def distances(a, b):
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))


def library(cell_id):
    return int(cell_id[-1])


def ring_of_groups(groups: int, size: int):
    links = [(f"{g}-{i}", f"{g}-{j}") for g in range(groups) for i in range(size) for j in range(i)]
    return links + [(f"{g}-0", f"{(g + 1) % groups}-1") for g in range(groups)]


def test_compressed_matrix_gives_back_the_rows(spark, sf_dir, tmp_path):
    pointers = conversions.export_compressed_matrix(spark, sf_dir, str(tmp_path / "out")).orderBy("col").collect()
    entries = spark.read.parquet(f"{tmp_path}/out/entries").orderBy("pos").collect()
    assert [r.pos for r in entries] == list(range(pointers[-1].stop))
    rows = [(p.barcode, [e.feature for e in entries[p.start : p.stop]], [e.value for e in entries[p.start : p.stop]]) for p in pointers]
    stored = valid_rows(tables.cells(spark, sf_dir)).collect()
    assert sorted(map(repr, rows)) == sorted(repr((r.id, r.idx, r.quant)) for r in stored)
    assert [p.col for p in pointers] == list(range(len(stored))) and [r[:2] for r in rows] == sorted(r[:2] for r in rows)
