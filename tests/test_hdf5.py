"""The container reader against a small container written in the test, as a
folder of arrays and, where h5py is installed, as an HDF5 file."""

from __future__ import annotations

import numpy as np
import pytest
from cellframe.sources import container as container_source
from cellframe.sources.hdf5 import open_array_folder, open_hdf5, read_containers

# Made-up container: 6 cells over 5 genes; one is empty, one has a stored zero,
# one lists a gene twice and one a gene that doesn't exist.
CONTAINER = {
    "indptr": np.array([0, 2, 2, 5, 6, 8, 9]),
    "indices": np.array([3, 1, 0, 4, 2, 1, 2, 2, 5]),
    "data": np.array([5, 2, 1, 0, 7, 3, 1, 1, 1]),
    "barcodes": np.array([b"AAAC-1", b"AAAG-1", b"CCCA-2", b"GGGT-2", b"TTTT-1", b"TTTG-1"]),
    "shape": np.array([5, 6]),
    "genes": np.array([b"G0", b"G1", b"G2", b"G3", b"G4"]),
    "gene_names": np.array([b"a", b"b", b"c", b"d", b"e"]),
}
ROWS = {"AAAC1": ([1, 3], [2.0, 5.0]), "AAAG1": ([], []), "CCCA2": ([0, 2, 4], [1.0, 7.0, 0.0]), "GGGT2": ([1], [3.0])}


def container(kind: str, path):
    if kind == "arrays":
        path.mkdir()
        for name, values in CONTAINER.items():
            np.save(path / f"{name}.npy", values)
        return str(path), open_array_folder
    h5py = pytest.importorskip("h5py")
    with h5py.File(path, "w") as f:
        for name, values in CONTAINER.items():
            f[f"mm10/{name}"] = values
    return str(path), open_hdf5


@pytest.mark.parametrize("shards", [1, 3, 320])
@pytest.mark.parametrize("kind", ["arrays", "hdf5"])
def test_container_rows_do_not_depend_on_shards(spark, tmp_path, kind, shards):
    path, opener = container(kind, tmp_path / "run")
    rows = read_containers(spark, [path, path], opener, shards).collect()
    assert sorted((r.id, (list(r.idx), list(r.quant))) for r in rows) == sorted([*ROWS.items()] * 2)


@pytest.mark.parametrize("shards", [1, 4, 320])
@pytest.mark.parametrize("kind", ["arrays", "hdf5"])
def test_container_as_a_source(spark, tmp_path, kind, shards):
    path, _ = container(kind, tmp_path / "run")
    container_source.register(spark)
    reader = spark.read.format("cell_container").option("store", kind).option("shards", shards)
    rows = reader.load(f"{path},{path}")
    assert rows.rdd.getNumPartitions() == 2 * min(shards, 6)
    assert sorted((r.id, (list(r.idx), list(r.quant))) for r in rows.collect()) == sorted([*ROWS.items()] * 2)
    genes = reader.option("table", "features").load(path)
    assert sorted(map(tuple, genes.collect())) == [(i, f"G{i}", "abcde"[i]) for i in range(5)]


def test_container_source_refuses_unknown_tables_and_stores(spark, tmp_path):
    container_source.register(spark)
    for option, value in (("table", "cell"), ("store", "zip")):
        with pytest.raises(Exception, match=value):
            spark.read.format("cell_container").option(option, value).load(str(tmp_path)).collect()
