"""Sharded reader of the hierarchical (HDF5) container a sequencing run is
delivered in.

The container holds, under one group, a column-compressed matrix: ``data``
(values), ``indices`` (feature of each value), ``indptr`` (cell i owns
positions ``indptr[i]`` up to ``indptr[i+1]``), ``barcodes`` and ``shape``
(features, cells), plus the feature dictionary ``genes`` (identifiers) and
``gene_names``.

Cells are split into ``shards`` contiguous runs, shard j covering cells
``j*m div shards`` up to ``(j+1)*m div shards``.  Whatever task reads a shard
opens the file itself and reads only its slices, so the path must be readable
from every executor (a shared file system).  The rows do not depend on the
number of shards.  What opens a file is a parameter: HDF5 needs the ``h5py``
package on the executors, a folder of ``.npy`` files needs nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellframe.functions.cells import valid_row
from cellframe.schema import with_width

ARRAYS = ("barcodes", "indptr", "indices", "data", "genes", "gene_names", "shape")
Opener = Callable[[str], AbstractContextManager[Mapping]]

SHARDS = 320
# Cells turned into rows at once inside a task, bounding its memory.
CELLS_PER_BATCH = 256

_ROW_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("idx", T.ArrayType(T.IntegerType())),
    T.StructField("quant", T.ArrayType(T.DoubleType())),
])

_FEATURE_SCHEMA = T.StructType([
    T.StructField("feature", T.IntegerType()),
    T.StructField("gene_id", T.StringType()),
    T.StructField("gene_name", T.StringType()),
])


@contextmanager
def open_hdf5(path: str, group: str = "mm10") -> Iterator[Mapping]:
    """The arrays of an HDF5 file, read as they are sliced; needs ``h5py``."""
    import h5py

    with h5py.File(path, "r") as f:
        yield f[group]


@contextmanager
def open_array_folder(path: str) -> Iterator[Mapping]:
    """The same arrays as ``.npy`` files of a folder, mapped into memory."""
    yield {name: np.load(f"{path}/{name}.npy", mmap_mode="r") for name in ARRAYS}


def _text(values) -> list[str]:
    return [v.decode("utf-8") if isinstance(v, bytes) else str(v) for v in values]


def _bounds(j: int, total: int, shards: int) -> tuple[int, int]:
    return j * total // shards, (j + 1) * total // shards


def _rows(arrays: Mapping, lo: int, hi: int) -> pa.RecordBatch:
    """Cells ``lo`` up to ``hi`` as matrix rows, their pairs sorted by feature."""
    ptr = np.asarray(arrays["indptr"][lo:hi + 1], dtype=np.int64)
    feats = np.asarray(arrays["indices"][ptr[0]:ptr[-1]], dtype=np.int32)
    vals = np.asarray(arrays["data"][ptr[0]:ptr[-1]], dtype=np.float64)
    ptr = ptr - ptr[0]
    order = np.lexsort((feats, np.repeat(np.arange(hi - lo), np.diff(ptr))))
    ids = [s.replace("-", "") for s in _text(arrays["barcodes"][lo:hi])]
    offsets = pa.array(ptr, pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(feats[order])),
         pa.ListArray.from_arrays(offsets, pa.array(vals[order]))], names=["id", "idx", "quant"])


def read_containers(spark: SparkSession, paths: Sequence[str], open_arrays: Opener = open_hdf5,
                    shards: int = SHARDS) -> DataFrame:
    """Matrix rows of the containers, one per cell, read in ``shards`` runs of each.

    ``id`` is the barcode without hyphens; pairs are sorted by feature.  Cells
    that list a feature twice or outside the container's features give no row.
    The containers share their features.
    """
    paths, s = list(paths), max(1, int(shards))
    with open_arrays(paths[0]) as arrays:
        n = int(arrays["shape"][0])

    def run(batches):
        for rb in batches:
            for k in rb.column(0).to_pylist():
                with open_arrays(paths[k // s]) as arrays:
                    lo, hi = _bounds(k % s, int(arrays["shape"][1]), s)
                    for a in range(lo, hi, CELLS_PER_BATCH):
                        yield _rows(arrays, a, min(hi, a + CELLS_PER_BATCH))

    rows = spark.range(len(paths) * s).mapInArrow(run, _ROW_SCHEMA)
    return with_width(rows.filter(valid_row(n)), n)


def read_container_features(spark: SparkSession, path: str, open_arrays: Opener = open_hdf5,
                            shards: int = 8) -> DataFrame:
    """The container's feature dictionary; the position is the feature index."""
    s = max(1, int(shards))

    def run(batches):
        for rb in batches:
            for j in rb.column(0).to_pylist():
                with open_arrays(path) as arrays:
                    lo, hi = _bounds(j, int(arrays["shape"][0]), s)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(lo, hi, dtype=np.int32)), pa.array(_text(arrays["genes"][lo:hi]), pa.string()),
                         pa.array(_text(arrays["gene_names"][lo:hi]), pa.string())], names=["feature", "gene_id", "gene_name"])

    return spark.range(s).mapInArrow(run, _FEATURE_SCHEMA)
