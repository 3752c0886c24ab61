"""The array container of a sequencing run as a source for ``spark.read``.

    register(spark)
    spark.read.format("cell_container").option("shards", 320).load("/data/run1.h5")
    spark.read.format("cell_container").option("table", "features").load("/data/run1.h5")

The first gives the matrix rows, one per cell, the second the feature
dictionary.  Options: ``table`` (``cells`` or ``features``), ``shards`` (runs of
cells, each a partition that opens the file itself), ``store`` (``hdf5``, which
needs ``h5py``, or ``arrays``, a folder of ``.npy`` files) and ``group`` (the
HDF5 group).  Several paths, separated by commas, are read as one matrix; they
share their features.

Cells that list a feature twice or outside the dictionary give no row, as they
can't be stored.  The rows don't depend on the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cellframe.sources import hdf5

FORMAT = "cell_container"
TABLES = {"cells": "id string, idx array<int>, quant array<double>", "features": "feature int, gene_id string, gene_name string"}


class Shard(InputPartition):
    """A run of cells, or of features, of one container."""

    def __init__(self, path: str, start: int, stop: int):
        super().__init__((path, start, stop))


def storable(rows: pa.RecordBatch, n_features: int) -> pa.Array:
    """Which rows, with their features sorted, list each at most once and none outside the dictionary."""
    lists = rows.column("idx")
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    features = np.asarray(lists.values)
    owner = np.repeat(np.arange(len(lists)), np.diff(offsets))
    bad = (features < 0) | (features >= n_features)
    bad[1:] |= (features[1:] == features[:-1]) & (owner[1:] == owner[:-1])
    return pa.array(np.bincount(owner[bad], minlength=len(lists)) == 0)


class ContainerReader(DataSourceReader):
    def __init__(self, options: dict):
        self.paths = [p.strip() for p in options["path"].split(",")]
        self.table = options.get("table", "cells")
        self.shards = max(1, int(options.get("shards", hdf5.SHARDS)))
        store = options.get("store", "hdf5")
        if store not in ("hdf5", "arrays"):
            raise ValueError(f"no such store: {store!r}")
        self.open = partial(hdf5.open_hdf5, group=options.get("group", "mm10")) if store == "hdf5" else hdf5.open_array_folder

    def partitions(self) -> list[Shard]:
        """Runs of equal length; a container with fewer cells than shards has one for each cell."""
        out = []
        for path in self.paths if self.table == "cells" else self.paths[:1]:
            with self.open(path) as arrays:
                total = int(arrays["shape"][1 if self.table == "cells" else 0])
            shards = min(self.shards, total)
            out += [Shard(path, j * total // shards, (j + 1) * total // shards) for j in range(shards)]
        return out or [Shard(self.paths[0], 0, 0)]

    def read(self, partition: Shard) -> Iterator[pa.RecordBatch]:
        path, start, stop = partition.value
        with self.open(path) as arrays:
            if self.table == "features":
                names = [pa.array(hdf5._text(arrays[a][start:stop]), pa.string()) for a in ("genes", "gene_names")]
                yield pa.record_batch([pa.array(np.arange(start, stop, dtype=np.int32)), *names], names=["feature", "gene_id", "gene_name"])
                return
            n = int(arrays["shape"][0])
            for at in range(start, stop, hdf5.CELLS_PER_BATCH):
                rows = hdf5._rows(arrays, at, min(stop, at + hdf5.CELLS_PER_BATCH))
                yield rows.filter(storable(rows, n))


class ContainerSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        table = self.options.get("table", "cells")
        if table not in TABLES:
            raise ValueError(f"a container has the tables {', '.join(TABLES)}, not {table!r}")
        return TABLES[table]

    def reader(self, schema) -> ContainerReader:
        return ContainerReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    spark.dataSource.register(ContainerSource)
