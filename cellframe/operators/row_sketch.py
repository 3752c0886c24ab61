"""A small matrix that stands in for all rows of a large one, read once.

Frequent directions (Ghashami, Liberty, Phillips and Woodruff, SIAM Journal on
Computing 45(5), 2016): rows fill a buffer, and a full one is turned to its
principal directions and shortened until half of it is free again.  Sketches
are rows themselves, so sketching them again merges them.  With B the sketch of
A, ``size`` its rows and R the squares of A beyond its best rank k, every squared
length ``|Bx|^2`` of a unit vector lies between ``|Ax|^2 - R / (size + 1 - k)`` and
``|Ax|^2``, in whatever order and parts the rows come.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellframe.operators.linalg import CHUNK_ENTRIES, Decomposition, _csr_chunks, check_broadcast_size, sign_fixed

SKETCH_ROWS = 128
MERGED = 4  # sketches that one task merges


def shortened(rows: np.ndarray, size: int) -> np.ndarray:
    """``size`` orthogonal rows for more than that many."""
    squares, turn = np.linalg.eigh(rows @ rows.T)
    squares, turn = squares[::-1], turn[:, ::-1]
    kept = squares[:size] - max(squares[size], 0.0)
    real = (kept > 0) & (squares[:size] > np.finfo(float).eps * len(rows) * squares[0])
    scale = np.sqrt(np.where(real, kept, 0.0) / np.where(real, squares[:size], 1.0))
    return scale[:, None] * (turn[:, :size].T @ rows)


def _sketch_kernel(n: int, size: int):
    def run(batches):
        held, used = np.zeros((2 * size, n)), 0
        for batch in batches:
            for _, rows, lengths, features, values in _csr_chunks(batch.column(0), batch.column(1), CHUNK_ENTRIES):
                first = np.concatenate([[0], np.cumsum(lengths)])
                done = 0
                while done < rows:
                    if used == len(held):
                        held[:size], held[size:], used = shortened(held, size), 0, size
                    take = min(len(held) - used, rows - done)
                    part = slice(first[done], first[done + take])
                    held[used + np.repeat(np.arange(take), lengths[done : done + take]), features[part]] = values[part]
                    used, done = used + take, done + take
        out = shortened(held[:used], size) if used > size else held[:used]
        for row in out[out.any(axis=1)]:
            at = np.flatnonzero(row)
            ends = pa.array([0, len(at)], pa.int32())
            yield pa.record_batch([pa.ListArray.from_arrays(ends, pa.array(x)) for x in (at.astype(np.int32), row[at])], names=["idx", "quant"])

    return run


def sketch_rows(rows: DataFrame, n: int, size: int = SKETCH_ROWS) -> DataFrame:
    """At most ``size`` rows ``idx, quant`` for each partition of valid rows without NaN."""
    check_broadcast_size(np.broadcast_to(0.0, (2 * size, n)))  # the buffer of every task
    return rows.select("idx", "quant").mapInArrow(_sketch_kernel(n, size), "idx array<int>, quant array<double>")


def write_sketch(rows: DataFrame, n: int, path: str, size: int = SKETCH_ROWS) -> tuple[DataFrame, str]:
    """One sketch of all rows and its folder; it is merged in levels, each in its own folder below ``path``."""
    parts, level = rows.rdd.getNumPartitions(), 0
    while True:
        sketch_rows(rows, n, size).write.parquet(f"{path}/level-{level}")
        rows = rows.sparkSession.read.schema("idx array<int>, quant array<double>").parquet(f"{path}/level-{level}")
        if parts <= 1:
            return rows, f"{path}/level-{level}"
        parts, level = math.ceil(parts / MERGED), level + 1
        rows = rows.repartition(parts)


def svd_of_sketch(sketch: DataFrame, n: int, k: int = 2) -> Decomposition:
    """The leading components of one sketch, whose size depends on the width alone."""
    table = sketch.toArrow()
    rows = np.zeros((table.num_rows, n))
    for row, idx, quant in zip(rows, table["idx"], table["quant"], strict=True):
        row[idx.values.to_numpy()] = quant.values.to_numpy()
    _, lengths, directions = np.linalg.svd(rows, full_matrices=False)
    k = int((lengths[:k] > np.finfo(float).eps * n * lengths.max(initial=0.0)).sum())
    return Decomposition(n, table.num_rows, lengths[:k], sign_fixed(directions[:k].T))
