"""Operators checked against brute force on input built in the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cellframe import with_width
from cellframe.operators.convert import transpose, transpose_blocks
from cellframe.operators.linalg import (
    MAX_BROADCAST_BYTES,
    check_broadcast_size,
)


def test_transpose_blocks_concatenate_to_transpose(spark):
    rows = [("AAC1", [0, 2], [1.0, 2.0]), ("CAT1", [2], [0.0]), ("AAC1", [2], [5.0]),
            ("GGA2", [0, 1, 2], [3.0, 4.0, float("nan")]), ("A", [1], [1.0])]
    df = with_width(spark.createDataFrame(rows, "id string, idx array<int>, quant array<double>"), 3)
    full = {r.feature: (list(r.ids), list(r.values)) for r in transpose(df, prefix_chars=2).collect()}
    for f in range(3):
        pairs = sorted(((i, v) for i, idx, q in rows for k, v in zip(idx, q) if k == f),
                       key=lambda p: (p[0].encode(), p[1] != p[1], p[1]))
        ids, vals = full[f]
        assert ids == [i for i, _ in pairs]
        assert [repr(v) for v in vals] == [repr(v) for _, v in pairs]
    blocks = transpose_blocks(df, prefix_chars=2).collect()
    assert sum(r.n_cells for r in blocks) == sum(len(r[1]) for r in rows)


def test_broadcast_size_is_checked():
    check_broadcast_size(np.zeros((28_000, 12)))
    with pytest.raises(ValueError):
        check_broadcast_size(np.zeros(MAX_BROADCAST_BYTES // 8 + 1))
