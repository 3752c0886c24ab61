"""A table of bits that says which 64-bit hashes may be in a set.

Its size is fixed, so a larger set only lets more other hashes pass.  It saves
shuffling rows that have no partner; what passes is always checked exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25  # 2^25 bits, 4 MB


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """The bits of a column of hashes, joined in the tasks."""
    bit = F.expr(f"shiftrightunsigned({column}, {64 - BITS})")
    one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - BITS}) & 63 as int))")
    rows = hashes.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    known = np.zeros(1 << (BITS - 6), np.uint64)
    known[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return known


def may_hold(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are certainly not in the set."""
    bit = hashes >> np.uint64(64 - BITS)
    return (known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
