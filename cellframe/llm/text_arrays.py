"""Texts of Arrow batches as NumPy arrays: bytes, words and hashes of word windows.

A *word* is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z.  Everything works on the UTF-8 bytes of a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=np.uint8)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[65:91] = IS_WORD[128:] = 1

_BYTE_FACTORS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))
_WINDOW_FACTOR = np.uint64(0xD1342543DE82EF95)


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(where, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(run)) + 1
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if stop > start:
            yield batch.slice(start, stop - start)


def per_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str, limit: int = SLICE_BYTES):
    """A function for ``mapInArrow`` that applies ``work`` to runs of rows of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, column, limit):
                yield work(part)

    return run


class Words(NamedTuple):
    """Words of a run of texts, in order."""

    start: np.ndarray  # first byte of each word
    first: np.ndarray  # first word of each text, and the number of words at the end
    hash: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash every word; equal words have equal hashes on every machine."""
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    inside = IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= 1 - inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(start, first, np.zeros(0, np.uint64))
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    values = (LOWER[data[start[0] :]] * inside[start[0] :]).astype(np.uint64)
    values *= _BYTE_FACTORS[place & 4095]
    return Words(start, first, mix(np.add.reduceat(values, start - start[0])))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = max(0, len(words.hash) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= _WINDOW_FACTOR
        total += words.hash[k : k + n]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return mix(total), text[:n] == text[size - 1 : size - 1 + n]


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values``, one per word, over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name = f"_{name}"
    return name


def with_column_from_text(docs: DataFrame, text_col: str, name: str, kind: DataType, work: Callable[[pa.Array], pa.Array], limit: int = SLICE_BYTES) -> DataFrame:
    """All columns of ``docs`` and a new one that ``work`` makes from runs of texts."""
    at = docs.columns.index(text_col)

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, work(batch.column(at))], names=[*batch.schema.names, name])

    schema = StructType([*docs.schema.fields, StructField(name, kind)])
    return docs.mapInArrow(per_slice(add, text_col, limit), schema)
