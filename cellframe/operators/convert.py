"""Conversions between the stored matrix and other shapes: long-form
entries, sorted rows, dense rows, MLlib vectors and a feature-major matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.operators.linalg import check_broadcast_size
from cellframe.schema import width_of, with_width


def to_entries(m: DataFrame) -> DataFrame:
    """``(id, feature, value)``, one row per stored pair: stored zeros are
    present and absent values are absent."""
    pairs = F.arrays_zip(F.col("idx").alias("feature"), F.col("quant").alias("value"))
    return m.select("id", F.inline(pairs))


def from_entries(entries: DataFrame, n_features: int) -> DataFrame:
    """Matrix rows from long-form entries, one row per id.

    Entries of the same (id, feature) are summed first, so an id spread over
    many rows (or holding many entries) is combined map-side and the final
    per-id list is bounded by the width.
    """
    per_pair = (entries.groupBy("id", "feature")
                .agg(F.sum("value").alias("value")))
    rows = (per_pair.groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("p"))
            .select("id", F.col("p.feature").cast("array<int>").alias("idx"),
                    F.col("p.value").cast("array<double>").alias("quant")))
    return with_width(rows, n_features)


def sort_entries(m: DataFrame) -> DataFrame:
    """Each row's (index, value) pairs in ascending index order.

    Pairs with equal index are ordered by value with NaN last and -0.0
    before 0.0.  Indices are cast to int and values to double.
    """
    pairs = F.transform(
        F.arrays_zip(F.col("idx").cast("array<int>").alias("i"),
                     F.col("quant").cast("array<double>").alias("v")),
        lambda e: F.struct(
            e["i"].alias("i"), e["v"].alias("v"),
            F.when((e["v"] == 0.0) & e["v"].cast("string").startswith("-"), 0)
             .otherwise(1).alias("s")),
    )
    rest = [c for c in m.columns if c not in ("id", "idx", "quant")]
    out = (m.withColumn("__p", F.array_sort(pairs))
           .select("id", F.col("__p.i").alias("idx"), F.col("__p.v").alias("quant"), *rest))
    meta = m.schema["idx"].metadata
    return out.withMetadata("idx", dict(meta)) if meta else out


_VECTOR_JSON = T.StructType([T.StructField("v", VectorUDT())])


def to_vectors(m: DataFrame, n_features: int | None = None, column: str = "features") -> DataFrame:
    """Sparse MLlib vectors of width n from the arrays (zeros, NaN kept).

    The conversion goes through the vector type's JSON form, so it stays in
    the JVM.  Bad indices are not rejected here: validate untrusted rows
    first.
    """
    n = width_of(m, n_features)
    as_json = F.to_json(F.struct(F.struct(
        F.lit(0).cast("byte").alias("type"), F.lit(n).alias("size"),
        F.col("idx").alias("indices"), F.col("quant").alias("values")).alias("v")))
    rest = [c for c in m.columns if c not in ("idx", "quant")]
    return m.select(*rest, F.from_json(as_json, _VECTOR_JSON)["v"].alias(column))


def vector_fields(df: DataFrame, column: str = "features") -> DataFrame:
    """The stored fields of a vector column: type, size, indices, values."""
    raw = F.unwrap_udt(F.col(column))
    rest = [c for c in df.columns if c != column]
    return df.select(*rest, raw["type"].alias("type"), raw["size"].alias("size"),
                     raw["indices"].alias("indices"), raw["values"].alias("values"))


def from_vectors(df: DataFrame, column: str = "features") -> DataFrame:
    """Matrix arrays from sparse or dense vectors, keeping stored zeros.

    Sparse vectors give their own indices and values; dense vectors give
    every position 0..size-1.  The width is the vectors' size when all agree.
    """
    raw = F.unwrap_udt(F.col(column))
    size = F.coalesce(raw["size"], F.size(raw["values"]))
    idx = F.when(raw["type"] == 0, raw["indices"]).otherwise(
        F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>")))
    rest = [c for c in df.columns if c not in (column, "id")]
    return df.select("id", idx.cast("array<int>").alias("idx"),
                     raw["values"].cast("array<double>").alias("quant"), *rest)


def _dense_kernel(n: int, max_values: int, shift_ref=None):
    def run(batches):
        shift = None
        if shift_ref is not None:
            shift = shift_ref.value if hasattr(shift_ref, "value") else shift_ref
        step = max(1, max_values // max(n, 1))
        for rb in batches:
            ids, idx, quant = rb.column(0), rb.column(1), rb.column(2)
            for lo in range(0, rb.num_rows, step):
                rows = min(rb.num_rows, lo + step) - lo
                i_part = idx.slice(lo, rows)
                q_part = quant.slice(lo, rows)
                offs = np.asarray(i_part.offsets)
                flat_i = np.asarray(i_part.flatten(), dtype=np.int64)
                flat_q = np.asarray(q_part.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
                dense = np.zeros((rows, n), dtype=np.float64)
                r = np.repeat(np.arange(rows), np.diff(offs))
                dense[r, flat_i] = flat_q
                if shift is not None:
                    dense -= shift[None, :]
                values = pa.array(dense.reshape(-1), type=pa.float64())
                offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * n, type=pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(lo, rows), pa.ListArray.from_arrays(offsets, values)],
                    names=["id", "dense"])
    return run


def to_dense(valid: DataFrame, n_features: int | None = None,
             max_values_per_batch: int = 4_000_000) -> DataFrame:
    """``(id, dense array<double>)``: all n values, absent ones as 0.0.

    Dense rows are n values each however sparse the input, so output
    batches are bounded by value count; the scatter runs per partition with
    no shuffle.  Input must be valid rows.
    """
    n = width_of(valid, n_features)
    schema = T.StructType([T.StructField("id", T.StringType()),
                           T.StructField("dense", T.ArrayType(T.DoubleType()))])
    return (valid.select("id", "idx", "quant")
            .mapInArrow(_dense_kernel(n, max_values_per_batch), schema))


def centred_dense(valid: DataFrame, means: np.ndarray,
                  max_values_per_batch: int = 4_000_000) -> DataFrame:
    """``(id, centred array<double>)``: each dense row minus ``means``.

    ``means`` (one value per feature) is broadcast; rows are expanded per
    partition with no shuffle.  Input must be valid rows.
    """
    mu = np.ascontiguousarray(np.asarray(means, dtype=np.float64))
    n = mu.shape[0]
    check_broadcast_size(mu)
    ref = valid.sparkSession.sparkContext.broadcast(mu)
    schema = T.StructType([T.StructField("id", T.StringType()),
                           T.StructField("dense", T.ArrayType(T.DoubleType()))])
    out = (valid.select("id", "idx", "quant")
           .mapInArrow(_dense_kernel(n, max_values_per_batch, ref), schema))
    return out.withColumnRenamed("dense", "centred")


def transpose_blocks(valid: DataFrame, prefix_chars: int = 3) -> DataFrame:
    """Feature-major matrix in blocks: per stored feature and id block, the
    cells storing the feature.

    ``feature, block, n_cells, ids, values``; a block holds the ids that
    start with the same ``prefix_chars`` characters, so blocks in ascending
    ``block`` order are ids in ascending binary order, and a widely stored
    feature is spread over many blocks (64 for three letters of a
    four-letter barcode alphabet) instead of one group.  Entries inside a
    block are sorted by id, then value with NaN last.
    """
    e = to_entries(valid).withColumn("block", F.substring("id", 1, int(prefix_chars)))
    return (e.groupBy("feature", "block")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.array_sort(F.collect_list(F.struct("id", "value"))).alias("p"))
            .select("feature", "block", "n_cells", F.col("p.id").alias("ids"),
                    F.col("p.value").alias("values")))


def transpose(valid: DataFrame, prefix_chars: int = 2) -> DataFrame:
    """Feature-major matrix: per stored feature, the cells storing it.

    ``feature, n_cells, ids, values``; entries sorted by id (binary order),
    then value with NaN last.  The sorting runs on the blocks of
    ``transpose_blocks``; a feature's row is then only the concatenation of
    its sorted blocks.  The row still holds one entry per cell storing the
    feature, so for matrices of many millions of cells use
    ``transpose_blocks`` directly.
    """
    blocks = transpose_blocks(valid, prefix_chars)
    parts = F.array_sort(F.collect_list(F.struct("block", "ids", "values")))
    return (blocks.groupBy("feature")
            .agg(F.sum("n_cells").alias("n_cells"), parts.alias("b"))
            .select("feature", "n_cells", F.flatten(F.col("b.ids")).alias("ids"),
                    F.flatten(F.col("b.values")).alias("values")))
