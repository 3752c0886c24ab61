"""Streaming assembly of column-compressed source cells.

Pointers ``(library, col, barcode, start, stop)`` and entries
``(library, pos, feature, value)`` arrive as two file streams, in any order
and with exact repeats.  A cell is complete when every position of its
range ``[start, stop)`` has arrived, as in any column-compressed file.
Assembly runs as two streaming queries, each with one stateful operator:

1. Pieces, keyed by ``(library, block)`` with ``block = pos div B``.  A
   key's state holds the block's entries that no finished cell has claimed
   and the pointers whose range touches the block.  When every position of
   a pointer's part of the block is present, that part is emitted as a
   piece and its entries leave the state, so a key never holds more than
   ``B`` entries however large a library grows.
2. Cells, keyed by ``(library, col)``: pieces are collected until every
   block of the range is in; the cell is then checked and emitted once, as
   a matrix row or as a rejected cell with a reason.

Pointers with ``stop < start`` are written to a quarantine of their own.
All three queries write to Parquet file sinks with checkpoints, so a
restart resumes without losing or repeating pieces or cells.

Some cells never become complete this way: those with positions that no entry
has, and those that share entries with a cell that claimed them.  Only the end
of the input tells that nothing is missing.  ``settle_cells`` then assembles
these few from the source folders, as the batch ingest does.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from cellframe.schema import SOURCE_CELLS_SCHEMA, SOURCE_ENTRIES_SCHEMA, with_width
from cellframe.sources import compressed
from cellframe.streaming.inputs import parquet_stream
from cellframe.streaming.sinks import drain

BLOCK_SIZE = 1 << 16
# A cell with more positions can't have distinct features; it waits for the end of the input.
LONGEST_RANGE = 1 << 24

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("library", _I), T.StructField("block", _L),
    T.StructField("is_pointer", T.BooleanType()),
    T.StructField("col", _L), T.StructField("barcode", _S),
    T.StructField("start", _L), T.StructField("stop", _L),
    T.StructField("pos", _L), T.StructField("feature", _I), T.StructField("value", _I),
])

PIECE_SCHEMA = T.StructType([
    T.StructField("library", _I), T.StructField("col", _L), T.StructField("barcode", _S),
    T.StructField("block", _L), T.StructField("n_blocks", _L),
    T.StructField("pos", T.ArrayType(_L)), T.StructField("features", T.ArrayType(_I)),
    T.StructField("values", T.ArrayType(_I)),
])

_BLOCK_STATE = T.StructType([
    T.StructField("e_pos", T.ArrayType(_L)), T.StructField("e_feature", T.ArrayType(_I)),
    T.StructField("e_value", T.ArrayType(_I)),
    T.StructField("p_col", T.ArrayType(_L)), T.StructField("p_barcode", T.ArrayType(_S)),
    T.StructField("p_start", T.ArrayType(_L)), T.StructField("p_stop", T.ArrayType(_L)),
    T.StructField("d_col", T.ArrayType(_L)), T.StructField("d_start", T.ArrayType(_L)),
    T.StructField("d_stop", T.ArrayType(_L)),
])

CELL_SCHEMA = T.StructType([
    T.StructField("library", _I), T.StructField("col", _L), T.StructField("barcode", _S),
    T.StructField("id", _S), T.StructField("idx", T.ArrayType(_I)),
    T.StructField("quant", T.ArrayType(T.DoubleType())), T.StructField("reason", _S),
    T.StructField("outcome", _S),
])

_CELL_STATE = T.StructType([
    T.StructField("emitted", T.BooleanType()), T.StructField("barcode", _S),
    T.StructField("n_blocks", _L), T.StructField("blocks", T.ArrayType(_L)),
    T.StructField("pos", T.ArrayType(_L)), T.StructField("features", T.ArrayType(_I)),
    T.StructField("values", T.ArrayType(_I)),
])


def _arr(values, dtype) -> np.ndarray:
    return np.asarray([] if values is None else list(values), dtype=dtype)


def _pieces_of_block(block_size: int):
    """State function of the piece operator (see the module docstring)."""
    def run(key, batches, state):
        library, block = int(key[0]), int(key[1])
        if state.exists:
            s = state.get
            e_pos, e_feat, e_val = _arr(s[0], np.int64), _arr(s[1], np.int32), _arr(s[2], np.int32)
            pointers = {int(c): (b, int(a), int(z)) for c, b, a, z in zip(s[3], s[4], s[5], s[6], strict=True)}
            d_col, d_start, d_stop = _arr(s[7], np.int64), _arr(s[8], np.int64), _arr(s[9], np.int64)
        else:
            e_pos, e_feat, e_val = (np.zeros(0, np.int64), np.zeros(0, np.int32),
                                    np.zeros(0, np.int32))
            pointers = {}
            d_col, d_start, d_stop = (np.zeros(0, np.int64),) * 3
        done_cols = set(d_col.tolist())
        new_pos, new_feat, new_val = [e_pos], [e_feat], [e_val]
        for pdf in batches:
            ent = pdf[~pdf["is_pointer"]]
            if len(ent):
                new_pos.append(ent["pos"].to_numpy(np.int64))
                new_feat.append(ent["feature"].to_numpy(np.int32))
                new_val.append(ent["value"].to_numpy(np.int32))
            for r in pdf[pdf["is_pointer"]].itertuples(index=False):
                if int(r.col) not in done_cols:
                    pointers[int(r.col)] = (r.barcode, int(r.start), int(r.stop))
        pos, first = np.unique(np.concatenate(new_pos), return_index=True)
        feat = np.concatenate(new_feat)[first]
        val = np.concatenate(new_val)[first]
        if d_start.size and pos.size:
            order = np.argsort(d_start)
            ds, dz = d_start[order], d_stop[order]
            k = np.searchsorted(ds, pos, side="right") - 1
            claimed = (k >= 0) & (pos < dz[np.maximum(k, 0)])
            pos, feat, val = pos[~claimed], feat[~claimed], val[~claimed]

        lo_block, hi_block = block * block_size, (block + 1) * block_size
        keep = np.ones(pos.size, dtype=bool)
        out = []
        done_c, done_a, done_z = list(d_col), list(d_start), list(d_stop)
        for col in sorted(pointers):
            barcode, start, stop = pointers[col]
            lo, hi = max(start, lo_block), min(stop, hi_block)
            a, z = np.searchsorted(pos, lo), np.searchsorted(pos, hi)
            if stop > start and z - a != hi - lo:
                continue
            n_blocks = (stop - 1) // block_size - start // block_size + 1 if stop > start else 1
            out.append((library, col, barcode, block, n_blocks,
                        pos[a:z].tolist(), feat[a:z].tolist(), val[a:z].tolist()))
            keep[a:z] = False
            done_c.append(col)
            done_a.append(lo)
            done_z.append(hi)
        for col in done_c[len(d_col):]:
            pointers.pop(col, None)
        pos, feat, val = pos[keep], feat[keep], val[keep]
        cols = sorted(pointers)
        state.update((pos.tolist(), feat.tolist(), val.tolist(),
                      cols, [pointers[c][0] for c in cols], [pointers[c][1] for c in cols],
                      [pointers[c][2] for c in cols],
                      [int(x) for x in done_c], [int(x) for x in done_a], [int(x) for x in done_z]))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in PIECE_SCHEMA.fields])
    return run


def _cells_of_pieces(n_features: int):
    """State function of the cell operator (see the module docstring)."""
    def run(key, batches, state):
        library, col = int(key[0]), int(key[1])
        if state.exists:
            s = state.get
            if s[0]:
                for _ in batches:
                    pass
                return
            barcode, n_blocks = s[1], int(s[2])
            blocks, pos, feats, vals = list(s[3]), [s[4]], [s[5]], [s[6]]
        else:
            barcode, n_blocks, blocks, pos, feats, vals = None, 0, [], [], [], []
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                if int(r.block) in blocks:
                    continue
                barcode, n_blocks = r.barcode, int(r.n_blocks)
                blocks.append(int(r.block))
                pos.append(r.pos)
                feats.append(r.features)
                vals.append(r.values)
        pos, feats, vals = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (pos, feats, vals))
        if len(blocks) < n_blocks:
            state.update((False, barcode, n_blocks, blocks, pos.tolist(), feats.tolist(), vals.tolist()))
            return
        state.update((True, barcode, n_blocks, [], [], [], []))
        order = np.argsort(pos, kind="stable")
        f, v = feats[order], vals[order].astype(np.float64)
        reason = None
        if np.unique(f).size < f.size:
            reason = "repeated_feature"
        elif f.size and (f.min() < 0 or f.max() >= n_features):
            reason = "feature_out_of_range"
        if reason is None:
            by_feature = np.argsort(f, kind="stable")
            row = (library, col, barcode, barcode.replace("-", ""),
                   f[by_feature].astype(np.int32).tolist(), v[by_feature].tolist(), None, "stored")
        else:
            row = (library, col, barcode, barcode.replace("-", ""), None, None, reason, "rejected")
        yield pd.DataFrame([row], columns=[x.name for x in CELL_SCHEMA.fields])
    return run


def _arrivals(pointers: DataFrame, entries: DataFrame, block_size: int) -> DataFrame:
    """Pointers (one row per block their range touches) and entries in one
    stream keyed by ``(library, block)``."""
    b = F.lit(int(block_size))
    first = F.floor(F.col("start") / b).cast("long")
    last = F.floor((F.col("stop") - 1) / b).cast("long")
    blocks = F.when(F.col("stop") > F.col("start"), F.sequence(first, last)).otherwise(F.array(first))
    none = {name: F.lit(None).cast(dtype) for name, dtype in
            (("col", "long"), ("barcode", "string"), ("start", "long"), ("stop", "long"),
             ("pos", "long"), ("feature", "int"), ("value", "int"))}
    p = (pointers.filter((F.col("stop") >= F.col("start")) & (F.col("stop") - F.col("start") <= LONGEST_RANGE))
         .select("library", F.explode(blocks).alias("block"), F.lit(True).alias("is_pointer"),
                 "col", "barcode", "start", "stop", none["pos"].alias("pos"),
                 none["feature"].alias("feature"), none["value"].alias("value")))
    e = entries.select("library", F.floor(F.col("pos") / b).cast("long").alias("block"),
                       F.lit(False).alias("is_pointer"), none["col"].alias("col"),
                       none["barcode"].alias("barcode"), none["start"].alias("start"),
                       none["stop"].alias("stop"), "pos", "feature", "value")
    return p.unionByName(e)


def stream_assemble(spark: SparkSession, pointers_path: str, entries_path: str,
                    n_features: int, base: str, files_per_batch: int | None = None,
                    continuous: bool = False, block_size: int = BLOCK_SIZE):
    """Run the assembly over the two source folders into ``base``.

    Writes ``base/pieces``, ``base/cells`` (partitioned by ``outcome``:
    ``stored`` matrix rows and ``rejected`` cells with a reason) and
    ``base/rejected_pointers``; checkpoints live in ``base/_checkpoints``.
    Returns the started queries when ``continuous``, else waits for the
    input present at the start to be processed.
    """
    def stream(schema, path):
        return parquet_stream(spark, schema, path, files_per_batch)

    pointers = stream(SOURCE_CELLS_SCHEMA, pointers_path)
    entries = stream(SOURCE_ENTRIES_SCHEMA, entries_path)
    pieces = (_arrivals(pointers, entries, block_size)
              .groupBy("library", "block")
              .applyInPandasWithState(_pieces_of_block(block_size), PIECE_SCHEMA, _BLOCK_STATE,
                                      "append", GroupStateTimeout.NoTimeout))
    bad = (pointers.filter(F.col("stop") < F.col("start")).dropDuplicates(["library", "col"])
           .withColumn("reason", F.lit("bad_range")))

    def sink(df, name, partition=None):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/_checkpoints/{name}")
             .option("path", f"{base}/{name}"))
        return w.partitionBy(partition) if partition else w

    first = drain([sink(pieces, "pieces"), sink(bad, "rejected_pointers")], continuous)
    pieces_in = parquet_stream(spark, PIECE_SCHEMA, f"{base}/pieces")
    cells = (pieces_in.groupBy("library", "col")
             .applyInPandasWithState(_cells_of_pieces(int(n_features)), CELL_SCHEMA, _CELL_STATE,
                                     "append", GroupStateTimeout.NoTimeout))
    second = drain([sink(with_width(cells, int(n_features)), "cells", "outcome")], continuous)
    return first + second


def _finished(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table that may not have been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


SETTLEMENT_SCHEMA = "number int, path string"


def _settled(spark: SparkSession, base: str) -> DataFrame:
    """Cells of the latest settlement that was committed."""
    last = _finished(spark, f"{base}/settlements", SETTLEMENT_SCHEMA).orderBy(F.desc("number")).first()
    return spark.read.schema(CELL_SCHEMA).parquet(last.path) if last else spark.createDataFrame([], CELL_SCHEMA)


def settle_cells(spark: SparkSession, pointers_path: str, entries_path: str, n_features: int, base: str) -> None:
    """Assemble the cells that are still open from the entries that are there.

    A settlement is provisional: the streams keep its cells open, the next
    settlement replaces it, and a cell whose entries all arrive later counts as
    the streams emit it.  Of the entries, only the blocks that open cells touch
    are joined.  Each settlement goes to a folder of its own and counts once
    ``base/settlements`` lists it.
    """
    pointers = compressed.usable_pointers(compressed.distinct_pointers(spark.read.schema(SOURCE_CELLS_SCHEMA).parquet(pointers_path)))
    entries = spark.read.schema(SOURCE_ENTRIES_SCHEMA).parquet(entries_path)
    done = _finished(spark, f"{base}/cells", CELL_SCHEMA).select("library", "col")
    still = pointers.join(done, ["library", "col"], "left_anti")
    path = f"{base}/settled/{uuid.uuid4().hex}"
    still.write.parquet(f"{path}/pointers")
    still = spark.read.schema(SOURCE_CELLS_SCHEMA).parquet(f"{path}/pointers")
    if still.isEmpty():
        return
    block = F.floor(F.col("pos") / F.lit(compressed.BLOCK_SIZE)).cast("long")
    present = entries.select("library", block.alias("block"))
    touched = compressed.pointer_blocks(still, present).select("library", "block").distinct()
    near = entries.withColumn("block", block).join(touched, ["library", "block"], "left_semi").select(*entries.columns)
    compressed.assemble(still, near, n_features).write.partitionBy("outcome").parquet(f"{path}/cells")
    number = _finished(spark, f"{base}/settlements", SETTLEMENT_SCHEMA).count()
    spark.createDataFrame([(number, f"{path}/cells")], SETTLEMENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/settlements")


def assembled_cells(spark: SparkSession, base: str) -> DataFrame:
    """Every cell once: from the streams, and from the latest settlement if they haven't finished it."""
    settled = _settled(spark, base)
    streamed = _finished(spark, f"{base}/cells", CELL_SCHEMA)
    return settled.join(streamed.select("library", "col"), ["library", "col"], "left_anti").select(*streamed.columns).union(streamed)
