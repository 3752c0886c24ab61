"""The decomposition of all cells seen so far, kept current while cells arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.operators.row_sketch import svd_of_sketch, write_sketch
from cellframe.operators.subset import usable_rows
from cellframe.plans import tables
from cellframe.schema import MATRIX_SCHEMA
from cellframe.session import run_folder
from cellframe.streaming.inputs import parquet_stream
from cellframe.streaming.sinks import drain, latest_snapshot, snapshot_writer

STATE = "batch_id long, path string"
LOADINGS = "component int, feature int, loading double, singular_value double"


def sketch_writer(base: str, n: int):
    """A ``foreachBatch`` function that merges a batch into the sketch before it and writes the new loadings.

    Every attempt writes a sketch of its own and then notes its place, so a
    batch replayed after a restart starts from the batch before it again.
    """
    write_loadings = snapshot_writer(f"{base}/loadings")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = usable_rows(batch, n).select("idx", "quant")
        if batch_id > 0:
            notes = spark.read.schema(STATE).parquet(f"{base}/sketch_notes")
            last = notes.filter(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
            rows = rows.union(spark.read.schema("idx array<int>, quant array<double>").parquet(last.path))
        path = f"{base}/sketches/{batch_id}-{uuid.uuid4().hex}"
        sketch, place = write_sketch(rows, n, path)
        write_loadings(svd_of_sketch(sketch, n).loadings(spark), batch_id)
        spark.createDataFrame([(batch_id, place)], STATE).write.mode("append").parquet(f"{base}/sketch_notes")

    return write


def stream_svd(spark: SparkSession, data_dir: str, out_dir: str | None = None, continuous: bool = False, files_per_batch: int | None = None):
    """Rank-two decomposition of the uncentred matrix from a sketch that reads each cell once.

    With R the squares beyond the best rank two, a squared singular value is
    at most 0.01 R too small and never too large.  The state is one sketch of
    128 rows, however many cells have arrived.
    """
    base = out_dir or run_folder(spark, "stream_svd")
    source = parquet_stream(spark, MATRIX_SCHEMA, tables.table_path(data_dir, "cells"), files_per_batch)
    query = source.writeStream.option("checkpointLocation", f"{base}/_checkpoints/sketch").foreachBatch(sketch_writer(base, tables.width(spark, data_dir)))
    started = drain([query], continuous)
    return started if continuous else latest_snapshot(spark, f"{base}/loadings", LOADINGS, ["component", "feature"])
