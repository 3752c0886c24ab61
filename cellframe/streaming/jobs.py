"""Streaming versions of the map conversion, validation, profile, feature
means and source ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.functions.cells import has_nan, measurement_count, true_zero_count, valid_row
from cellframe.functions.checks import violations
from cellframe.operators.features import all_features
from cellframe.plans import tables
from cellframe.schema import MAPS_SCHEMA, MATRIX_SCHEMA, with_width
from cellframe.session import run_folder
from cellframe.sources.maps import from_maps, map_rejects
from cellframe.sources.matrix_io import read_matrix
from cellframe.streaming.inputs import parquet_stream
from cellframe.streaming.sinks import drain, latest_snapshot, snapshot_writer
from cellframe.streaming.source_state import assembled_cells, settle_cells, stream_assemble


def _stream(spark: SparkSession, schema: T.StructType, path: str, files: int | None) -> DataFrame:
    return parquet_stream(spark, schema, path, files)


def _append(df: DataFrame, path: str, checkpoint: str):
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", path))


def stream_maps_to_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          continuous: bool = False, files_per_batch: int | None = None):
    """Map-delivered cells appended to a Parquet matrix as they arrive;
    left-out rows go to a quarantine with a reason."""
    base = out_dir or run_folder(spark, "stream_maps_to_matrix")
    n = tables.width(spark, data_dir)
    src = _stream(spark, MAPS_SCHEMA, tables.table_path(data_dir, "cell_maps"), files_per_batch)
    queries = [
        _append(from_maps(src, n), f"{base}/matrix", f"{base}/_checkpoints/matrix"),
        _append(map_rejects(src, n), f"{base}/rejected", f"{base}/_checkpoints/rejected"),
    ]
    started = drain(queries, continuous)
    if continuous:
        return started
    return read_matrix(spark, f"{base}/matrix", n).select("id", "idx", "quant")


def stream_validate_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          continuous: bool = False, files_per_batch: int | None = None):
    """Rule violations of streamed rows, one row per (row, rule); valid rows
    are appended to the clean matrix, invalid ones as they are, with their
    reasons, to the quarantine."""
    base = out_dir or run_folder(spark, "stream_validate_cells")
    n = tables.width(spark, data_dir)
    src = _stream(spark, MATRIX_SCHEMA, tables.table_path(data_dir, "cells"), files_per_batch)
    bad = src.select("id", F.explode(violations(n)).alias("violation"))
    clean = src.filter(valid_row(n))
    invalid = src.withColumn("reasons", violations(n)).filter(F.size("reasons") > 0)
    queries = [
        _append(invalid, f"{base}/quarantine", f"{base}/_checkpoints/quarantine"),
        _append(bad, f"{base}/violations", f"{base}/_checkpoints/violations"),
        _append(with_width(clean, n), f"{base}/clean", f"{base}/_checkpoints/clean"),
    ]
    started = drain(queries, continuous)
    if continuous:
        return started
    return spark.read.parquet(f"{base}/violations")


def stream_matrix_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          continuous: bool = False, files_per_batch: int | None = None):
    """Running totals of the valid streamed rows; the profile is written
    after every micro-batch and the latest one is returned."""
    base = out_dir or run_folder(spark, "stream_matrix_profile")
    n = tables.width(spark, data_dir)
    src = _stream(spark, MATRIX_SCHEMA, tables.table_path(data_dir, "cells"), files_per_batch)
    totals = (src.filter(valid_row(n))
              .agg(F.count(F.lit(1)).alias("n_samples"),
                   F.sum(measurement_count("idx").cast("long")).alias("n_entries"),
                   F.sum(true_zero_count("quant").cast("long")).alias("n_true_zeros")))
    query = (totals.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{base}/_checkpoints/totals")
             .foreachBatch(snapshot_writer(f"{base}/snapshots")))
    started = drain([query], continuous)
    if continuous:
        return started
    snap = latest_snapshot(spark, f"{base}/snapshots",
                           "n_samples bigint, n_entries bigint, n_true_zeros bigint")
    summed = snap.agg(F.coalesce(F.sum("n_samples"), F.lit(0)).cast("long").alias("n_samples"),
                      F.coalesce(F.sum("n_entries"), F.lit(0)).cast("long").alias("n_entries"),
                      F.coalesce(F.sum("n_true_zeros"), F.lit(0)).cast("long").alias("n_true_zeros"))
    density = (F.col("n_entries").cast("double")
               / (F.col("n_samples") * F.lit(n)).cast("double"))
    return summed.select("n_samples", "n_entries",
                         F.when(F.col("n_samples") > 0, density).alias("density"), "n_true_zeros")


# Key of the per-feature running sums that carries the row count instead.
_ROW_COUNT_KEY = -1


def stream_feature_means(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         continuous: bool = False, files_per_batch: int | None = None):
    """Per-feature running sums and the running row count of usable rows,
    as one stateful aggregation keyed by feature (the row count under key
    -1), so the state is bounded by the width.  Means are read from the
    latest written snapshot."""
    base = out_dir or run_folder(spark, "stream_feature_means")
    n = tables.width(spark, data_dir)
    src = _stream(spark, MATRIX_SCHEMA, tables.table_path(data_dir, "cells"), files_per_batch)
    usable = src.filter(valid_row(n) & ~has_nan("quant"))
    marker = F.array(F.struct(F.lit(_ROW_COUNT_KEY).alias("feature"), F.lit(1.0).alias("value")))
    pairs = F.arrays_zip(F.col("idx").alias("feature"), F.col("quant").alias("value"))
    sums = (usable.select(F.inline(F.concat(marker, pairs)))
            .groupBy("feature").agg(F.sum("value").alias("total")))
    query = (sums.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{base}/_checkpoints/sums")
             .foreachBatch(snapshot_writer(f"{base}/snapshots")))
    started = drain([query], continuous)
    if continuous:
        return started
    snap = latest_snapshot(spark, f"{base}/snapshots", "feature int, total double", keys=["feature"])
    m = snap.filter(F.col("feature") == _ROW_COUNT_KEY).select(F.col("total").alias("m"))
    totals = snap.filter(F.col("feature") != _ROW_COUNT_KEY)
    rows = m.first()
    count = float(rows.m) if rows is not None else 0.0
    out = all_features(spark, n).join(totals, "feature", "left")
    mean = (F.coalesce(F.col("total"), F.lit(0.0)) / F.lit(count)) if count > 0 \
        else F.lit(None).cast("double")
    return out.select("feature", mean.alias("mean"))


def stream_ingest_source(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         continuous: bool = False, files_per_batch: int | None = None,
                         complete: bool = True):
    """Source pointers and entries streamed in any order; each cell is
    appended to the matrix once all of its entries have arrived.

    ``complete`` also returns cells with absent positions, made of the entries
    that are there.  They stay open: a later run replaces them as more arrives.
    """
    base = out_dir or run_folder(spark, "stream_ingest_source")
    n = tables.width(spark, data_dir)
    paths = [tables.table_path(data_dir, t) for t in ("source_cells", "source_entries")]
    started = stream_assemble(spark, *paths, n, base, files_per_batch, continuous)
    if continuous:
        return started
    if complete:
        settle_cells(spark, *paths, n, base)
    stored = assembled_cells(spark, base).filter(F.col("outcome") == "stored")
    return with_width(stored.select("id", "idx", "quant"), n)
