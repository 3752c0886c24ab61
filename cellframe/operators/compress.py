"""The stored matrix as one column-compressed file: pointers and entry arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellframe.schema import width_of
from cellframe.sources.matrix_io import write_features

LEADING_FEATURES = 16


def in_ranges(rows: DataFrame) -> DataFrame:
    """Rows dealt to ranges that ascend by ``id``, then ``idx``.

    Spark sends a sample of the keys to the driver to choose the ranges, so a
    key has only the first features of a cell.
    """
    return rows.repartitionByRange("id", F.slice("idx", 1, LEADING_FEATURES))


def compress(rows: DataFrame, features: DataFrame, base: str) -> DataFrame:
    """Write valid matrix rows to ``base`` in compressed form; returns the pointers ``col, barcode, start, stop``.

    Columns are in the order of ``id``, then ``idx``.  Spark sorts the rows into
    ranges, each range numbers its own rows and entries, and the sums of the ranges
    before it are added, so no task sees more than one range.  Writes ``pointers``,
    ``entries`` (``pos, feature, value``), ``genes`` and ``shape`` (features, columns).
    """
    spark, n = rows.sparkSession, width_of(rows)
    ranges = in_ranges(rows.select("id", "idx", "quant")).withColumn("part", F.spark_partition_id())
    ranges.write.parquet(f"{base}/_ranges")
    ranges = spark.read.schema(ranges.schema).parquet(f"{base}/_ranges")
    sizes = ranges.groupBy("part").agg(F.count("*").alias("rows"), F.sum(F.size("idx")).alias("entries"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = sizes.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("rows", "entries")])
    within = Window.partitionBy("part").orderBy("id", "idx").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.select("*", F.count(F.lit(1)).over(within).alias("place"), F.sum(F.size("idx")).over(within).alias("end")).join(offsets, "part")
    stop = F.col("end") + F.col("entries_before")
    placed = placed.select((F.col("place") + F.col("rows_before") - 1).alias("col"), F.col("id").alias("barcode"), (stop - F.size("idx")).alias("start"), stop.alias("stop"), "idx", "quant")
    placed.write.parquet(f"{base}/_columns")
    placed = spark.read.schema(placed.schema).parquet(f"{base}/_columns")

    pairs = F.posexplode(F.arrays_zip("idx", "quant")).alias("k", "pair")
    entries = placed.select("start", pairs).select((F.col("start") + F.col("k")).alias("pos"), F.col("pair.idx").alias("feature"), F.col("pair.quant").alias("value"))
    entries.write.parquet(f"{base}/entries")
    placed.select("col", "barcode", "start", "stop").write.parquet(f"{base}/pointers")
    write_features(features, f"{base}/genes")
    placed.agg(F.lit(n).alias("features"), F.count("*").alias("columns")).write.parquet(f"{base}/shape")
    return spark.read.parquet(f"{base}/pointers")
