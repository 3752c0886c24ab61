"""File-stream inputs.

A table may be a folder of Parquet files (the usual layout, where new
files are dropped in as data arrives) or one Parquet file.  A file stream
watches a folder, so a single file is streamed by watching its folder
with a filter on the file's name.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_BYTES = 128 << 20


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return os.path.isfile(path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def parquet_stream(spark: SparkSession, schema: T.StructType, path: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` taking at most
    ``files_per_batch`` new files per micro-batch.

    Without that number a micro-batch takes new files up to BATCH_BYTES in
    all, so that the batches grow with the data and not with its files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if is_single_file(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
