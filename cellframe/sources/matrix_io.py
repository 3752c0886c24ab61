"""Parquet scan and sink of the stored matrix and of the feature dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.schema import WIDTH_KEY, check_matrix_columns, width_of, with_width


def read_matrix(spark: SparkSession, path: str, n_features: int | None = None) -> DataFrame:
    """Read a stored matrix, finding ``id``, ``idx`` and ``quant`` by name.

    Fails when a column is missing or has another type.  The width comes from
    ``n_features`` when given, else from the metadata written with the data;
    it is attached to ``idx``.  Rows are returned as stored, invalid ones
    included.  Extra columns are passed through after the three.
    """
    df = spark.read.parquet(path)
    check_matrix_columns(df)
    extra = [c for c in df.columns if c not in ("id", "idx", "quant")]
    df = df.select("id", "idx", "quant", *extra)
    if n_features is None:
        meta = df.schema["idx"].metadata
        if WIDTH_KEY not in meta:
            return df
        n_features = int(meta[WIDTH_KEY])
    return with_width(df, n_features)


def write_matrix(df: DataFrame, path: str, mode: str = "errorifexists",
                 n_features: int | None = None) -> None:
    """Write a matrix as Parquet with its width in the ``idx`` metadata.

    The default mode fails when ``path`` exists.
    """
    check_matrix_columns(df)
    n = width_of(df, n_features)
    with_width(df, n).write.mode(mode).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Feature dictionary ``(feature int, gene_id string, gene_name string)``."""
    df = spark.read.parquet(path)
    for name in ("feature", "gene_id", "gene_name"):
        if name not in df.columns:
            raise ValueError(f"feature dictionary column {name!r} is missing")
    return df.select(F.col("feature").cast("int"), "gene_id", "gene_name")


def write_features(features: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write the feature dictionary; the width (row count) is recorded as
    metadata on ``feature``.  Returns the width."""
    n = features.count()
    meta = dict(features.schema["feature"].metadata)
    meta[WIDTH_KEY] = int(n)
    (features.withMetadata("feature", meta)
     .write.mode(mode).parquet(path))
    return n


def feature_width(features: DataFrame) -> int:
    """Width of the matrix described by a feature dictionary: its row count
    (taken from metadata when recorded)."""
    meta = features.schema["feature"].metadata
    if WIDTH_KEY in meta:
        return int(meta[WIDTH_KEY])
    return features.count()
