"""Loading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellframe.schema import (
    MAPS_SCHEMA,
    SOURCE_CELLS_SCHEMA,
    SOURCE_ENTRIES_SCHEMA,
)
from cellframe.sources.matrix_io import feature_width, read_features, read_matrix


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature dictionary."""
    return read_features(spark, table_path(data_dir, "genes"))


def width(spark: SparkSession, data_dir: str) -> int:
    """Matrix width: the row count of the feature dictionary."""
    return feature_width(genes(spark, data_dir))


def cells(spark: SparkSession, data_dir: str, n_features: int | None = None) -> DataFrame:
    """The stored matrix as stored, with the width attached."""
    n = width(spark, data_dir) if n_features is None else n_features
    return read_matrix(spark, table_path(data_dir, "cells"), n)


def cell_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells delivered as index -> value maps."""
    return spark.read.schema(MAPS_SCHEMA).parquet(table_path(data_dir, "cell_maps"))


def source_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell pointers of the column-compressed source, read with its schema."""
    return spark.read.schema(SOURCE_CELLS_SCHEMA).parquet(table_path(data_dir, "source_cells"))


def source_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry arrays of the column-compressed source, read with its schema."""
    return spark.read.schema(SOURCE_ENTRIES_SCHEMA).parquet(table_path(data_dir, "source_entries"))


# DuckDB SQL (tables registered as views under their names) for
# the rows every matrix job works on.  The width is the row count of genes.
WIDTH_SQL = "(SELECT count(*) FROM genes)"

# Valid rows: both arrays present, null-free and equally long, indices
# strictly ascending inside [0, width).
VALID_CELLS_SQL = f"""
SELECT id, idx, quant FROM cells
WHERE idx IS NOT NULL AND quant IS NOT NULL
  AND len(idx) = len(quant)
  AND len(list_filter(idx, lambda x: x IS NULL)) = 0
  AND len(list_filter(quant, lambda x: x IS NULL)) = 0
  AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)
  AND coalesce(list_min(idx) >= 0 AND list_max(idx) < {WIDTH_SQL}, true)
"""

# Usable rows: valid rows holding no NaN, the rows numeric fits use.
USABLE_CELLS_SQL = f"""
SELECT * FROM ({VALID_CELLS_SQL}) AS v
WHERE len(list_filter(quant, lambda x: isnan(x))) = 0
"""

# Repeatable one-in-a-thousand sample of usable rows by MD5 of '0:<id>'.
SAMPLED_USABLE_CELLS_SQL = f"""
SELECT * FROM ({USABLE_CELLS_SQL}) AS u
WHERE ('0x' || substr(md5('0:' || id), 1, 8))::UBIGINT < 0.001 * 4294967296
"""
