"""Jobs that convert the stored matrix to other shapes and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.operators import convert
from cellframe.operators.compress import compress
from cellframe.plans import tables
from cellframe.plans.profiles import _valid
from cellframe.session import run_folder


def matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored entry of the valid rows."""
    return convert.to_entries(_valid(spark, data_dir))


def dense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid row as n values, absent as 0.0."""
    return convert.to_dense(_valid(spark, data_dir))


def sort_cell_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with null-free, equally long arrays, pairs in index order."""
    m = tables.cells(spark, data_dir)
    ok = (F.col("idx").isNotNull() & F.col("quant").isNotNull()
          & (F.size("idx") == F.size("quant"))
          & F.forall("idx", lambda x: x.isNotNull())
          & F.forall("quant", lambda x: x.isNotNull()))
    return convert.sort_entries(m.filter(F.coalesce(ok, F.lit(False))))


def cells_to_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows as sparse vectors of the matrix width, shown by field."""
    vecs = convert.to_vectors(_valid(spark, data_dir))
    return convert.vector_fields(vecs).select("id", "size", "indices", "values")


def transpose_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-major form of the valid rows."""
    return convert.transpose(_valid(spark, data_dir))


def export_compressed_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The valid rows as one column-compressed file for tools outside the cluster; returns its pointers."""
    base = out_dir or run_folder(spark, "export_compressed_matrix")
    return compress(_valid(spark, data_dir), tables.genes(spark, data_dir), base)


# DuckDB SQL stating what the jobs above return.
_V = f"WITH valid AS ({tables.VALID_CELLS_SQL})"

MATRIX_ENTRIES_SQL = f"""{_V}
SELECT id, unnest(idx)::INT AS feature, unnest(quant)::DOUBLE AS value FROM valid"""

DENSE_ROWS_SQL = f"""{_V}
SELECT id, list_transform(range({tables.WIDTH_SQL}),
                          lambda f: coalesce(quant[list_position(idx, f::INT)], 0.0))::DOUBLE[]
           AS dense
FROM valid"""

CELLS_TO_VECTORS_SQL = f"""{_V}
SELECT id, {tables.WIDTH_SQL}::INT AS size, idx AS indices, quant AS "values" FROM valid"""

TRANSPOSE_TO_FEATURES_SQL = f"""{_V},
e AS (SELECT id, unnest(idx) AS feature, unnest(quant) AS value FROM valid)
SELECT feature::INT AS feature, count(*)::BIGINT AS n_cells,
       list(id ORDER BY id, value) AS ids, list(value ORDER BY id, value)::DOUBLE[] AS "values"
FROM e GROUP BY feature"""

EXPORT_COMPRESSED_MATRIX_SQL = f"""
SELECT row_number() OVER place - 1 AS col, id AS barcode, (sum(len(idx)) OVER place - len(idx))::BIGINT AS start, (sum(len(idx)) OVER place)::BIGINT AS stop
FROM ({tables.VALID_CELLS_SQL})
WINDOW place AS (ORDER BY id, idx ROWS UNBOUNDED PRECEDING)"""
