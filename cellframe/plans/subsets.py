"""Jobs that load, save and subset the stored matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellframe.operators import subset
from cellframe.plans import tables
from cellframe.plans.profiles import SAMPLE_FRACTION, SAMPLE_SEED, _valid
from cellframe.session import run_folder
from cellframe.sources.matrix_io import read_matrix, write_matrix

PROJECTED_FEATURES = (0, 2)
RICH_MINIMUM = 2000


def load_matrix(spark: SparkSession, data_dir: str, n_features: int | None = None) -> DataFrame:
    """Every stored row as stored, columns found by name, width attached."""
    return tables.cells(spark, data_dir, n_features)


def save_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write the valid rows as a Parquet matrix with its width and return
    the rows read back."""
    path = out_dir or run_folder(spark, "save_matrix")
    write_matrix(_valid(spark, data_dir), path, mode=mode)
    return read_matrix(spark, path)


def select_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Project onto features 0 and 2 (absent values stored as 0.0), write
    the projection with the original width and return it as read back."""
    path = out_dir or run_folder(spark, "select_features")
    write_matrix(subset.select_features(_valid(spark, data_dir), PROJECTED_FEATURES), path)
    return read_matrix(spark, path)


def select_features_reindexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 0 and 2 renumbered as columns 0 and 1 of a width-2 matrix."""
    return subset.select_features(_valid(spark, data_dir), PROJECTED_FEATURES, reindex=True)


def select_features_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the stored entries of features 0 and 2; absent stays absent."""
    return subset.select_features(_valid(spark, data_dir), PROJECTED_FEATURES, fill_missing=False)


def select_features_by_name(spark: SparkSession, data_dir: str,
                            names: list[str] | None = None) -> DataFrame:
    """Project onto every feature carrying the given names (default: the
    names of features 0 and 2), absent values stored as 0.0."""
    genes = tables.genes(spark, data_dir)
    if names is None:
        names = [r.gene_name for r in genes.filter(genes.feature.isin(*PROJECTED_FEATURES)).collect()]
    chosen = subset.features_named(genes, names)
    return subset.select_features(_valid(spark, data_dir), chosen)


def filter_min_measurements(spark: SparkSession, data_dir: str, minimum: int = RICH_MINIMUM,
                            out_dir: str | None = None) -> DataFrame:
    """Keep valid rows with at least ``minimum`` measurements, write them as
    a matrix (failing if the target exists) and return them as read back."""
    path = out_dir or run_folder(spark, "filter_min_measurements")
    write_matrix(subset.filter_min_measurements(_valid(spark, data_dir), minimum), path)
    return read_matrix(spark, path)


def sample_cells(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                 seed: int = SAMPLE_SEED) -> DataFrame:
    """Repeatable one-in-a-thousand sample of stored rows by id."""
    return subset.sample_rows(tables.cells(spark, data_dir), fraction, seed)


# DuckDB SQL stating what the jobs above return.
_V = f"WITH valid AS ({tables.VALID_CELLS_SQL})"
_AT = "coalesce(quant[list_position(idx, {f})], 0.0)"

LOAD_MATRIX_SQL = "SELECT id, idx, quant FROM cells"

VALID_CELLS_SQL = f"{_V} SELECT id, idx, quant FROM valid"

SELECT_FEATURES_SQL = f"""{_V}
SELECT id, [0, 2]::INT[] AS idx, [{_AT.format(f=0)}, {_AT.format(f=2)}]::DOUBLE[] AS quant
FROM valid"""

SELECT_FEATURES_REINDEXED_SQL = f"""{_V}
SELECT id, [0, 1]::INT[] AS idx, [{_AT.format(f=0)}, {_AT.format(f=2)}]::DOUBLE[] AS quant
FROM valid"""

SELECT_FEATURES_UNFILLED_SQL = f"""{_V}
SELECT id, list_filter(idx, lambda x: x IN (0, 2))::INT[] AS idx,
       list_filter(quant, lambda x, i: idx[i] IN (0, 2))::DOUBLE[] AS quant
FROM valid"""

SELECT_FEATURES_BY_NAME_SQL = f"""{_V},
chosen AS (SELECT list(feature ORDER BY feature) AS fs FROM genes
           WHERE gene_name IN (SELECT gene_name FROM genes WHERE feature IN (0, 2)))
SELECT id, chosen.fs::INT[] AS idx,
       list_transform(chosen.fs, lambda f: coalesce(quant[list_position(idx, f)], 0.0))::DOUBLE[]
           AS quant
FROM valid CROSS JOIN chosen"""

FILTER_MIN_MEASUREMENTS_SQL = f"{_V} SELECT id, idx, quant FROM valid WHERE len(idx) >= 2000"

SAMPLE_CELLS_SQL = """
SELECT id, idx, quant FROM cells
WHERE ('0x' || substr(md5('0:' || id), 1, 8))::UBIGINT < 0.001 * 4294967296"""
