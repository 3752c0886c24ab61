"""Jobs that check the stored matrix and the feature dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.operators import validate
from cellframe.plans import tables
from cellframe.session import run_folder
from cellframe.sources.matrix_io import read_matrix, write_features, write_matrix


def validate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (stored row, broken rule)."""
    return validate.violation_rows(tables.cells(spark, data_dir))


def quarantine_invalid_cells(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write valid rows as the clean matrix and invalid rows with reasons as
    the quarantine; return the quarantine as read back.

    One write puts every row into ``outcome=clean`` or ``outcome=quarantine``
    below the output folder.
    """
    base = out_dir or run_folder(spark, "quarantine_invalid_cells")
    tagged = validate.with_reasons(tables.cells(spark, data_dir))
    outcome = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    tagged = tagged.select("id", "idx", "quant", "reasons", outcome.alias("outcome"))
    tagged.write.partitionBy("outcome").parquet(base)
    written = spark.read.schema(tagged.schema).parquet(base)
    return written.filter(F.col("outcome") == "quarantine").drop("outcome")


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by two or more stored rows and how many versions differ."""
    return validate.repeated_ids(tables.cells(spark, data_dir))


def gene_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature dictionary with its width and return it read back."""
    path = out_dir or run_folder(spark, "gene_dictionary")
    write_features(tables.genes(spark, data_dir), path)
    return spark.read.parquet(path).select("feature", "gene_id", "gene_name")


def repeated_gene_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by two or more features, with those features."""
    return (tables.genes(spark, data_dir).groupBy("gene_name")
            .agg(F.count(F.lit(1)).alias("n_features"),
                 F.array_sort(F.collect_list("feature")).alias("features"))
            .filter(F.col("n_features") >= 2))


def maps_to_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Matrix rows from delivered maps, written with the width; left-out
    rows are written with a reason.  Returns the rows read back."""
    from cellframe.sources.maps import from_maps, map_rejects
    base = out_dir or run_folder(spark, "maps_to_matrix")
    n = tables.width(spark, data_dir)
    maps = tables.cell_maps(spark, data_dir)
    write_matrix(from_maps(maps, n), f"{base}/matrix")
    map_rejects(maps, n).write.parquet(f"{base}/rejected")
    return read_matrix(spark, f"{base}/matrix")


# DuckDB SQL stating what the jobs above return.
# The width is bound once in a one-row table ``w``, which lambdas can read.
_W = "w.width"
_WIDTH_ROW = "(SELECT count(*) AS width FROM genes) AS w"
_PRESENT = "list_filter(idx, lambda x: x IS NOT NULL)"

VALIDATE_CELLS_SQL = f"""
SELECT id, unnest(list_filter([
    CASE WHEN len(list_distinct({_PRESENT})) < len({_PRESENT}) THEN 'duplicate_index' END,
    CASE WHEN len(idx) <> len(quant) THEN 'length_mismatch' END,
    CASE WHEN len(list_filter(idx, lambda x: x IS NULL)) > 0
           OR len(list_filter(quant, lambda x: x IS NULL)) > 0 THEN 'null_element' END,
    CASE WHEN idx IS NULL THEN 'null_idx' END,
    CASE WHEN quant IS NULL THEN 'null_quant' END,
    CASE WHEN len(list_filter(idx, lambda x: x < 0 OR x >= {_W})) > 0 THEN 'out_of_range' END,
    CASE WHEN list_sort({_PRESENT}) <> {_PRESENT} THEN 'unsorted' END
  ], lambda k: k IS NOT NULL)) AS violation
FROM cells, {_WIDTH_ROW}"""

REPEATED_IDS_SQL = """
SELECT id, count(*)::BIGINT AS n_rows,
       count(DISTINCT {'i': idx, 'q': quant})::BIGINT AS n_versions
FROM cells GROUP BY id HAVING count(*) >= 2"""

GENE_DICTIONARY_SQL = "SELECT feature, gene_id, gene_name FROM genes"

REPEATED_GENE_NAMES_SQL = """
SELECT gene_name, count(*)::BIGINT AS n_features, list(feature ORDER BY feature)::INT[] AS features
FROM genes GROUP BY gene_name HAVING count(*) >= 2"""

MAPS_TO_MATRIX_SQL = f"""
WITH ok AS (
  SELECT id, list_sort(map_entries(counts)) AS e FROM cell_maps, {_WIDTH_ROW}
  WHERE counts IS NOT NULL
    AND len(list_filter(map_values(counts), lambda v: v IS NULL)) = 0
    AND len(list_filter(map_keys(counts), lambda k: k < 0 OR k >= {_W})) = 0)
SELECT id, list_transform(e, lambda x: x.key)::INT[] AS idx,
       list_transform(e, lambda x: x.value)::DOUBLE[] AS quant
FROM ok"""
