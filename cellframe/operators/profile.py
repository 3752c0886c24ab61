"""Whole-matrix and per-row profiles.

The whole-matrix figures are one global aggregation (partial per partition,
then final), so they read each row once and shuffle only one partial row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.cells import (
    library_of_id,
    max_value,
    measurement_count,
    total_value,
    true_zero_count,
)
from cellframe.schema import width_of

RICH_MINIMUM = 2000


def profile_aggregates(n: int, minimum: int = RICH_MINIMUM) -> list:
    """Aggregate columns of a matrix profile over already valid rows."""
    size = measurement_count("idx")
    n_samples = F.count(F.lit(1))
    n_entries = F.coalesce(F.sum(size.cast("long")), F.lit(0).cast("long"))
    return [
        n_samples.alias("n_samples"),
        n_entries.alias("n_entries"),
        (F.sum(size.cast("long")).cast("double") / (n_samples * F.lit(n)).cast("double")).alias("density"),
        F.coalesce(F.sum(true_zero_count("quant").cast("long")), F.lit(0).cast("long")).alias("n_true_zeros"),
        F.coalesce(F.sum((size >= int(minimum)).cast("long")), F.lit(0).cast("long")).alias("n_rich"),
    ]


def matrix_profile(valid: DataFrame, n_features: int | None = None,
                   minimum: int = RICH_MINIMUM) -> DataFrame:
    """One row: ``n_samples, n_entries, density, n_true_zeros, n_rich``.

    ``density`` is the fraction of matrix positions that hold a stored value
    (stored zeros count as present); null when there are no rows.
    """
    n = width_of(valid, n_features)
    return valid.agg(*profile_aggregates(n, minimum))


def per_row_counts(valid: DataFrame) -> DataFrame:
    """``id, measurements, true_zeros`` per row."""
    return valid.select(
        "id",
        measurement_count("idx").alias("measurements"),
        true_zero_count("quant").alias("true_zeros"),
    )


def qc_metrics(valid: DataFrame) -> DataFrame:
    """Per-row quality figures: measurements, stored zeros, total, largest."""
    return valid.select(
        "id",
        measurement_count("idx").alias("measurements"),
        true_zero_count("quant").alias("true_zeros"),
        total_value("quant").alias("total"),
        max_value("quant").alias("max_value"),
    )


def preview(valid: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by id (binary order), then measurement count."""
    return (valid.select("id", measurement_count("idx").alias("measurements"))
            .orderBy("id", "measurements").limit(int(n)))


def library_profile(valid: DataFrame) -> DataFrame:
    """Per library (trailing digits of the id): cells, entries, mean
    measurements and true zeros.  A large library is aggregated map-side
    first, so its size does not land on one task."""
    size = measurement_count("idx").cast("long")
    return (valid.select(library_of_id("id").alias("library"),
                         size.alias("m"),
                         true_zero_count("quant").cast("long").alias("z"))
            .groupBy("library")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.sum("m").alias("n_entries"),
                 F.sum("z").alias("n_true_zeros"))
            .select("library", "n_cells", "n_entries",
                    (F.col("n_entries") / F.col("n_cells")).alias("mean_measurements"),
                    "n_true_zeros"))
