"""Approximate summaries with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.cells import measurement_count
from cellframe.operators.features import top_detected

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_ids(m: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids, relative standard error
    ``rsd`` (the default keeps the error well under 5%)."""
    return m.agg(F.approx_count_distinct("id", rsd=rsd).cast("long").alias("n_ids"))


def approx_measurement_quantiles(valid: DataFrame, quantiles: Sequence[float] = QUANTILES,
                                 accuracy: int = 10_000) -> DataFrame:
    """Quantiles of the per-row measurement count.

    ``percentile_approx`` returns stored counts whose rank error is at most
    ``1 / accuracy`` of the row count; no rows for empty input.
    """
    qs = [float(q) for q in quantiles]
    est = valid.agg(F.percentile_approx(measurement_count("idx"), qs, accuracy).alias("p"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                         F.col("p").alias("measurements"))
    return (est.filter(F.col("p").isNotNull())
            .select(F.inline(pairs))
            .select("quantile", F.col("measurements").cast("int")))


def approx_top_detected(valid: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` features stored in the most rows.

    The key space is the matrix width, so per-feature counts are combined
    map-side into at most one row per feature and partition; the counts are
    then exact, which is within any count error bound.
    """
    return top_detected(valid, top)
