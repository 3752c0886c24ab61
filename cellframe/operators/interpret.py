"""Reading a fitted decomposition: gene names, dominant genes, ranked
loadings and a density grid of the per-row coordinates.

Loadings tables hold one row per (component, feature), so their size is
bounded by the matrix width, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def annotate(df: DataFrame, features: DataFrame) -> DataFrame:
    """Left join of ``gene_id`` and ``gene_name`` on ``feature``; Spark picks
    the join by the dictionary's size."""
    return df.join(features.select("feature", "gene_id", "gene_name"), "feature", "left")


def dominant_features(loadings: DataFrame) -> DataFrame:
    """Per component, the feature with the largest signed loading (lowest
    feature on ties) and that loading."""
    key = F.struct((-F.col("loading")).alias("neg"), F.col("feature").alias("f"))
    return (loadings.groupBy("component")
            .agg(F.min_by("feature", key).alias("feature"),
                 F.max("loading").alias("loading")))


def loading_dropoff(loadings: DataFrame, top: int | None = None,
                    signed: bool = False) -> DataFrame:
    """``component, rank, feature, magnitude`` (or ``loading`` when
    ``signed``): absolute loadings in descending order, ties to the lower
    feature, rank starting at 1; only ranks up to ``top`` when given."""
    w = Window.partitionBy("component").orderBy(F.abs("loading").desc(), F.col("feature").asc())
    ranked = loadings.withColumn("rank", F.row_number().over(w).cast("int"))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= int(top))
    value = F.col("loading") if signed else F.abs("loading").alias("magnitude")
    return ranked.select("component", "rank", "feature", value)


def _bin(c: str, lo: float, hi: float, bins: int):
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi <= lo:
        return F.lit(1)
    raw = F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo)) + 1
    return F.least(raw, F.lit(bins)).cast("int")


def grid_counts(points: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts of points on a ``bins`` x ``bins`` grid spanning their range.

    The ranges come from one global aggregation (a single row); the
    maximum falls in the last bin and a zero range puts every point in bin
    1.  Points with a null coordinate are left out.
    """
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = pts.agg(F.min(x).alias("x0"), F.max(x).alias("x1"),
                F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    return (pts.select(_bin(x, r.x0, r.x1, bins).alias("x_bin"),
                       _bin(y, r.y0, r.y1, bins).alias("y_bin"))
            .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n_samples")))
