"""Jobs that fit and use rank-two decompositions of the stored matrix.

Every fit runs on the usable rows (valid and NaN-free; repeats count) with
absent values as zero, through ``truncated_svd``: block subspace iteration
whose passes are Spark jobs over the rows and whose driver-side state is a
few width-sized vectors.  Scores are per-partition matrix products with the
broadcast components, so no job shuffles the rows themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.operators import interpret
from cellframe.operators.features import feature_means
from cellframe.operators.linalg import Decomposition, truncated_svd
from cellframe.operators.profile import matrix_profile
from cellframe.operators.subset import (
    filter_min_measurements,
    sample_rows,
    select_features,
    usable_rows,
    valid_rows,
)
from cellframe.plans import tables
from cellframe.session import run_folder
from cellframe.sources.maps import from_maps
from cellframe.sources.matrix_io import read_matrix, write_matrix
from cellframe.functions.cells import feature_value, has_nan, measurement_count, true_zero_count

K = 2
RICH_MINIMUM = 2000
SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 0
GRID_BINS = 20
TOP_GENES = 10


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.cells(spark, data_dir)


def fit_uncentred(spark: SparkSession, data_dir: str, **kw) -> tuple[Decomposition, DataFrame]:
    """The rank-two uncentred SVD of the usable rows, and the valid rows."""
    valid = valid_rows(_cells(spark, data_dir))
    return truncated_svd(usable_rows(valid), k=K, **kw), valid


def fit_centred(spark: SparkSession, data_dir: str, **kw) -> tuple[Decomposition, DataFrame]:
    """The rank-two SVD of the mean-centred usable rows, and the valid rows."""
    valid = valid_rows(_cells(spark, data_dir))
    return truncated_svd(usable_rows(valid), k=K, center=True, **kw), valid


def fit_principal(spark: SparkSession, data_dir: str) -> tuple[Decomposition, DataFrame]:
    """The two principal components, also those without variance, and the valid rows."""
    return fit_centred(spark, data_dir, min_rows=2, keep_zero=True)


def _pair(u: DataFrame, a: str, b: str) -> DataFrame:
    """Split a two-element coordinate array into two columns (null when
    the component is missing)."""
    return u.select("id", F.get("u", 0).alias(a), F.get("u", 1).alias(b))


def _svd_table(model: Decomposition, spark: SparkSession) -> DataFrame:
    return model.loadings(spark).select("component", "feature", "loading", "singular_value")


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the two leading covariance eigenvectors and each
    component's share of the total variance."""
    model, _ = fit_principal(spark, data_dir)
    return model.pca_table(spark)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw (uncentred) rows projected on the two principal components."""
    model, valid = fit_principal(spark, data_dir)
    return _pair(model.project(valid, scale=False, centre=False), "pc1", "pc2")


def pca_scores_centred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook principal component scores: rows minus the means, projected."""
    model, valid = fit_principal(spark, data_dir)
    return _pair(model.project(valid, scale=False, centre=True), "pc1", "pc2")


def svd_uncentred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular values and right singular vectors of the raw matrix."""
    model, _ = fit_uncentred(spark, data_dir)
    return _svd_table(model, spark)


def approx_singular_values(spark: SparkSession, data_dir: str, rel: float = 1e-3) -> DataFrame:
    """The two largest singular values, iterating only until their residuals
    bound the error by ``rel`` (well inside one percent)."""
    model, _ = fit_uncentred(spark, data_dir, value_tol=rel)
    rows = [(j, float(s)) for j, s in enumerate(model.singular_values)]
    return spark.createDataFrame(rows, "component int, singular_value double")


def left_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row coordinates U = A V / s of the uncentred decomposition."""
    model, valid = fit_uncentred(spark, data_dir)
    return _pair(model.project(valid, scale=True, centre=False), "u1", "u2")


def left_vectors_centred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row coordinates on the left singular vectors of the centred matrix."""
    model, valid = fit_centred(spark, data_dir)
    return _pair(model.project(valid, scale=True, centre=True), "u1", "u2")


def centred_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-two SVD of the centred matrix, centred algebraically so the
    dense matrix never exists."""
    model, _ = fit_centred(spark, data_dir)
    return _svd_table(model, spark)


def _sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_rows(usable_rows(valid_rows(_cells(spark, data_dir))), SAMPLE_FRACTION, SAMPLE_SEED)


def center_sampled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rows of the repeatable sample minus the sample's feature means."""
    from cellframe.operators.convert import centred_dense
    sample = _sample(spark, data_dir)
    n = tables.width(spark, data_dir)
    m = sample.count()
    if m == 0:
        return spark.createDataFrame([], "id string, centred array<double>")
    means = feature_means(sample, n, m).orderBy("feature").toPandas()["mean"].to_numpy()
    return centred_dense(sample, means)


def centred_svd_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-two centred SVD of the repeatable sample."""
    model = truncated_svd(_sample(spark, data_dir), k=K, center=True, min_rows=2)
    return _svd_table(model, spark)


def svd_rich_cells(spark: SparkSession, data_dir: str, minimum: int = RICH_MINIMUM) -> DataFrame:
    """Uncentred SVD restricted to rows with at least ``minimum`` measurements."""
    rows = filter_min_measurements(usable_rows(valid_rows(_cells(spark, data_dir))), minimum)
    return _svd_table(truncated_svd(rows, k=K), spark)


def annotate_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uncentred loading with its gene id and name."""
    model, _ = fit_uncentred(spark, data_dir)
    return interpret.annotate(model.loadings(spark), tables.genes(spark, data_dir)).select(
        "component", "feature", "loading", "gene_id", "gene_name")


def dominant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, the gene with the largest (signed) loading."""
    model, _ = fit_uncentred(spark, data_dir)
    dom = interpret.dominant_features(model.loadings(spark))
    return interpret.annotate(dom, tables.genes(spark, data_dir)).select(
        "component", "feature", "loading", "gene_name")


def loading_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component's absolute loadings, ranked largest first."""
    model, _ = fit_uncentred(spark, data_dir)
    return interpret.loading_dropoff(model.loadings(spark))


def top_loading_genes(spark: SparkSession, data_dir: str, top: int = TOP_GENES) -> DataFrame:
    """The ``top`` genes by absolute loading per component, with names."""
    model, _ = fit_uncentred(spark, data_dir)
    ranked = interpret.loading_dropoff(model.loadings(spark), top=top, signed=True)
    return interpret.annotate(ranked, tables.genes(spark, data_dir)).select(
        "component", "rank", "feature", "loading", "gene_id", "gene_name")


def embedding_grid(spark: SparkSession, data_dir: str, bins: int = GRID_BINS) -> DataFrame:
    """Counts of usable rows on a bins x bins grid over (u1, u2); a component without variance is 0 for all."""
    model, valid = fit_uncentred(spark, data_dir)
    u = _pair(model.project(usable_rows(valid), scale=True, centre=False), "u1", "u2").fillna(0.0, ["u1", "u2"])
    return interpret.grid_counts(u, "u1", "u2", bins)


def project_new_cells(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on the stored rows, save the model, reload it and place the
    delivered map cells in its left singular coordinates."""
    model, _ = fit_uncentred(spark, data_dir)
    path = model_dir or run_folder(spark, "project_new_cells")
    model.save(spark, path)
    reloaded = Decomposition.load(spark, path)
    n = tables.width(spark, data_dir)
    new = from_maps(tables.cell_maps(spark, data_dir), n)
    return _pair(reloaded.project(new, scale=True, centre=False), "u1", "u2")


def small_matrix_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The small-matrix walk-through on map-delivered cells.

    Builds rows from the maps, writes and reloads them, writes the rows
    with at least four measurements as a second matrix and the profile
    (including density) as a one-row table, and returns per-row counts,
    features 0 and 2, the filter flag and uncentred PCA scores.
    """
    base = out_dir or run_folder(spark, "small_matrix_study")
    n = tables.width(spark, data_dir)
    write_matrix(from_maps(tables.cell_maps(spark, data_dir), n), f"{base}/matrix")
    rows = read_matrix(spark, f"{base}/matrix")
    write_matrix(filter_min_measurements(rows, 4), f"{base}/kept")
    matrix_profile(rows).write.parquet(f"{base}/profile")
    model = truncated_svd(rows.filter(~has_nan("quant")), k=K, center=True, min_rows=2, keep_zero=True)
    facts = rows.select(
        "id", "idx", "quant",
        measurement_count("idx").alias("measurements"),
        true_zero_count("quant").alias("true_zeros"),
        feature_value(0).alias("f0"),
        feature_value(2).alias("f2"),
        (measurement_count("idx") >= 4).alias("kept"))
    scored = model.project(facts, scale=False, centre=False)
    return scored.select("id", "measurements", "true_zeros", "f0", "f2", "kept",
                         F.get("u", 0).alias("pc1"), F.get("u", 1).alias("pc2"))


def large_matrix_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The large-matrix walk-through as one summary row.

    Writes features 0 and 2 of every valid row as a matrix, the per-row
    left singular coordinates and the ranked absolute loadings; returns the
    profile, the rich-row count, the two singular values and each
    component's dominant gene.
    """
    base = out_dir or run_folder(spark, "large_matrix_study")
    valid = valid_rows(_cells(spark, data_dir))
    write_matrix(select_features(valid, (0, 2)), f"{base}/features_0_2")
    profile = matrix_profile(valid).first()
    model = truncated_svd(usable_rows(valid), k=K)
    _pair(model.project(valid, scale=True, centre=False), "u1", "u2").write.parquet(f"{base}/left_vectors")
    loadings = model.loadings(spark)
    interpret.loading_dropoff(loadings).write.parquet(f"{base}/loading_dropoff")
    dom = (interpret.annotate(interpret.dominant_features(loadings), tables.genes(spark, data_dir))
           .orderBy("component").collect())
    s = [float(x) for x in model.singular_values] + [None, None]
    d = [(int(r.feature), r.gene_name) for r in dom] + [(None, None), (None, None)]
    row = (profile.n_samples, profile.density, profile.n_true_zeros, profile.n_rich,
           s[0], s[1], d[0][0], d[1][0], d[0][1], d[1][1])
    return spark.createDataFrame(
        [row],
        "n_samples bigint, density double, n_true_zeros bigint, n_rich bigint, s1 double, "
        "s2 double, dominant1 int, dominant2 int, name1 string, name2 string")
