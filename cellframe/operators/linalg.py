"""Distributed linear algebra on the sparse matrix.

Products with a small dense matrix run per partition in ``mapInArrow``:
each task turns its Arrow batches into compressed sparse rows and multiplies
with NumPy, so the sparse entries never move between tasks.

Truncated SVD and PCA use block subspace iteration (Halko, Martinsson and
Tropp, "Finding structure with randomness", SIAM Review 53(2), 2011).  One
pass over the rows computes ``Z = A^T (A Q)`` for an n x b block ``Q``: each
task accumulates its rows' contribution for the features it touches, and a
Spark aggregation by feature sums the partials.  The driver only ever holds
n x b numbers (the width times the block size), never anything that grows
with the number of rows.  Centring works on the products: with ``B = A - 1
mu^T`` a task subtracts ``mu^T Q`` from each row of ``Y = A Q``, and ``B^T Y =
A^T Y - mu (1^T Y)``, so the dense centred matrix is never formed and large
means cost no precision.  After every pass a Rayleigh-Ritz step gives the
current singular values and vectors and their residuals; iteration stops when
the residual of each of the leading k vectors is below ``tol`` (relative to its
eigenvalue) or as small as rounding allows.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.operators.features import feature_moments
from cellframe.schema import width_of

# Entries multiplied at once inside a task; bounds the kernel's memory to
# about (entries x block width x 8) bytes whatever the row lengths are.
CHUNK_ENTRIES = 262_144

# Keys of a task's sums over all of its rows, beside the features.
SUM_KEY, SQUARES_KEY = -1, -2


def _csr_chunks(idx_col: pa.ListArray, quant_col: pa.ListArray, limit: int):
    """Yield (row_offset, rows, lengths, features, values) for consecutive
    row ranges holding at most ``limit`` entries (or one long row)."""
    offs = np.asarray(idx_col.offsets, dtype=np.int64)
    q_offs = np.asarray(quant_col.offsets, dtype=np.int64)
    flat_i = np.asarray(idx_col.values.to_numpy(zero_copy_only=False))
    flat_q = np.asarray(quant_col.values.to_numpy(zero_copy_only=False), dtype=np.float64)
    rows = len(offs) - 1
    lo = 0
    while lo < rows:
        hi = int(np.searchsorted(offs, offs[lo] + limit, side="right")) - 1
        hi = min(max(hi, lo + 1), rows)
        lengths = np.diff(offs[lo:hi + 1])
        feats = flat_i[offs[lo]:offs[hi]].astype(np.int64, copy=False)
        vals = flat_q[q_offs[lo]:q_offs[hi]]
        yield lo, hi - lo, lengths, feats, vals
        lo = hi


def _row_products(rows: int, lengths: np.ndarray, feats: np.ndarray, vals: np.ndarray,
                  weights: np.ndarray) -> np.ndarray:
    """``A_chunk @ weights`` for a chunk of sparse rows."""
    out = np.zeros((rows, weights.shape[1]), dtype=np.float64)
    nonempty = np.flatnonzero(lengths > 0)
    if nonempty.size:
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))[nonempty]
        contrib = weights[feats] * vals[:, None]
        out[nonempty] = np.add.reduceat(contrib, starts, axis=0)
    return out


def _gram_kernel(q_ref, shift: np.ndarray, n: int, b: int, limit: int):
    """Per-task partial of ``A^T Y`` with ``Y = A Q - shift`` for the features
    the task touches, and the sums of ``Y`` and of its squares."""
    def run(batches):
        q = q_ref.value if hasattr(q_ref, "value") else q_ref
        z = np.zeros((n, b), dtype=np.float64)
        touched = np.zeros(n, dtype=bool)
        total, squares = np.zeros(b), np.zeros(b)
        for rb in batches:
            for _, rows, lengths, feats, vals in _csr_chunks(rb.column(0), rb.column(1), limit):
                y = _row_products(rows, lengths, feats, vals, q) - shift
                total += y.sum(axis=0)
                squares += (y * y).sum(axis=0)
                per_entry = y[np.repeat(np.arange(rows), lengths)] * vals[:, None]
                for j in range(b):
                    z[:, j] += np.bincount(feats, weights=per_entry[:, j], minlength=n)
                touched[feats] = True
        features = np.flatnonzero(touched)
        keys = np.append(features, [SUM_KEY, SQUARES_KEY]).astype(np.int32)
        block = np.concatenate([z[features], [total, squares]]).reshape(-1)
        offsets = pa.array(np.arange(keys.size + 1, dtype=np.int32) * b, type=pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.ListArray.from_arrays(offsets, pa.array(block, type=pa.float64()))],
            names=["feature", "z"])
    return run


def _multiply_kernel(w_ref, k: int, limit: int, keep: list[int], names: list[str]):
    """Per-row products ``a_i @ W``; the columns at positions ``keep`` are
    carried through unchanged."""
    def run(batches):
        w = w_ref.value if hasattr(w_ref, "value") else w_ref
        for rb in batches:
            idx_col = rb.column(rb.schema.get_field_index("idx"))
            quant_col = rb.column(rb.schema.get_field_index("quant"))
            parts = [_row_products(rows, lengths, feats, vals, w)
                     for _, rows, lengths, feats, vals in _csr_chunks(idx_col, quant_col, limit)]
            y = np.concatenate(parts) if parts else np.zeros((0, k))
            offsets = pa.array(np.arange(y.shape[0] + 1, dtype=np.int32) * k, type=pa.int32())
            ys = pa.ListArray.from_arrays(offsets, pa.array(y.reshape(-1), type=pa.float64()))
            yield pa.RecordBatch.from_arrays([rb.column(i) for i in keep] + [ys], names=names)
    return run


# Largest dense matrix (width x columns) shipped to every task.  The
# matrices broadcast here grow with the width, never with the row count; a
# width of 28,000 with a block of 12 columns is about 2.7 MB.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024


def check_broadcast_size(value: np.ndarray) -> None:
    """Refuse to broadcast an array above ``MAX_BROADCAST_BYTES``."""
    if value.nbytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a {value.shape} matrix ({value.nbytes} bytes) is too large to send to every "
            f"task; the limit is {MAX_BROADCAST_BYTES} bytes")


def _share(spark: SparkSession, value: np.ndarray):
    """Broadcast a NumPy array (size checked) when a SparkContext is available."""
    check_broadcast_size(value)
    try:
        return spark.sparkContext.broadcast(value)
    except Exception:
        return value


def _release(ref) -> None:
    if hasattr(ref, "unpersist"):
        ref.unpersist()


def multiply(rows: DataFrame, weights: np.ndarray, chunk_entries: int = CHUNK_ENTRIES,
             output: str = "y") -> DataFrame:
    """Each row times an n x k dense matrix, as ``output array<double>``.

    Columns other than ``idx`` and ``quant`` are carried through.
    ``weights`` is broadcast once; the product runs per partition with no
    shuffle.  Absent values contribute nothing, empty rows give zeros and a
    NaN value makes that row's sums NaN.  Rows must be valid.
    """
    w = np.ascontiguousarray(np.asarray(weights, dtype=np.float64))
    if w.ndim != 2:
        raise ValueError("weights must be an n x k matrix")
    k = w.shape[1]
    spark = rows.sparkSession
    fields = [f for f in rows.schema.fields if f.name not in ("idx", "quant")]
    schema = T.StructType(fields + [T.StructField(output, T.ArrayType(T.DoubleType()))])
    keep = [i for i, f in enumerate(rows.schema.fields) if f.name not in ("idx", "quant")]
    ref = _share(spark, w)
    return rows.mapInArrow(
        _multiply_kernel(ref, k, chunk_entries, keep, [f.name for f in schema.fields]), schema)


def gram_product(rows: DataFrame, q: np.ndarray, n: int, means: np.ndarray | None = None,
                 chunk_entries: int = CHUNK_ENTRIES) -> tuple[np.ndarray, np.ndarray]:
    """``B^T (B Q)`` as an n x b array and the squared lengths of the columns
    of ``B Q``, where B is the matrix less ``means`` (one Spark job)."""
    b = q.shape[1]
    spark = rows.sparkSession
    shift = np.zeros(b) if means is None else means @ q
    ref = _share(spark, np.ascontiguousarray(q))
    schema = T.StructType([T.StructField("feature", T.IntegerType()),
                           T.StructField("z", T.ArrayType(T.DoubleType()))])
    try:
        partial = rows.select("idx", "quant").mapInArrow(_gram_kernel(ref, shift, n, b, chunk_entries), schema)
        summed = (partial.groupBy("feature")
                  .agg(*[F.sum(F.col("z")[j]).alias(f"z{j}") for j in range(b)]))
        out = np.zeros((n + 2, b), dtype=np.float64)  # the two sums stand at the end, where negative keys point
        table = summed.toArrow()
        if table.num_rows:
            feats = table.column("feature").to_numpy()
            for j in range(b):
                out[feats, j] = table.column(f"z{j}").to_numpy()
        z = out[:n]
        if means is not None:
            z = z - np.outer(means, out[SUM_KEY])
        return z, out[SQUARES_KEY]
    finally:
        _release(ref)


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry (lowest index on
    ties) is positive."""
    v = np.array(vectors, dtype=np.float64, copy=True)
    for j in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, j])))
        if v[i, j] < 0:
            v[:, j] = -v[:, j]
    return v


@dataclass
class Decomposition:
    """A fitted rank-k decomposition of an m x n matrix.

    ``components`` is n x k (unit columns, sign rule applied),
    ``singular_values`` has k entries, ``means`` is the n feature means for
    centred fits (else None), ``total_variance`` the trace of the
    covariance for centred fits.
    """

    n_features: int
    n_rows: int
    singular_values: np.ndarray
    components: np.ndarray
    means: np.ndarray | None = None
    total_variance: float | None = None
    iterations: int = 0
    converged: bool = True
    residuals: list = field(default_factory=list)

    @property
    def k(self) -> int:
        return int(self.components.shape[1])

    @property
    def centred(self) -> bool:
        return self.means is not None

    def explained_variance(self) -> np.ndarray:
        """Covariance eigenvalues ``s^2 / (m - 1)``."""
        return self.singular_values ** 2 / max(self.n_rows - 1, 1)

    def loadings(self, spark: SparkSession) -> DataFrame:
        """``(component, feature, loading, singular_value)`` for every feature."""
        n, k = self.components.shape
        comp = np.repeat(np.arange(k, dtype=np.int32), n)
        feat = np.tile(np.arange(n, dtype=np.int32), k)
        table = pa.table({
            "component": pa.array(comp, type=pa.int32()),
            "feature": pa.array(feat, type=pa.int32()),
            "loading": pa.array(self.components.T.reshape(-1), type=pa.float64()),
            "singular_value": pa.array(np.repeat(self.singular_values, n), type=pa.float64()),
        })
        return spark.createDataFrame(table) if k else spark.createDataFrame(
            [], "component int, feature int, loading double, singular_value double")

    def pca_table(self, spark: SparkSession) -> DataFrame:
        """``(component, feature, loading, share)``: share of total variance."""
        share = (self.explained_variance() / self.total_variance
                 if self.total_variance else np.full(self.k, np.nan))
        df = self.loadings(spark)
        mapping = F.create_map(*[x for j in range(self.k)
                                 for x in (F.lit(j), F.lit(float(share[j])))]) if self.k else None
        if mapping is None:
            return df.select("component", "feature", "loading", F.lit(None).cast("double").alias("share"))
        return df.select("component", "feature", "loading", mapping[F.col("component")].alias("share"))

    def project(self, rows: DataFrame, scale: bool = True, centre: bool | None = None,
                output: str = "u") -> DataFrame:
        """Per-row coordinates as ``output array<double>``; other columns
        are carried through.

        ``scale=True`` divides by the singular values (left singular vectors
        U); ``scale=False`` gives the plain projection onto the components.
        ``centre`` subtracts the means' projection (default: when the fit
        was centred).  Rows holding NaN, and every row of an empty model,
        get null.
        """
        rest = [c for c in rows.columns if c not in ("idx", "quant")]
        centre = self.centred if centre is None else centre
        if self.k == 0:
            return rows.select(*rest, F.lit(None).cast("array<double>").alias(output))
        if centre and self.means is None:
            raise ValueError("the model has no means to centre with")
        shift = (self.means @ self.components) if centre else np.zeros(self.k)
        div = self.singular_values if scale else np.ones(self.k)
        y = multiply(rows, self.components, output="__y")
        u = F.array(*[((F.col("__y")[j] - F.lit(float(shift[j]))) / F.lit(float(div[j])))
                      for j in range(self.k)])
        nan_row = F.exists("__y", lambda x: F.isnan(x))
        return y.select(*rest, F.when(nan_row, F.lit(None)).otherwise(u).alias(output))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model (components, singular values, means) as Parquet."""
        meta = {"n_features": self.n_features, "n_rows": self.n_rows,
                "total_variance": self.total_variance, "iterations": self.iterations,
                "converged": self.converged,
                "singular_values": [float(s) for s in self.singular_values]}
        cols = {f"v{j}": self.components[:, j] for j in range(self.k)}
        if self.means is not None:
            cols["mean"] = self.means
        table = pa.table({"feature": pa.array(np.arange(self.n_features, dtype=np.int32)),
                          **{c: pa.array(v, type=pa.float64()) for c, v in cols.items()}})
        (spark.createDataFrame(table).coalesce(1).write
         .option("compression", "zstd").mode("errorifexists").parquet(f"{path}/vectors"))
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("errorifexists").parquet(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Decomposition":
        """Read a model written by ``save``."""
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        pdf = spark.read.parquet(f"{path}/vectors").toPandas().sort_values("feature")
        k = len(meta["singular_values"])
        comps = (np.column_stack([pdf[f"v{j}"].to_numpy() for j in range(k)])
                 if k else np.zeros((meta["n_features"], 0)))
        means = pdf["mean"].to_numpy() if "mean" in pdf.columns else None
        return cls(meta["n_features"], meta["n_rows"], np.array(meta["singular_values"]), comps,
                   means, meta["total_variance"], meta["iterations"], meta["converged"])


def truncated_svd(rows: DataFrame, k: int = 2, center: bool = False,
                  n_features: int | None = None, block: int | None = None,
                  tol: float = 1e-11, max_iter: int = 200, seed: int = 0,
                  value_tol: float | None = None, min_rows: int = 1,
                  keep_zero: bool = False) -> Decomposition:
    """Rank-k SVD of the (optionally centred) matrix of ``rows``.

    ``rows`` must be valid and NaN-free.  Components whose singular value is 0,
    up to rounding of the uncentred values, are dropped unless ``keep_zero``.
    ``value_tol`` replaces ``tol`` where only singular values matter: a residual
    bounds the distance to the next true eigenvalue, so half of ``value_tol``
    bounds a singular value's relative error.  Fewer than ``min_rows`` rows give an empty model.  A fit
    that hasn't converged after ``max_iter`` passes raises an error.
    """
    n = width_of(rows, n_features)
    if not 1 <= k <= n:
        raise ValueError(f"k must lie in [1, {n}]")
    data = rows.select("idx", "quant").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = data.count()
        if m < max(min_rows, 1):
            return Decomposition(n, m, np.zeros(0), np.zeros((n, 0)), np.zeros(n) if center else None)
        mu, total, scale = None, None, 0.0
        if center:
            moments = feature_moments(data, n, m).toArrow().sort_by("feature")
            mu = moments["mean"].to_numpy()
            variance = float(np.nansum(moments["variance"].to_numpy())) if m >= 2 else 0.0
            total = variance if m >= 2 else float("nan")
            scale = math.sqrt((m - 1) * variance + m * float(mu @ mu))
        b = min(n, block or max(k + 10, 2 * k))
        q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((n, b)))
        rounding = np.finfo(float).eps
        residuals: list[float] = []
        for it in range(1, max_iter + 1):
            z, _ = gram_product(data, q, n, mu)
            h = q.T @ z
            evals, w = np.linalg.eigh((h + h.T) / 2)
            evals, w = np.maximum(evals[::-1], 0.0), w[:, ::-1]
            vecs, zw = q @ w, z @ w
            scale = max(scale, math.sqrt(evals[0]))
            zero = rounding * max(m, n) * scale
            if evals[0] <= zero ** 2:
                break
            res = np.linalg.norm(zw[:, :k] - vecs[:, :k] * evals[:k], axis=0)
            residuals.append(float(res.max() / evals[0]))
            reachable = 50 * rounding * scale / math.sqrt(evals[0])
            if np.all(res <= np.maximum((value_tol or tol) * evals[:k], reachable * evals[0])):
                break
            q, _ = np.linalg.qr(zw)
        else:
            raise RuntimeError(f"no convergence after {max_iter} passes; the residual is {residuals[-1]:.3g}")
        comps = vecs[:, :k]
        if value_tol is None:  # lengths of the products are exact where roots of small eigenvalues are not
            s = np.sqrt(gram_product(data, comps, n, mu)[1])
        else:
            s = np.sqrt(evals[:k])
        s = np.where(s > zero, s, 0.0)
        order = [j for j in np.argsort(-s, kind="stable") if keep_zero or s[j] > 0]
        return Decomposition(n, m, s[order], sign_fixed(comps[:, order]), mu, total, it, True, residuals)
    finally:
        data.unpersist()
