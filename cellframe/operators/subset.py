"""Row and feature subsets of a matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.cells import (
    feature_value,
    has_nan,
    in_sample,
    measurement_count,
    valid_row,
)
from cellframe.schema import width_of, with_width


def valid_rows(m: DataFrame, n_features: int | None = None) -> DataFrame:
    """Rows that satisfy every matrix rule (see ``valid_row``)."""
    n = width_of(m, n_features)
    return with_width(m.filter(valid_row(n)), n)


def usable_rows(m: DataFrame, n_features: int | None = None) -> DataFrame:
    """Valid rows without NaN: the rows numeric fits work on."""
    n = width_of(m, n_features)
    return with_width(m.filter(valid_row(n) & ~has_nan("quant")), n)


def _checked_features(features: Sequence[int], n: int) -> list[int]:
    feats = [int(f) for f in features]
    if len(set(feats)) != len(feats):
        raise ValueError("features must not repeat")
    bad = [f for f in feats if f < 0 or f >= n]
    if bad:
        raise ValueError(f"features outside [0, {n}): {bad}")
    return feats


def select_features(m: DataFrame, features: Sequence[int], fill_missing: bool = True,
                    reindex: bool = False, n_features: int | None = None) -> DataFrame:
    """Project every row onto ``features``.

    * default: ``idx`` = the features ascending, ``quant`` = their values with
      absent ones stored as 0.0; the width is kept.
    * ``reindex=True``: the features are renumbered 0..k-1 in the order
      given and the width becomes k.
    * ``fill_missing=False``: only the stored pairs of those features stay,
      so missingness is preserved; the width is kept.

    Other columns pass through.
    """
    n = width_of(m, n_features)
    feats = _checked_features(features, n)
    rest = [c for c in m.columns if c not in ("id", "idx", "quant")]
    if not fill_missing:
        if reindex:
            raise ValueError("reindex needs fill_missing=True")
        keep = F.array(*[F.lit(f) for f in feats]) if feats else F.array().cast("array<int>")
        pairs = F.filter(F.arrays_zip("idx", "quant"), lambda e: F.array_contains(keep, e["idx"]))
        out = (m.withColumn("__p", pairs)
               .select("id", F.col("__p.idx").alias("idx"), F.col("__p.quant").alias("quant"), *rest))
        return with_width(out, n)
    order = feats if reindex else sorted(feats)
    new_idx = list(range(len(order))) if reindex else order
    idx = F.array(*[F.lit(i) for i in new_idx]).cast("array<int>")
    quant = F.array(*[feature_value(f) for f in order]).cast("array<double>")
    out = m.select("id", idx.alias("idx"), quant.alias("quant"), *rest)
    return with_width(out, len(order) if reindex else n)


def features_named(features: DataFrame, names: Sequence[str]) -> list[int]:
    """Features whose name equals one of ``names`` exactly, ascending.

    The dictionary is filtered by Spark; only the matching indices (at most
    the number of features sharing those names) reach the driver.
    """
    if not names:
        return []
    rows = (features.filter(F.col("gene_name").isin(list(names)))
            .select("feature").distinct().orderBy("feature").collect())
    return [int(r.feature) for r in rows]


def filter_min_measurements(m: DataFrame, minimum: int) -> DataFrame:
    """Rows with at least ``minimum`` stored entries (stored zeros count)."""
    return m.filter(measurement_count("idx") >= int(minimum))


def sample_rows(m: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Repeatable sample by id (see ``in_sample``); rows are unchanged."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return m.filter(in_sample(fraction, seed, "id"))
