"""Jobs whose results SQL cannot state exactly: approximate summaries,
written outputs, reruns and restarts, and the walk-through summaries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellframe import with_width
from cellframe import streaming
from cellframe.operators.convert import centred_dense
from cellframe.operators.subset import usable_rows, valid_rows
from cellframe.plans import checks, conversions, decompositions as D, profiles
from cellframe.plans import tables
from conftest import duck


def _valid_counts(spark, data_dir):
    return sorted(len(r.idx) for r in valid_rows(tables.cells(spark, data_dir)).collect())


def test_approx_measurement_quantiles_rank_error(spark, sf_dir):
    counts = _valid_counts(spark, sf_dir)
    m = len(counts)
    got = profiles.approx_measurement_quantiles(spark, sf_dir).orderBy("quantile").collect()
    assert [r.quantile for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        target = math.ceil(r.quantile * m)
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.measurements]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * m + 1e-9
    assert [r.measurements for r in got] == sorted(r.measurements for r in got)


def test_approx_distinct_ids_within_five_percent(spark, sf_dir):
    exact = duck(sf_dir).execute("SELECT count(DISTINCT id) FROM cells").fetchone()[0]
    got = profiles.approx_distinct_ids(spark, sf_dir).first().n_ids
    assert abs(got - exact) <= 0.05 * exact


def test_sort_cell_entries_keeps_pairs(spark, sf_dir):
    def bag(idx, quant):
        return sorted((i, repr(q)) for i, q in zip(idx, quant))
    sources: dict = {}
    kept = 0
    for r in tables.cells(spark, sf_dir).collect():
        if r.idx is None or r.quant is None or len(r.idx) != len(r.quant) \
                or None in r.idx or None in r.quant:
            continue
        kept += 1
        sources.setdefault(r.id, []).append(bag(r.idx, r.quant))
    got = conversions.sort_cell_entries(spark, sf_dir).collect()
    assert len(got) == kept
    for r in got:
        assert list(r.idx) == sorted(r.idx)
        assert bag(r.idx, r.quant) in sources[r.id]


def test_quarantine_splits_every_row_once(spark, sf_dir, tmp_path):
    out = str(tmp_path / "q")
    quarantine = checks.quarantine_invalid_cells(spark, sf_dir, out).collect()
    clean = spark.read.parquet(f"{out}/outcome=clean").count()
    total = tables.cells(spark, sf_dir).count()
    assert clean + len(quarantine) == total
    assert all(len(r.reasons) > 0 for r in quarantine)
    bad_ids = {r.id for r in checks.validate_cells(spark, sf_dir).collect()}
    assert {r.id for r in quarantine} == bad_ids


def test_stream_restart_is_exactly_once(spark, sf_dir, tmp_path):
    out = str(tmp_path / "maps")
    first = streaming.stream_maps_to_matrix(spark, sf_dir, out).count()
    second = streaming.stream_maps_to_matrix(spark, sf_dir, out).count()
    assert first == second
    means = streaming.stream_feature_means(spark, sf_dir, str(tmp_path / "means"))
    again = streaming.stream_feature_means(spark, sf_dir, str(tmp_path / "means"))
    a = {r.feature: r.mean for r in means.collect()}
    b = {r.feature: r.mean for r in again.collect()}
    assert a == b


def test_centred_dense_rows(spark):
    df = with_width(spark.createDataFrame(
        [("a", [0, 2], [1.0, 3.0]), ("b", [], []), ("c", [1], [0.0])],
        "id string, idx array<int>, quant array<double>"), 3)
    mu = np.array([1.0 / 3, 0.0, 1.0])
    got = {r.id: r.centred for r in centred_dense(df, mu).collect()}
    np.testing.assert_allclose(got["a"], [2.0 / 3, 0.0, 2.0])
    np.testing.assert_allclose(got["b"], [-1.0 / 3, 0.0, -1.0])


def test_svd_rich_cells(spark, sf_dir):
    rows = [r for r in usable_rows(valid_rows(tables.cells(spark, sf_dir))).collect()
            if len(r.idx) >= 2000]
    n = tables.width(spark, sf_dir)
    a = np.zeros((len(rows), n))
    for i, r in enumerate(rows):
        a[i, list(r.idx)] = list(r.quant)
    s = np.linalg.svd(a, compute_uv=False)[:2]
    got = {r.component: r.singular_value
           for r in D.svd_rich_cells(spark, sf_dir).select("component", "singular_value")
           .distinct().collect()}
    np.testing.assert_allclose([got[0], got[1]], s, rtol=1e-8)


def test_loading_tables_agree(spark, sf_dir):
    svd = {(r.component, r.feature): r.loading for r in D.svd_uncentred(spark, sf_dir).collect()}
    names = {r.feature: r.gene_name for r in tables.genes(spark, sf_dir).collect()}
    for r in D.annotate_loadings(spark, sf_dir).filter("feature < 100").collect():
        assert r.loading == pytest.approx(svd[(r.component, r.feature)], abs=1e-9)
        assert r.gene_name == names[r.feature]
    drop = D.loading_dropoff(spark, sf_dir).filter("rank <= 50").orderBy("component", "rank").collect()
    for c in (0, 1):
        mags = [r.magnitude for r in drop if r.component == c]
        assert mags == sorted(mags, reverse=True)


def test_large_matrix_study_summary(spark, sf_dir):
    row = D.large_matrix_study(spark, sf_dir).first()
    prof = profiles.matrix_profile(spark, sf_dir).first()
    assert row.n_samples == prof.n_samples and row.n_true_zeros == prof.n_true_zeros
    assert row.n_rich == profiles.count_rich_cells(spark, sf_dir).first()["n_rich"]
    s = sorted({r.singular_value for r in D.svd_uncentred(spark, sf_dir).collect()}, reverse=True)
    assert row.s1 == pytest.approx(s[0], rel=1e-8) and row.s2 == pytest.approx(s[1], rel=1e-8)
    dom = {r.component: r.feature for r in D.dominant_features(spark, sf_dir).collect()}
    assert (row.dominant1, row.dominant2) == (dom[0], dom[1])


def test_small_matrix_study(spark, sf_dir):
    rows = D.small_matrix_study(spark, sf_dir).collect()
    maps = tables.cell_maps(spark, sf_dir).collect()
    n = tables.width(spark, sf_dir)
    usable = [r for r in maps if r.counts is not None
              and all(v is not None for v in r.counts.values())
              and all(0 <= k < n for k in r.counts)]
    assert len(rows) == len(usable)
    for r in rows:
        src = next(u for u in usable if u.id == r.id)
        assert r.measurements == len(src.counts)
        assert r.true_zeros == sum(1 for v in src.counts.values() if v == 0)
        assert r.f0 == src.counts.get(0, 0.0) and r.f2 == src.counts.get(2, 0.0)
        assert r.kept == (len(src.counts) >= 4)
