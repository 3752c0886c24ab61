"""Ingest of a small compressed source, made up for the tests: stopped, resumed,
regrouped, streamed in any order, and damaged."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from cellframe.streaming import jobs

WIDTH = 50
CELLS = "library int, col long, barcode string, start long, stop long"
ENTRIES = "library int, pos long, feature int, value int"


def source(seed: int = 1, libraries: int = 4):
    """Pointers and entries with gaps, overlaps, repeats, and damaged cells."""
    rng = random.Random(seed)
    pointers, entries = [], []
    for lib in range(libraries):
        at = 0
        for col in range(12):
            size = rng.choice([0, 3, 9, 20])
            pointers.append((lib, col, f"{rng.choice('ACGT') * 4}{col}-{lib}", at, at + size))
            features = rng.sample(range(WIDTH), size)
            if col == 5 and size:
                features[0] = WIDTH + 3
            entries += [(lib, at + i, f, rng.randrange(9)) for i, f in enumerate(features)]
            at += size
        gap = rng.randrange(at)
        entries = [e for e in entries if e[:2] != (lib, gap)]
        pointers += [(lib, 20, f"GAP-{lib}", gap, gap + 1), (lib, 21, f"OVER-{lib}", 0, 8), (lib, 22, f"BACK-{lib}", 9, 4), (lib, 23, f"HUGE-{lib}", at, 1 << 45)]
    return pointers + pointers[:5], entries + entries[:5]


def expected(pointers, entries):
    rows = []
    for lib, _, barcode, start, stop in set(pointers):
        own = sorted((f, float(v)) for b, pos, f, v in set(entries) if b == lib and start <= pos < stop)
        features = [f for f, _ in own]
        if stop >= start and len(set(features)) == len(features) and all(f < WIDTH for f in features):
            rows.append((barcode.replace("-", ""), features, [v for _, v in own]))
    return sorted(rows)


def rows_of(matrix):
    return sorted((r.id, list(r.idx), list(r.quant)) for r in matrix.collect())


def write(spark, folder, pointers, entries, files: int = 1):
    """A data folder; each table comes in several files with rows in random order."""
    rng = random.Random(2)
    for name, rows, schema in (("source_cells", pointers, CELLS), ("source_entries", entries, ENTRIES)):
        rows = rng.sample(rows, len(rows))
        for k in range(files):
            spark.createDataFrame(rows[k::files], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    genes = [(i, f"G{i}", f"g{i}") for i in range(WIDTH)]
    spark.createDataFrame(genes, "feature int, gene_id string, gene_name string").write.mode("overwrite").parquet(f"{folder}/genes.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    pointers, entries = source()
    return write(spark, tmp_path_factory.mktemp("source"), pointers, entries), expected(pointers, entries)


def test_a_cell_settled_too_early_is_replaced(spark, tmp_path):
    pointers, entries = [(0, 0, "AA-1", 0, 4), (0, 1, "CC-1", 4, 6)], [(0, i, i, 1) for i in range(6)]
    folder, out = write(spark, tmp_path / "in", pointers, entries[:2]), str(tmp_path / "out")
    assert rows_of(jobs.stream_ingest_source(spark, folder, out)) == [("AA1", [0, 1], [1.0, 1.0]), ("CC1", [], [])]
    write(spark, tmp_path / "in", [], entries[2:5])
    assert rows_of(jobs.stream_ingest_source(spark, folder, out)) == [("AA1", [0, 1, 2, 3], [1.0] * 4), ("CC1", [4], [1.0])]
    write(spark, tmp_path / "in", [], entries[5:])
    assert rows_of(jobs.stream_ingest_source(spark, folder, out)) == expected(pointers, entries)


def test_streamed_cells_do_not_depend_on_the_order(spark, tmp_path):
    pointers, entries = source(seed=3)
    half = len(entries) // 2
    folder = write(spark, tmp_path / "in", pointers[::2], entries[half:], files=2)
    out = str(tmp_path / "out")
    first = rows_of(jobs.stream_ingest_source(spark, folder, out, complete=False))
    write(spark, tmp_path / "in", pointers[1::2], entries[:half], files=2)
    rows = expected(pointers, entries)
    assert rows_of(jobs.stream_ingest_source(spark, folder, out)) == rows
    assert rows_of(jobs.stream_ingest_source(spark, folder, out)) == rows
    assert first and all(r in rows for r in first)


def test_streamed_invalid_rows_are_kept(spark, tmp_path, sf_dir):
    violations = jobs.stream_validate_cells(spark, sf_dir, str(tmp_path / "v"))
    kept = spark.read.parquet(f"{tmp_path}/v/quarantine")
    assert {"id", "idx", "quant", "reasons"} == set(kept.columns)
    assert kept.select(F.sum(F.size("reasons"))).first()[0] == violations.count()
