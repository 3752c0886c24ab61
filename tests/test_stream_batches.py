"""How much a stream takes at once when it isn't told a number of files."""

from __future__ import annotations

import os

import pytest

from cellframe import streaming


def batches(checkpoint) -> int:
    return len([name for name in os.listdir(checkpoint / "commits") if name.isdigit()])


@pytest.fixture
def many_files(spark, tmp_path) -> str:
    spark.createDataFrame([(i, f"G{i}", f"g{i}") for i in range(4)], "feature int, gene_id string, gene_name string").write.parquet(f"{tmp_path}/genes.parquet")
    cells = [(f"C{i}", [i % 4], [1.0 + i]) for i in range(6)]
    spark.createDataFrame(cells, "id string, idx array<int>, quant array<double>").repartition(6, "id").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/cells.parquet")
    spark.createDataFrame([(1, i, f"A-{i}", i, i + 1) for i in range(6)], "library int, col long, barcode string, start long, stop long").write.parquet(f"{tmp_path}/source_cells.parquet")
    entries = [(1, i, i % 4, 1) for i in range(6)]
    spark.createDataFrame(entries, "library int, pos long, feature int, value int").coalesce(1).write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/source_entries.parquet")
    return str(tmp_path)


def test_source_entries_of_many_small_files_share_a_batch(spark, many_files, tmp_path):
    assert streaming.stream_ingest_source(spark, many_files, f"{tmp_path}/out").count() == 6
    assert batches(tmp_path / "out/_checkpoints/pieces") == 1


def test_means_of_many_small_files_are_updated_once(spark, many_files, tmp_path):
    found = {r.feature: r["mean"] for r in streaming.stream_feature_means(spark, many_files, f"{tmp_path}/out").collect()}
    assert found == pytest.approx({0: 1.0, 1: 8 / 6, 2: 0.5, 3: 4 / 6})
    assert batches(tmp_path / "out/_checkpoints/sums") == 1


def test_decomposition_of_many_small_files_is_updated_once(spark, many_files, tmp_path):
    assert streaming.stream_svd(spark, many_files, f"{tmp_path}/out").count() == 8
    assert batches(tmp_path / "out/_checkpoints/sketch") == 1
