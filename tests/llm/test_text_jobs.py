"""Jobs over the text tables against the SQL that states their results, and held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from cellframe.llm import decontamination, language, quality, top_k
from cellframe.llm.tables import table
from conftest import duck


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (decontamination.benchmark_contamination, decontamination.BENCHMARK_CONTAMINATION_SQL),
        (top_k.nearest_embeddings, top_k.NEAREST_EMBEDDINGS_SQL),
    ],
)
def test_job_matches_sql(spark, sf_dir, job, sql):
    found = job(spark, sf_dir)
    expected = duck(sf_dir).execute(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_languages_of_held_out_documents(spark, sf_dir):
    known = table(spark, sf_dir, "documents").select("doc_id", "lang").dropna()
    found = language.document_languages(spark, sf_dir).filter("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_quality_of_held_out_documents(spark, sf_dir):
    known = table(spark, sf_dir, "labels").select("doc_id", "quality").dropna()
    found = quality.document_quality(spark, sf_dir).filter("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
