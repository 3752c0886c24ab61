"""Reading the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_texts(pairs: DataFrame, docs: DataFrame, column: str = "text") -> DataFrame:
    """Pairs ``a, b`` with ``text_a, text_b``, or another column of the documents."""
    a, b = (docs.select(F.col("doc_id").alias(c), F.col(column).alias(f"{column}_{c}")) for c in "ab")
    return pairs.join(a.hint("merge"), "a").join(b.hint("merge"), "b")
