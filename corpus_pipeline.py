"""From raw documents to packed training sequences.

Each stage takes what the one before kept.  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellframe.llm.components import saved
from cellframe.llm.credentials import redact_credentials
from cellframe.llm.decontamination import remove_contaminated
from cellframe.llm.near_duplicates import drop_near_duplicates
from cellframe.llm.packing import pack_documents
from cellframe.llm.quality import keep_good, learn_from_tables
from cellframe.llm.tables import table
from cellframe.llm.tokens import tokenizer_path
from cellframe.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good text."""
    return keep_good(docs, learn_from_tables(spark, data_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out credentials in the texts."""
    return redact_credentials(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("credentials", credentials),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written before the next stage."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
