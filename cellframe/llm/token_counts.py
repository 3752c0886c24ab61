"""Token counts of documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.llm.tables import table
from cellframe.llm.text_arrays import per_slice, text_column
from cellframe.llm.tokens import TokenizerFile, encoder, tokenizer_path

BATCH_BYTES = 4 << 20
CONTEXT = 2048


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Tasks encode runs of documents with about BATCH_BYTES of text and return
    lengths only.  Long texts are cut where no token can reach across.  A null
    text counts as empty and has no tokens; repeated rows are counted each.
    """
    file = TokenizerFile.read(tokenizer)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = np.diff(encoder(file).encode(batch.column(1)).first)
        sizes = np.diff(text_column(batch.column(1))[1])
        return pa.record_batch([batch.column(0), pa.array(sizes), pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(per_slice(count, "text", BATCH_BYTES), schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2048 tokens."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
