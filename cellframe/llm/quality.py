"""Quality of documents by how well they compress with good and with bad examples."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cellframe.llm.samples import held_out, sample_by_label, texts_by_label
from cellframe.llm.tables import table
from cellframe.llm.text_arrays import free_name, text_column, with_column_from_text

SAMPLE_ROWS = 3000
SAMPLE_CHARACTERS = 8000
DICTIONARY_BYTES = 64 << 10
BLOCK = 1024

# Shape of a text: every letter, capital and digit as one of its kind, other ASCII characters as they are.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[48:58], SHAPE[65:91], SHAPE[97:123], SHAPE[128:] = ord("0"), ord("A"), ord("a"), ord("a")


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text and of their shapes, and weights that turn sizes into a score."""

    text: tuple[bytes, bytes]
    shape: tuple[bytes, bytes]
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=1)
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def size_features(data: bytes, offsets: list[int], dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Per text, the difference of its compressed sizes over their sum, and their sum over its length.

    Texts are compressed in blocks of BLOCK bytes, so that the dictionaries
    matter from the first to the last.
    """
    with_good, with_bad = (compressor(d).compress for d in dictionaries)
    out = np.zeros((len(offsets) - 1, 2))
    for i, (start, stop) in enumerate(zip(offsets, offsets[1:], strict=False)):
        a = b = 0
        for at in range(start, stop, BLOCK):
            block = data[at : min(at + BLOCK, stop)]
            a += len(with_good(block))
            b += len(with_bad(block))
        out[i] = (b - a) / max(a + b, 1), (a + b) / max(2 * (stop - start), 1)
    return out


def features(data: np.ndarray, offsets: np.ndarray, text: tuple[bytes, bytes], shape: tuple[bytes, bytes]) -> np.ndarray:
    """Sizes of the texts and of their shapes, after a constant 1."""
    at = offsets.tolist()
    sizes = size_features(data.tobytes(), at, text), size_features(SHAPE[data].tobytes(), at, shape)
    return np.hstack([np.ones((len(at) - 1, 1)), *sizes])


def fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a slight pull towards 0."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 1e-3 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
        if np.abs(slope).max() < 1e-9:
            break
    return weights


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from documents labelled 1 (good) and 0 (bad).

    Takes about SAMPLE_ROWS rows of each label and at most SAMPLE_CHARACTERS
    of a row.  Half of them become the dictionaries, the other half
    calibrates the score, with the labels' shares of all rows.
    """
    labels = labels.select(F.col(id_col), F.col(label_col).alias("_label")).filter("_label in (0, 1)").filter(F.col(id_col).isNotNull())
    counts = dict(labels.groupBy("_label").count().collect())
    chosen = F.broadcast(sample_by_label(labels, id_col, "_label", SAMPLE_ROWS))
    texts = texts_by_label(docs.select(id_col, text_col).join(chosen, id_col), id_col, "_label", text_col, SAMPLE_CHARACTERS)
    arrays = {k: text_column(pa.array(texts.get(k, []), pa.string())) for k in (0, 1)}
    text = tuple(dictionary(*arrays[k]) for k in (1, 0))
    shape = tuple(SHAPE[np.frombuffer(d, np.uint8)].tobytes() for d in text)
    x, y = [], []
    for k, (data, offsets) in arrays.items():
        rest = features(data, offsets, text, shape)[1::2]
        x.append(rest)
        y.append(np.full(len(rest), k))
    weights = fit_weights(np.concatenate(x), np.concatenate(y))
    if len(x[0]) and len(x[1]):  # the sample has about as many of either label; all rows have not
        weights[0] += np.log(counts[1] / counts[0]) - np.log(len(x[1]) / len(x[0]))
    return QualityModel(text, shape, tuple(weights.tolist()))


def dictionary(data: np.ndarray, offsets: np.ndarray) -> bytes:
    """The beginnings of every other text, up to DICTIONARY_BYTES."""
    parts = [data[a : min(b, a + BLOCK)].tobytes() for a, b in zip(offsets[::2], offsets[1::2], strict=False)]
    return b"\n".join(parts)[:DICTIONARY_BYTES] or b" " * 8


def with_quality(docs: DataFrame, model: QualityModel, name: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and a score ``name`` from 0 to 1: how likely the text is good.

    A null text scores as an empty one.  Without labelled rows all score 0.5.
    """

    def score(column: pa.Array) -> pa.Array:
        x = features(*text_column(column), model.text, model.shape)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30))))

    at = free_name(docs, name)
    return with_column_from_text(docs, text_col, at, DoubleType(), score).withColumnRenamed(at, name)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents that score at least 0.5, unchanged."""
    name = free_name(docs, "quality_score")
    return with_quality(docs, model, name, text_col).filter(F.col(name) >= 0.5).drop(name)


def learn_from_tables(spark: SparkSession, data_dir: str) -> QualityModel:
    """The model that the labels of a data folder give, without those that are held out."""
    return learn_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").filter(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs = with_quality(table(spark, data_dir, "documents").select("doc_id", "text"), learn_from_tables(spark, data_dir), "score")
    return docs.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
