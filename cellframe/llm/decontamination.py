"""Finding and removing documents that contain passages of benchmark items."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cellframe.llm.tables import table
from cellframe.llm.text_arrays import Words, free_name, text_column, windows_of, with_column_from_text, words_of
from cellframe.session import shared_dir

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("hits", ArrayType(StructType([StructField("start", LongType()), StructField("stop", LongType())]))),
    StructField("items", ArrayType(StringType())),
])


class ItemWindows(NamedTuple):
    """Word windows of a block of items, sorted by hash; ``text`` has their words with single spaces."""

    size: int  # words in a window
    hash: np.ndarray
    item: np.ndarray
    start: np.ndarray
    stop: np.ndarray


class Items(NamedTuple):
    names: list[str | None]
    text: bytes
    windows: list[ItemWindows]


def normal(text: bytes) -> bytes:
    """The words of a text in lower case with single spaces."""
    return b" ".join(WORD.findall(text.lower()))


def index_items(names: list[str | None], texts: list[str | None], size: int = WINDOW_WORDS) -> Items:
    """Windows of ``size`` words of every item; an item of fewer words is one window."""
    clean = [normal((t or "").encode()) for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(c) for c in clean])]).astype(np.int64)
    text = b"".join(clean)
    words = words_of(np.frombuffer(text, np.uint8), offsets)
    counts = np.diff(words.first)
    item = np.repeat(np.arange(len(names)), counts)
    ends = np.append(words.start[1:] - 1, len(text))
    ends[words.first[1:][counts > 0] - 1] = offsets[1:][counts > 0]
    windows = []
    for n in np.unique(np.minimum(counts[counts > 0], size)).tolist():
        hashes, whole = windows_of(words, n)
        at = np.flatnonzero(whole & ((counts[item[: len(whole)]] == n) | (n == size)))
        at = at[np.argsort(hashes[at], kind="stable")]
        windows.append(ItemWindows(n, hashes[at], item[at], words.start[at], ends[at + n - 1]))
    return Items(names, text, windows)


def find_in_texts(data: np.ndarray, offsets: np.ndarray, words: Words, items: Items) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """For each text, the runs of words inside windows of the items, and the items' names."""
    covered = np.zeros(len(words.hash) + 1, np.int64)
    found: list[set[int]] = [set() for _ in offsets[1:]]
    ends = np.append(words.start[1:], len(data))
    ends = np.minimum(ends, np.repeat(offsets[1:], np.diff(words.first)))  # a word's end, or what follows it in its text
    for size, known, item, start, stop in items.windows:
        hashes, whole = windows_of(words, size)
        maybe = np.zeros(1 << 20, bool)
        maybe[known & np.uint64((1 << 20) - 1)] = True
        at = np.flatnonzero(maybe[hashes & np.uint64((1 << 20) - 1)] & whole)
        first = np.searchsorted(known, hashes[at], side="left")
        last = np.searchsorted(known, hashes[at], side="right")
        text = np.searchsorted(words.first, at, side="right") - 1
        for i, a, b, t in zip(at.tolist(), first.tolist(), last.tolist(), text.tolist(), strict=True):
            if a == b:
                continue
            here = normal(data[words.start[i] : ends[i + size - 1]].tobytes())
            same = [int(item[k]) for k in range(a, b) if items.text[start[k] : stop[k]] == here]
            if same:
                covered[i] += 1
                covered[i + size] -= 1
                found[t].update(same)
    inside = np.cumsum(covered[:-1]) > 0
    out = []
    for t in range(len(offsets) - 1):
        runs: list[tuple[int, int]] = []
        if found[t]:
            edges = np.flatnonzero(np.diff(inside[words.first[t] : words.first[t + 1]], prepend=False, append=False))
            runs = list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
        out.append((runs, sorted({items.names[i] for i in found[t]} - {None})))
    return out


def with_contamination(docs: DataFrame, items: DataFrame, name: str, text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``name``: ``n_words, hits, items``.

    ``hits`` are the runs of words that lie inside an occurrence of a window
    of WINDOW_WORDS consecutive words of an item (all words of a shorter one),
    ``items`` the ids of those items as text.  A null text has no words, an
    item without an id marks words but isn't listed.

    The items' windows go to every task as sorted hashes, and every hit is
    compared word by word.  Items with more than BLOCK_BYTES of text are sent
    in several blocks, one pass over ``docs`` for each.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    at = None
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()
        index = index_items(rows["item"].to_pylist(), rows["text"].to_pylist())
        at = free_name(docs, name)
        docs = with_column_from_text(docs, text_col, at, FOUND, lambda column, index=index: result(column, index))
        if k:
            docs = _joined(docs, before, at)
            at = before
        before = at
        if k < blocks - 1:  # so that a task holds one block only
            shared_dir(spark)
            docs = docs.checkpoint()
    return docs.withColumnRenamed(at, name)


def _joined(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Results of two blocks of items as one, in column ``a``."""
    union = F.array_sort(F.concat(F.col(a)["hits"], F.col(b)["hits"]))
    runs = F.aggregate(
        union,
        F.array().cast("array<struct<start:bigint,stop:bigint>>"),
        lambda out, x: F.when(
            (F.size(out) > 0) & (F.try_element_at(out, F.lit(-1))["stop"] >= x["start"]),
            F.concat(
                F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0))),
                F.array(F.struct(
                    F.try_element_at(out, F.lit(-1))["start"].alias("start"),
                    F.greatest(F.try_element_at(out, F.lit(-1))["stop"], x["stop"]).alias("stop"),
                )),
            ),
        ).otherwise(F.concat(out, F.array(x))),
    )
    items = F.array_sort(F.array_union(F.col(a)["items"], F.col(b)["items"]))
    return docs.withColumn(a, F.struct(F.col(a)["n_words"].alias("n_words"), runs.alias("hits"), items.alias("items"))).drop(b)


def result(column: pa.Array, items: Items) -> pa.Array:
    data, offsets = text_column(column)
    words = words_of(data, offsets)
    rows = find_in_texts(data, offsets, words, items)
    hits = pa.array([[{"start": a, "stop": b} for a, b in runs] for runs, _ in rows], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
    return pa.StructArray.from_arrays([pa.array(np.diff(words.first)), hits, pa.array([names for _, names in rows], pa.list_(pa.string()))], names=["n_words", "hits", "items"])


def hit_words(found: str):
    """Number of words inside benchmark windows."""
    return F.aggregate(F.col(found)["hits"], F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])


def is_contaminated(found: str):
    """Whether at least one word in twenty lies inside benchmark windows."""
    return (hit_words(found) > 0) & (hit_words(found) * 20 >= F.col(found)["n_words"])


def remove_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that aren't contaminated, unchanged."""
    name = free_name(docs, "contamination")
    return with_contamination(docs, items, name, text_col).filter(~is_contaminated(name)).drop(name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside benchmark windows, and the items they come from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(docs, table(spark, data_dir, "benchmark"), "found").select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words("found").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated("found").alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH d AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM documents),
b AS (
  SELECT item_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM benchmark),
bw AS (
  SELECT DISTINCT item_id, least(len(w), 13) AS n, array_to_string(w[i : i + least(len(w), 13) - 1], ' ') AS win
  FROM (SELECT item_id, w, unnest(range(1, greatest(len(w) - 12, 1) + 1)) AS i FROM b WHERE len(w) > 0)),
dw AS (
  SELECT doc_id, i, n, array_to_string(w[i : i + n - 1], ' ') AS win
  FROM (SELECT doc_id, w, n, unnest(range(1, len(w) - n + 2)) AS i FROM d, (SELECT DISTINCT n FROM bw) WHERE len(w) >= n)),
hit AS (SELECT doc_id, i, n, item_id FROM dw JOIN bw USING (n, win)),
pos AS (SELECT doc_id, count(DISTINCT p) AS n_hit FROM (SELECT doc_id, unnest(range(i, i + n)) AS p FROM hit) GROUP BY doc_id),
it AS (SELECT doc_id, count(*) AS n_items, string_agg(id, ',' ORDER BY id) AS ids
       FROM (SELECT DISTINCT doc_id, item_id::VARCHAR AS id FROM hit WHERE item_id IS NOT NULL) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256,
       coalesce(n_hit, 0) > 0 AND 20 * coalesce(n_hit, 0) >= len(w) AS contaminated
FROM d LEFT JOIN pos USING (doc_id) LEFT JOIN it USING (doc_id)"""
