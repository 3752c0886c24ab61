"""Near-duplicate documents by weighted sampling of word shingles.

A document is a set of shingles, five consecutive words each, with TF-IDF
weights: one weighs more the more often the document has it, and less the more
documents have it.  Improved consistent weighted sampling draws shingles so that
two documents draw the same one as often as their weighted Jaccard similarity.
Documents that agree in a whole band of samples are compared by that
similarity itself, and similar ones form classes.  First each meets a few of
those that agree with it, which settles most groups; the groups that still
hold several classes are then compared in full, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.llm.bit_table import bit_table, may_hold
from cellframe.llm.components import connected_components, saved
from cellframe.llm.shingle_weights import packed_parts, weigh_shingles
from cellframe.llm.tables import table, with_texts
from cellframe.llm.text_arrays import Words, free_name, mix, per_slice, text_column, windows_of, words_of
from cellframe.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 3
HUBS = 6
BLOCK_BYTES = 1 << 19
SIGNED_SHINGLES = 1 << 17
STORED = np.dtype([("hash", "<u4"), ("weight", "<f2")])  # 32 bits tell the shingles of a few texts apart

LEVELS = 1 << 16


def gamma_levels(n: int) -> np.ndarray:
    """Values of Gamma(2, 1) at the middles of ``n`` equal parts of its distribution."""
    x = np.concatenate([np.geomspace(1e-6, 1e-2, 20_000), np.linspace(1e-2, 40, 400_000)[1:]])
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


RATES = gamma_levels(4096).astype(np.float32)
LOG_COSTS = np.log(gamma_levels(LEVELS)).astype(np.float32)
SEEDS = mix(np.arange(1, BANDS * BAND_SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Common(NamedTuple):
    """Shingles that weigh less than others, as many documents have them; hashes ascend."""

    hashes: np.ndarray
    weights: np.ndarray


NONE_COMMON = Common(np.zeros(0, np.uint64), np.zeros(0))


class Shingles(NamedTuple):
    """Distinct shingles of each text with the logarithms of their weights."""

    hash: np.ndarray
    log_weight: np.ndarray
    first: np.ndarray


def distinct_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and number of each text's shingles, ascending, and where each text begins.

    A text of fewer than five words has one shingle, of all its words.
    """
    counts = np.diff(words.first)
    hashes, whole = windows_of(words, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(counts)), counts)
    hashes, text = hashes[whole], text[: len(whole)][whole]
    for size in range(1, SHINGLE_WORDS):
        if len(short := np.flatnonzero(counts == size)):
            hashes = np.concatenate([hashes, windows_of(words, size)[0][words.first[short]]])
            text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], np.diff(at, append=len(hashes)), np.searchsorted(text[at], np.arange(len(counts) + 1))


def weighted_shingles(words: Words, common: Common) -> Shingles:
    hashes, times, first = distinct_shingles(words)
    weights = 1 + np.log(times)
    if len(common.hashes) and len(hashes):
        at = np.minimum(np.searchsorted(common.hashes, hashes), len(common.hashes) - 1)
        weights = np.where(common.hashes[at] == hashes, weights * common.weights[at], weights)
    return Shingles(hashes, np.log(weights), first)


def samples(shingles: Shingles, seed: np.uint64) -> np.ndarray:
    """One consistent weighted sample of every text that has shingles, as a number that names it."""
    x = mix(shingles.hash ^ seed)
    rate = RATES[x & np.uint64(4095)]
    shift = ((x >> np.uint64(12)) & np.uint64(4095)).astype(np.float32) / np.float32(4096)
    step = -shift  # how many steps of the rate the weight lies above 1, rounded down with the shift
    some = np.flatnonzero(shingles.log_weight)
    step[some] += np.floor(shingles.log_weight[some] / rate[some] + shift[some]).astype(np.float32)
    cost = LOG_COSTS[x >> np.uint64(48)] - rate * (step + 1)
    key = (cost + np.float32(1 << 12)).view(np.uint32).astype(np.uint64)  # positive, so that bits sort as numbers do
    key <<= np.uint64(32)
    key |= x & np.uint64(0xFFFFFFFF)
    starts = shingles.first[:-1]
    return np.minimum.reduceat(key, starts[np.diff(shingles.first) > 0])


def bands(shingles: Shingles) -> np.ndarray:
    """A hash of each band of samples, for every text that has shingles."""
    out = []
    for band in range(BANDS):
        total = np.uint64(band)
        for seed in SEEDS[band * BAND_SAMPLES : (band + 1) * BAND_SAMPLES]:
            total = mix((samples(shingles, seed) ^ total) * np.uint64(0x9E3779B97F4A7C15))
        out.append(total)
    return np.stack(out, axis=1).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document with words: ``doc_id, words_1, words_2`` (digests of all its words in order), ``bands, shingles``.

    ``shingles`` holds the document's distinct shingles with their weights, as STORED says.
    """

    def sign(about: pa.StructArray, hashes: np.ndarray, weights: np.ndarray, first: np.ndarray) -> pa.Table:
        logs = np.log(weights.astype(np.float32))
        cuts = np.append(np.flatnonzero(np.diff(first[:-1] // SIGNED_SHINGLES, prepend=-1)), len(about))
        signed = [bands(Shingles(hashes[first[a] : first[b]], logs[first[a] : first[b]], first[a : b + 1] - first[a])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        stored = np.empty(len(hashes), STORED)
        stored["hash"], stored["weight"] = hashes >> np.uint64(32), weights
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(about) + 1, dtype=np.int32) * BANDS), pa.array(np.concatenate(signed).ravel()))
        return pa.table([*about.flatten(), lists, packed_parts(stored, first)], names=["doc_id", "words_1", "words_2", "bands", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return weigh_shingles(docs, distinct_shingles, sign, f"doc_id {kind}, words_1 long, words_2 long, bands array<long>, shingles binary")


def shingles_in(column: pa.Array, common: Common = NONE_COMMON) -> Shingles:
    """The shingles of each row: stored ones with their weights, or those of a text."""
    data, offsets = text_column(column)
    if not pa.types.is_binary(column.type):
        return weighted_shingles(words_of(data, offsets), common)
    stored = data.view(STORED)
    return Shingles(stored["hash"].astype(np.uint64), np.log(stored["weight"].astype(np.float32)), offsets // STORED.itemsize)


def candidate_pairs(signed: DataFrame, folder: str) -> DataFrame:
    """Pairs ``a < b`` of documents to compare: those that agree in a band.

    Every document of a band's group meets up to HUBS others of it, the
    smallest ids of as many parts.  So the pairs grow with the documents, and
    a group of copies of one text becomes one class.  ``links_within_groups``
    finds what this leaves open.
    """
    rows = signed.select("doc_id", F.explode("bands").alias("band"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))
    hubs = rows.groupBy("band").agg(F.count("*").alias("n"), *[F.min(F.when(part == k, F.col("doc_id"))).alias(f"hub_{k}") for k in range(HUBS)]).filter("n > 1")
    hubs = hubs.select("band", F.array_compact(F.array(*[f"hub_{k}" for k in range(HUBS)])).alias("hubs"))
    hubs = saved(hubs, f"{folder}/hubs")
    met = rows.join(hubs, "band").select("doc_id", F.explode("hubs").alias("hub")).filter("doc_id <> hub")
    return met.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()


def similarities(a: pa.Array, b: pa.Array, common: Common = NONE_COMMON) -> np.ndarray:
    """Weighted Jaccard similarity of the texts or stored shingles of two columns, row by row."""
    one, two = (shingles_in(c, common) for c in (a, b))
    row = np.concatenate([np.repeat(np.arange(len(a)), np.diff(s.first)) for s in (one, two)])
    hashes = np.concatenate([one.hash, two.hash])
    weights = np.exp(np.concatenate([one.log_weight, two.log_weight]))
    order = np.lexsort((hashes, row))
    row, hashes, weights = row[order], hashes[order], weights[order]
    both = np.flatnonzero((row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(row[both], np.minimum(weights[both], weights[both + 1]), len(a))
    total = np.bincount(row, weights, len(a)) - shared
    return shared / np.maximum(total, 1e-9)


def similar_texts(ours: Shingles, theirs: Shingles) -> Iterator[tuple[int, np.ndarray]]:
    """For each of our texts, which of theirs have a similarity of at least SIMILARITY to it."""
    order = np.argsort(theirs.hash, kind="stable")
    owner = np.repeat(np.arange(len(theirs.first) - 1), np.diff(theirs.first))[order]
    hashes, weights = theirs.hash[order], np.exp(theirs.log_weight[order])
    totals = np.bincount(owner, weights, len(theirs.first) - 1)
    for i, (a, b) in enumerate(zip(ours.first[:-1], ours.first[1:], strict=True)):
        own = np.exp(ours.log_weight[a:b])
        start = np.searchsorted(hashes, ours.hash[a:b])
        times = np.searchsorted(hashes, ours.hash[a:b], side="right") - start
        at = np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())
        shared = np.bincount(owner[at], np.minimum(weights[at], np.repeat(own, times)), len(totals))
        yield i, np.flatnonzero(shared >= SIMILARITY * np.maximum(totals + own.sum() - shared, 1e-9))


def links_within_groups(members: DataFrame, shingles: DataFrame, folder: str) -> DataFrame:
    """Pairs ``a, b`` of classes with similar documents that agree in a band.

    ``members`` has ``doc_id, class_id, bands, size``.  In each band's group that
    holds several classes, all documents outside the largest class are compared
    with the whole group, so no link between classes is missed.  Their shingles meet
    in blocks of about BLOCK_BYTES, and only links leave a task.
    """
    rows = members.select("doc_id", "class_id", "size", F.explode("bands").alias("band"))
    classes = rows.groupBy("band", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    groups = classes.groupBy("band").agg(F.max_by("class_id", F.struct("n", "class_id")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("classes"), F.sum("size").alias("size"))
    groups = groups.filter("classes > 1 and n > 2").select("band", "largest", F.ceil(F.col("size") / BLOCK_BYTES).alias("blocks"))
    groups = saved(groups, f"{folder}/open_groups")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")
    rows = saved(rows.join(groups, "band").select("doc_id", "class_id", "band", block, (F.col("class_id") != F.col("largest")).alias("outside")), f"{folder}/open_rows")
    blocks = rows.join(shingles, "doc_id").groupBy("band", "block").agg(F.max("outside").alias("asks"), F.collect_list(F.struct("class_id", "outside", "shingles")).alias("texts"))
    blocks = saved(blocks, f"{folder}/blocks")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ours, theirs in zip(batch.column("ours"), batch.column("theirs"), strict=True):
                ours, theirs = ours.values.filter(ours.values.field("outside")), theirs.values
                one, two = (shingles_in(t.field("shingles")) for t in (ours, theirs))
                own, other = (t.field("class_id") for t in (ours, theirs))
                number = other.dictionary_encode().indices.to_numpy()
                for i, found in similar_texts(one, two):
                    found = found[np.unique(number[found], return_index=True)[1]]
                    b = other.take(pa.array(found))
                    yield pa.record_batch([pa.repeat(own[i], len(b)), b], names=["a", "b"]).filter(pc.not_equal(b, own[i]))

    kind = shingles.schema["doc_id"].dataType.simpleString()
    met = blocks.filter("asks").select("band", F.col("texts").alias("ours")).join(blocks.select("band", F.col("texts").alias("theirs")), "band")
    return met.select("ours", "theirs").mapInArrow(link, f"a {kind}, b {kind}")


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among the ``doc_id`` of ``ids``, and rows for which it certainly isn't.

    A join with ``ids`` then moves only the first ones, not every text.
    """
    known = rows.sparkSession.sparkContext.broadcast(bit_table(ids.select(F.xxhash64("doc_id").alias("key")), "key"))

    @F.pandas_udf("boolean")
    def among(key: pd.Series) -> pd.Series:
        return pd.Series(may_hold(known.value, key.to_numpy().view(np.uint64)))

    found = among(F.xxhash64(column))
    return rows.filter(found), rows.filter(~found)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, class_id``, the smallest id among its near-duplicates.

    Documents whose weighted Jaccard similarity is at least SIMILARITY share a
    class, and so do chains of them.  Case and punctuation don't matter.  A
    document without words, or a null text, is alone in its class.  Rows that
    share an id are one document; rows without an id are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    signed = saved(signatures(docs), f"{folder}/signatures")
    about = signed.select("doc_id", "words_1", "words_2", "bands", F.octet_length("shingles").alias("size"))  # joined without the shingles themselves
    copies = about.groupBy("words_1", "words_2").agg(F.min("doc_id").alias("first"))
    copies = saved(copies, f"{folder}/copies")  # joined from a table, so that Spark can split a large group of copies
    members = saved(about.join(copies, ["words_1", "words_2"]).select("doc_id", "first", F.when(F.col("doc_id") == F.col("first"), F.col("bands")).alias("bands"), "size"), f"{folder}/members")
    pairs = saved(candidate_pairs(members.filter("bands is not null"), folder), f"{folder}/pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    compared, _ = split_by_ids(signed.select("doc_id", "shingles"), "doc_id", met)
    shingles = saved(compared.join(met, "doc_id", "left_semi"), f"{folder}/shingles")  # most documents meet no other, so theirs stay where they are

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        similar = similarities(batch.column("shingles_a"), batch.column("shingles_b")) >= SIMILARITY
        return batch.select(["a", "b"]).filter(pa.array(similar))

    kind = docs.schema["doc_id"].dataType.simpleString()
    similar = with_texts(pairs, shingles, "shingles").mapInArrow(per_slice(compare, "shingles_a", 1 << 20), f"a {kind}, b {kind}")
    classes = connected_components(similar).select(F.col("id").alias("first"), "component")
    members = members.join(classes, "first", "left").withColumn("class_id", F.coalesce("component", "first"))
    members = saved(members.select("doc_id", "class_id", "bands", "size"), f"{folder}/classes")
    links = links_within_groups(members.filter("bands is not null"), shingles, folder)
    joined = connected_components(links).select(F.col("id").alias("class_id"), "component")
    grouped = members.join(joined, "class_id", "left").select("doc_id", F.coalesce("component", "class_id").alias("class_id"))
    alone = docs.select("doc_id").join(members.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.col("doc_id").alias("class_id"))
    return grouped.union(alone)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every class, unchanged: the one with the smallest id.

    Rows count by themselves, whatever id they share: of repeated rows one
    stays, and so does a text without near-duplicates.
    """
    number = free_name(docs, "row_number")
    rows = saved(docs.withColumn(number, F.monotonically_increasing_id()), f"{run_folder(docs.sparkSession, 'numbered')}/rows")
    classes = near_duplicate_classes(rows, number, text_col)
    shared = saved(classes.filter("doc_id <> class_id"), f"{run_folder(docs.sparkSession, 'repeated')}/rows")
    shared = shared.union(shared.select("class_id", "class_id").distinct())
    ids = rows.select(F.col(number).alias("doc_id"), F.col(id_col).alias("id")).join(shared, "doc_id")
    kept = ids.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))["doc_id"].alias("doc_id"))
    others = saved(shared.join(kept.select("doc_id"), "doc_id", "left_anti").select("doc_id"), f"{run_folder(docs.sparkSession, 'dropped')}/rows")
    some, rest = split_by_ids(rows, number, others)
    return some.join(others.withColumnRenamed("doc_id", number), number, "left_anti").union(rest.select(number, *docs.columns)).select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))
