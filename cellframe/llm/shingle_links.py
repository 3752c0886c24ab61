"""Documents linked by the similarity of their word shingles, exactly.

A document is the set of its three-word shingles.  Two documents are linked
when their sets' Jaccard similarity is at least SIMILAR percent, and linked
documents and chains of them form a component.  No link is missed:

* Two similar sets differ in at most a known number of shingles.  Dealt into
  more parts than that by their hashes, the sets have a part in common.  So
  documents without a part in common are never compared, and documents with
  one form a *family*, which no link leaves.
* A family is dealt into groups of bounded size.  Each group stores the union of
  its documents' shingles with the documents that hold each (a token-group
  matrix).  How much of a document lies in the union bounds its overlap with
  every member, and only groups that pass are opened.
* Every document first meets its own group and one that several groups meet,
  which settles most families.  Documents that are then still outside the family's
  largest component meet all of its groups.

Sets that are equal are one set from the start, so copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.llm.bit_table import bit_table, may_hold
from cellframe.llm.components import connected_components, saved
from cellframe.llm.delimited import distinct_windows, words_between
from cellframe.llm.tables import table
from cellframe.llm.text_arrays import mix, per_slice, text_column
from cellframe.session import run_folder

SHINGLE_WORDS = 3
SIMILAR = 90  # percent
GROUP_SHINGLES = 1 << 16
MEETING = 16  # groups that first meet the same one

# A smaller set can't differ from another and still be similar enough.
SMALLEST = SIMILAR // (100 - SIMILAR)


def size_classes(largest: int) -> np.ndarray:
    """First size of each class; similar sets lie in one class or in neighbouring ones."""
    starts = [SMALLEST]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // SIMILAR + 1)
    return np.array(starts)


def part_keys(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar sets have at least one in common, and the set of each key.

    A set is dealt into parts for its own size class and for the next, so
    that it meets smaller and larger ones.  There is one part more than needed:
    one may be empty, and then says nothing.  Only sets with several empty parts
    have keys for those too.
    """
    sizes = np.diff(first)
    starts = size_classes(int(sizes.max(initial=0)) * 2)
    keys, owners = [], []
    for ahead in (0, 1):
        at = np.searchsorted(starts, sizes, side="right") + ahead  # the class ends before starts[at]
        used = sizes >= SMALLEST
        upper = starts[np.minimum(at, len(starts) - 1)] - 1
        parts = np.where(used, 2 * upper * (100 - SIMILAR) // (100 + SIMILAR) + 2, 1)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        part = ((hashes >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
        keep = used[owner]
        owner, part, own = owner[keep], part[keep], hashes[keep]
        if not len(own):
            continue
        new = np.ones(len(own), bool)
        new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(new)
        salt = mix((upper[owner[begin]].astype(np.uint64) << np.uint64(32)) | part[begin])
        keys.append(mix(np.add.reduceat(mix(own ^ np.uint64(0x9E3779B97F4A7C15)), begin) ^ salt))
        owners.append(owner[begin])
        filled = np.bincount(owner[begin], minlength=len(sizes))
        for i in np.flatnonzero(used & (parts - filled > 1)):
            empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), part[begin][owner[begin] == i])
            keys.append(mix(~mix((np.uint64(upper[i]) << np.uint64(32)) | empty)))
            owners.append(np.full(len(empty), i))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], owners[order]


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_shingles, set_1, set_2`` (a digest of its set) and ``keys``."""

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = distinct_windows(words_between(*text_column(batch.column(1))), SHINGLE_WORDS)
        sizes = np.diff(first)
        digests = np.zeros((2, len(sizes)), np.uint64)
        some = sizes > 0
        for k in range(2 if some.any() else 0):
            digests[k, some] = np.add.reduceat(mix(hashes + np.uint64(k + 1)), first[:-1][some])
        keys, owners = part_keys(hashes, first)
        return pa.record_batch([batch.column(0), pa.array(sizes), *map(pa.array, digests.view(np.int64)), _lists(keys, np.searchsorted(owners, np.arange(len(sizes) + 1)))],
                               names=["doc_id", "n_shingles", "set_1", "set_2", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_slice(describe, "text"), f"doc_id {kind}, n_shingles long, set_1 long, set_2 long, keys array<long>")


def families(sets: DataFrame, folder: str) -> DataFrame:
    """Rows ``doc_id, family`` for documents that have a part in common with another."""
    keys = sets.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub <> last").select("key", "hub")
    shared = saved(shared, f"{folder}/shared_keys")
    known = bit_table(shared, "key")

    def only_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            offsets = np.asarray(lists.offsets, dtype=np.int64)
            found = np.asarray(lists.values)[offsets[0] : offsets[-1]]
            keep = may_hold(known, found.view(np.uint64))
            owner = np.repeat(np.arange(len(lists)), np.diff(offsets))[keep]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(owner)), pa.array(found[keep])], names=["doc_id", "key"])

    kind = sets.schema["doc_id"].dataType.simpleString()
    met = sets.select("doc_id", "keys").mapInArrow(only_shared, f"doc_id {kind}, key long")
    edges = met.join(shared, "key").filter("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    return connected_components(edges).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))


def groups_of(members: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Rows ``family, block, blocks, sets``: the documents of a family in groups of about GROUP_SHINGLES shingles."""
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks"))
    placed = members.join(sizes, "family").select("doc_id", "family", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
    placed = saved(placed.distinct(), f"{folder}/placed")

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = distinct_windows(words_between(*text_column(batch.column(batch.schema.get_field_index("text")))), SHINGLE_WORDS)
        return pa.record_batch([*(batch.column(c) for c in ("family", "block", "blocks", "doc_id")), _lists(hashes, first)], names=["family", "block", "blocks", "doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.join(placed, "doc_id").mapInArrow(per_slice(shingles, "text"), f"family {kind}, block long, blocks long, doc_id {kind}, shingles array<long>")
    return saved(rows.groupBy("family", "block", "blocks").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("sets")), f"{folder}/groups")


class TokenGroup:
    """The union of a group's shingles, and for each the members that hold it."""

    def __init__(self, sets: pa.StructArray):
        lists = sets.field("shingles")
        offsets = np.asarray(lists.offsets, dtype=np.int64)
        self.tokens = np.asarray(lists.values)[offsets[0] : offsets[-1]].view(np.uint64)
        self.first = offsets - offsets[0]
        self.sizes = np.diff(self.first)
        self.ids = sets.field("doc_id")
        order = np.argsort(self.tokens, kind="stable")
        self.union, self.start = np.unique(self.tokens[order], return_index=True)
        self.start = np.append(self.start, len(order))
        self.holders = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]

    def similar(self, tokens: np.ndarray) -> np.ndarray:
        """Members with a similarity of SIMILAR percent or more to a set."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        # With t = SIMILAR / 100, an overlap of t / (1 + t) of both sizes is needed; the smallest member needs least.
        if len(at) * (100 + SIMILAR) < SIMILAR * (len(tokens) + self.sizes.min()):
            return np.zeros(0, np.int64)
        times = self.start[at + 1] - self.start[at]
        where = np.repeat(self.start[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        shared = np.bincount(self.holders[where], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= SIMILAR * (self.sizes + len(tokens) - shared))


def links_between(pairs: DataFrame, kind: str) -> DataFrame:
    """Links ``a, b`` between the sets of ``ours`` and of ``theirs``; a set names one link for each part of theirs that it joins."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ours, theirs in zip(batch.column("ours"), batch.column("theirs"), strict=True):
                one, two = TokenGroup(ours.values), TokenGroup(theirs.values)
                found = [(i, two.similar(one.tokens[a:b])) for i, (a, b) in enumerate(zip(one.first[:-1], one.first[1:], strict=True))]
                mine = np.repeat([i for i, _ in found], [len(f) for _, f in found]).astype(np.int64)
                yield _spanning(one.ids, two.ids, mine, np.concatenate([f for _, f in found]).astype(np.int64))

    return pairs.select("ours", "theirs").mapInArrow(link, f"a {kind}, b {kind}")


def _spanning(ours: pa.Array, theirs: pa.Array, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Of the links found in a task, as few as join the same documents."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    mine, other, keep = ours.to_pylist(), theirs.to_pylist(), []
    for k, (i, j) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        x, y = root(mine[i]), root(other[j])
        if x != y:
            parent[x] = y
            keep.append(k)
    return pa.record_batch([ours.take(pa.array(a[keep])), theirs.take(pa.array(b[keep]))], names=["a", "b"])


def links_in_families(groups: DataFrame, kind: str, folder: str) -> DataFrame:
    """Links ``a, b`` that join all documents of a family that are linked at all."""
    ours = groups.select("family", "block", "blocks", F.col("sets").alias("ours"))
    alone = groups.filter("blocks = 1").select(F.col("sets").alias("ours"), F.col("sets").alias("theirs"))
    met = F.explode(F.array_distinct(F.array("block", F.floor(F.col("block") / MEETING)))).alias("other")
    theirs = groups.filter("blocks > 1").select("family", F.col("block").alias("other"), F.col("sets").alias("theirs"))
    near = ours.filter("blocks > 1").select("family", "ours", met).join(theirs, ["family", "other"]).select("ours", "theirs")
    links = saved(links_between(alone, kind).union(links_between(near, kind)), f"{folder}/first_links")

    # What large families leave open: every document outside the largest component meets all groups.
    large = groups.filter("blocks > 1").select("family", F.explode("sets").alias("set")).select("family", "set", F.col("set.doc_id").alias("doc_id"))
    parts = connected_components(links).withColumnRenamed("id", "doc_id")
    large = saved(large.join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), f"{folder}/large")
    sizes = large.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum(F.size("set.shingles")).alias("shingles"))
    largest = sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("shingles").alias("shingles"))
    run = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("shingles") / GROUP_SHINGLES)).alias("run")
    outside = saved(large.join(largest, "family").filter("component <> largest").select("family", run, "set"), f"{folder}/outside")
    asking = saved(outside.groupBy("family", "run").agg(F.collect_list("set").alias("ours")), f"{folder}/asking")
    # Which runs meet which groups is settled by their numbers alone, so that the work is dealt by both.
    meetings = saved(asking.select("family", "run").join(theirs.select("family", "other"), "family"), f"{folder}/meetings")
    pairs = meetings.join(asking, ["family", "run"]).join(theirs, ["family", "other"])
    return links.union(links_between(pairs, kind))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the smallest id that links lead to.

    A-Z count as a-z, and a word is anything between blanks.  A text of one or
    two words is one shingle.  Null and empty texts have none and are linked
    with nothing.  Rows that share an id are one document with all their links;
    rows without an id keep their number of shingles and have no component.
    """
    folder = run_folder(docs.sparkSession, "shingle_links")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = saved(shingle_sets(docs), f"{folder}/sets")
    named = sets.filter("doc_id is not null and n_shingles > 0")
    copies = named.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = saved(copies, f"{folder}/copies")
    equal = named.select("doc_id", "set_1", "set_2").join(copies.filter("first <> last"), ["set_1", "set_2"]).filter("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    distinct = saved(named.join(copies.select("set_1", "set_2", F.col("first").alias("doc_id")), ["set_1", "set_2", "doc_id"], "left_semi").select("doc_id", "n_shingles", "keys"), f"{folder}/distinct")
    members = families(distinct, folder).join(distinct.select("doc_id", "n_shingles"), "doc_id")
    groups = groups_of(saved(members, f"{folder}/members"), docs, folder)
    components = connected_components(equal.union(links_in_families(groups, kind, folder))).withColumnRenamed("id", "doc_id")
    return sets.select("doc_id", "n_shingles").join(components, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document."""
    return link_documents(table(spark, data_dir, "documents"))
