"""Phrases whose words occur together more often than alone would explain.

Each task indexes runs of texts over word numbers (a *shard*) with a
bidirectional FM-index: the Burrows-Wheeler transforms of the words in both
directions.  A phrase is an interval in each, and its one-word extensions to the
left or right are read off the transform inside the interval, with their
numbers.  So phrases up to a few words are listed level by level, and Spark adds
the numbers of all shards.

A phrase can't be more frequent than its parts.  So there is one pass for each
length, and each extends only phrases that are frequent over all shards: the
first ones count hashes, and the last one returns all frequent phrases as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.llm.bit_table import bit_table, may_hold
from cellframe.llm.components import saved
from cellframe.llm.delimited import words_between
from cellframe.llm.tables import table
from cellframe.llm.text_arrays import LOWER, byte_slices, mix, text_column
from cellframe.session import run_folder

BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
SHARD_BYTES = 4 << 20
LONGEST = 3
FREQUENT = 10
COVERING = 50  # percent of a phrase's occurrences inside one longer phrase that make it redundant
TOP = 2000
MILLION = 1_000_000


class Phrases(NamedTuple):
    """Phrases of one length in a shard: where each first occurs, how often, and its intervals' starts."""

    length: int
    place: np.ndarray
    times: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def only(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.length, *(a[keep] for a in self[1:]))


class Direction:
    """One direction of the index: places sorted by the words from there on, and the word before each."""

    def __init__(self, symbols: np.ndarray, depth: int, step: int):
        rank, top = symbols, int(symbols.max()) + 1
        for k in range(1, depth):
            _, rank = np.unique(rank * top + np.roll(symbols, -k * step), return_inverse=True)
        self.order = np.argsort(rank, kind="stable")
        self.before = symbols[self.order - step] if step > 0 else symbols[(self.order + 1) % len(symbols)]
        # Where a row's interval lies once it is extended by the word before it.
        self.moved = np.empty(len(symbols), np.int64)
        self.moved[np.argsort(self.before, kind="stable")] = np.arange(len(symbols))


class ShardIndex:
    """Bidirectional index of word numbers; 0 stands before, between and after pieces of text."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.symbols = symbols
        depth = max(1, longest - 1)
        self.forward, self.backward = Direction(symbols, depth, 1), Direction(symbols, depth, -1)
        times = np.bincount(symbols)
        starts = np.cumsum(times) - times
        self.words = Phrases(1, self.forward.order[starts], times, starts, starts).only(slice(1, None))

    def extend(self, phrases: Phrases, left: bool) -> Phrases:
        """All phrases of one more word to the left or right, from the transforms inside the intervals."""
        side = self.forward if left else self.backward
        own, other = (phrases.forward, phrases.backward) if left else (phrases.backward, phrases.forward)
        parent = np.repeat(np.arange(len(own)), phrases.times)
        rows = np.repeat(own - np.cumsum(phrases.times) + phrases.times, phrases.times) + np.arange(len(parent))
        code, at, times = np.unique(parent * (int(self.symbols.max()) + 1) + side.before[rows], return_index=True, return_counts=True)
        parent, rows = parent[at], rows[at]
        # In the other direction an interval is split in the order of the new word.
        ahead = np.cumsum(times) - times
        first = np.searchsorted(parent, np.arange(len(own)))
        other = other[parent] + ahead - ahead[first[parent]]
        own = side.moved[rows]
        place = side.order[rows] - (1 if left else phrases.length - 1)
        found = Phrases(phrases.length + 1, place, times, *((own, other) if left else (other, own)))
        return found.only(side.before[rows] > 0)


class Shard:
    """The words of a run of texts; with a filter, only those that may be frequent can be part of phrases."""

    def __init__(self, batch: pa.RecordBatch, known: np.ndarray | None = None):
        data, offsets = text_column(batch.column("text"))
        words = words_between(data, offsets, BREAKS + BLANKS)
        languages = pc.fill_null(batch.column("lang"), "und").dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.languages], np.uint64)
        counts = np.diff(words.first)
        self.language = np.repeat(languages.indices.to_numpy(), counts)
        self.words_by_language = np.bincount(self.language, minlength=len(salts))
        self.data, self.start = data, words.start
        is_gap = np.zeros(256, bool)
        is_gap[list(BREAKS + BLANKS)] = True
        ends = np.union1d(np.flatnonzero(is_gap[data]), offsets[1:])
        self.end = ends[np.searchsorted(ends, words.start, side="right")] if len(words.start) else words.start
        is_break = np.zeros(256, bool)
        is_break[list(BREAKS)] = True
        piece = np.cumsum(is_break[data])[words.start] + np.repeat(np.arange(len(counts)), counts) * (len(data) + 1)
        self.word_hash = mix(words.hash ^ salts[self.language]) if len(words.hash) else words.hash
        kept = np.arange(len(words.start)) if known is None else np.flatnonzero(may_hold(known, phrase_keys([self.word_hash])))
        new = (np.diff(piece[kept], prepend=-1) > 0) | (np.diff(kept, prepend=-2) > 1)
        _, example, number = np.unique(self.word_hash[kept], return_index=True, return_inverse=True)
        self.example = kept[example]
        at = np.arange(len(kept)) + np.cumsum(new)
        self.symbols = np.zeros(len(kept) + int(new.sum()) + 1, np.int64)
        self.hashes = np.zeros(len(self.symbols), np.uint64)
        self.symbols[at], self.hashes[at] = number + 1, self.word_hash[kept]

    def keys(self, place: np.ndarray, length: int) -> np.ndarray:
        return phrase_keys([self.hashes[place + k] for k in range(length)])

    def phrases(self, longest: int, known: np.ndarray) -> Iterator[Phrases]:
        """All phrases up to a length whose parts may be frequent; the shorter ones may be so themselves."""
        index = ShardIndex(self.symbols, longest)
        found = index.words
        for length in range(1, longest + 1):
            if length > 1:
                found = index.extend(found, left=length % 2 == 0)
                new_part = found.place + (0 if length % 2 == 0 else 1)  # the part that the new word belongs to
                found = found.only(may_hold(known, self.keys(new_part, length - 1)))
            if length < longest:
                found = found.only(may_hold(known, self.keys(found.place, length)))
            yield found

    def texts(self, found: Phrases) -> tuple[pa.Array, pa.Array]:
        """Language and text of each phrase, its words joined by single spaces."""
        columns = [self.symbols[found.place + k] - 1 for k in range(found.length)]
        used, at = np.unique(np.concatenate(columns), return_inverse=True)
        lower = LOWER[self.data].tobytes()
        words = pa.array([lower[a:b].decode() for a, b in zip(self.start[self.example[used]], self.end[self.example[used]], strict=True)], pa.string())
        parts = [words.take(pa.array(p)) for p in at.reshape(found.length, -1)]
        language = pa.array(self.languages, pa.string()).take(pa.array(self.language[self.example[columns[0]]]))
        return language, pc.binary_join_element_wise(*parts, " ")


def phrase_keys(hashes: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases, from those of their first words, second words and so on."""
    total = np.full(len(hashes[0]), len(hashes), np.uint64)
    for word in hashes:
        total = total * np.uint64(0xD1342543DE82EF95) + word
    return mix(total)


def _shards(batches: Iterator[pa.RecordBatch], known: np.ndarray | None) -> Iterator[Shard]:
    for batch in batches:
        for part in byte_slices(batch, "text", SHARD_BYTES):
            shard = Shard(part, known)
            if len(shard.start):
                yield shard


def frequent_phrases(docs: DataFrame, length: int, least: int, known: np.ndarray | None) -> np.ndarray:
    """A bit table with ``known`` and every phrase of ``length`` words that occurs ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, known):
            if length == 1:
                hashes, times = np.unique(shard.word_hash, return_counts=True)
                keys = phrase_keys([hashes])
            else:
                *_, found = shard.phrases(length, known)
                keys, times = shard.keys(found.place, length), found.times
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "n"])

    counts = docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    found = bit_table(counts, "key")
    return found if known is None else found | known


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = FREQUENT) -> DataFrame:
    """Rows ``lang, phrase, n`` for every phrase of up to ``longest`` words that occurs ``least`` times.

    ``docs`` has ``text, lang``.  The empty phrase counts all words of a
    language.  Phrases never reach across punctuation or lines.
    """
    known = None
    for length in range(1, longest):
        known = frequent_phrases(docs, length, least, known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, known):
            yield pa.record_batch([pa.array(shard.languages, pa.string()), pa.repeat("", len(shard.languages)), pa.array(shard.words_by_language)], names=["lang", "phrase", "n"])
            for found in shard.phrases(longest, known):
                yield pa.record_batch([*shard.texts(found), pa.array(found.times)], names=["lang", "phrase", "n"])

    rows = docs.mapInArrow(count, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = FREQUENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur mostly together.

    Rows ``lang, rank, phrase, a, l, r, n, score``: occurrences of the phrase, of
    its two parts and of all words, and a million times a * a / (l * r), for the
    cut where that is lowest.  A phrase that lies in one longer phrase for half
    of its occurrences is left out.  Only A-Z count as a-z.  Null texts are
    empty, and texts without a language form the language ``und``.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = saved(phrase_counts(docs, longest, least), f"{run_folder(docs.sparkSession, 'phrases')}/counts")
    words = F.split("phrase", " ")
    found = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).filter("size(words) > 1")

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    longer = found.filter("size(words) > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    kept = found.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("covered") < COVERING * F.col("a"), F.lit(True)))

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = kept.select("lang", "phrase", "a", "words", cut).select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Exact up to 10^15 occurrences: products of decimals, divided with rounding down.
    score = F.expr(f"cast({MILLION} as decimal(7, 0)) * (cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all documents by language."""
    return collocations(table(spark, data_dir, "documents"))
