"""Weights of word shingles by TF-IDF, for any number of documents.

A shingle weighs ``(1 + ln times) * (1 + ln((1 + n) / (1 + documents)))`` in a
text that has it ``times`` times, if ``documents`` of all ``n`` have it (the
smoothed form).  Weights are divided by that of a shingle that one document has
once, which changes no similarity.

To count the documents, shingles go packed to buckets by hash, and from there
with their weights back to the run of documents that they came from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.llm.text_arrays import Words, byte_slices, mix, text_column, words_of

RUN_BYTES, RUN_ROWS = 1 << 20, 1 << 15
BUCKET_BYTES = 12 << 20  # text whose shingles one bucket counts, about
LEAST_BITS, MOST_BITS = 6, 30


def packed_parts(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of an array, one value for each part between two cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def tf_idf(times: np.ndarray, documents: np.ndarray, n: int) -> np.ndarray:
    """Weight of shingles, relative to that of one that a single document has once."""
    return (1 + np.log(times)) * (1 + np.log((1 + n) / (1 + documents))) / (1 + np.log((1 + n) / 2))


def weigh_shingles(docs: DataFrame, shingles_of: Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray]], work: Callable[[pa.StructArray, np.ndarray, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to runs of documents ``doc_id, text`` whose shingles have their weights.

    ``shingles_of`` lists the distinct shingles of texts in ascending order, with
    their times and where each text begins.  ``work`` gets a run's documents with
    words (``doc_id, words_1, words_2``, the last two digests of all words in
    order), the hashes and weights of their shingles in the same order, and where
    each document begins.  Of a hash at least the first 38 bits are kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    about = f"array<struct<doc_id: {kind}, words_1: bigint, words_2: bigint>>"
    total = docs.agg(F.count("text").alias("n"), F.sum(F.octet_length("text")).alias("size")).first()
    bits = min(max(LEAST_BITS, ((total.size or 0) // BUCKET_BYTES).bit_length()), MOST_BITS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, RUN_ROWS):
                for rows in byte_slices(batch.slice(start, RUN_ROWS), "text", RUN_BYTES):
                    words = words_of(*text_column(rows.column(1)))
                    if len(words.hash):
                        yield packed(run, rows.column(0), words)
                        run += 1

    def packed(run: int, ids: pa.Array, words: Words) -> pa.RecordBatch:
        some = np.diff(words.first) > 0
        places = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
        digests = [np.add.reduceat(mix(words.hash ^ mix(places.astype(np.uint64) + np.uint64(k << 40))), words.first[:-1][some]).view(np.int64) for k in (1, 2)]
        known = pa.StructArray.from_arrays([ids.filter(pa.array(some)), *map(pa.array, digests)], names=["doc_id", "words_1", "words_2"])
        hashes, times, first = shingles_of(words)
        owner = np.repeat(np.cumsum(some) - 1, np.diff(first))
        bucket = (hashes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, owner = bucket[order].astype(np.int64), owner[order]
        heads = np.flatnonzero(np.diff(bucket, prepend=-1))
        steps = np.diff(owner, prepend=0)  # from each shingle's document to the next one's, which is mostly 0
        steps[heads] = owner[heads]
        cuts = np.append(heads, len(order))
        lists = pa.ListArray.from_arrays(pa.array(np.minimum(np.arange(len(heads) + 1), 1).astype(np.int32) * len(known)), known)
        columns = [pa.repeat(pa.scalar(run, pa.int64()), len(heads)), pa.array(bucket[heads]), lists, packed_parts(steps.astype(np.uint16), cuts),
                   packed_parts((hashes[order] << np.uint64(bits) >> np.uint64(32)).astype(np.uint32), cuts), packed_parts(np.minimum(times[order], 65535).astype(np.uint16), cuts)]
        return pa.record_batch(columns, names=["run", "bucket", "about", "steps", "hashes", "times"])

    def weigh(rows: pa.Table) -> pa.Table:
        hashes = _joined(rows["hashes"], np.uint32)
        _, which, documents = np.unique(hashes, return_inverse=True, return_counts=True)
        weights = tf_idf(_joined(rows["times"], np.uint16), documents[which], total.n).astype(np.float16)
        cuts = np.cumsum([0, *(len(h) // 4 for h in rows["hashes"].to_pylist())])
        return rows.drop_columns("times").append_column("weights", packed_parts(weights, cuts))

    def gather(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        steps = rows["steps"].to_pylist()
        owner = np.concatenate([np.cumsum(np.frombuffer(s, np.uint16), dtype=np.int64) for s in steps])
        bucket = np.repeat(rows["bucket"].to_numpy().astype(np.uint64), [len(s) // 2 for s in steps])
        hashes = bucket << np.uint64(64 - bits) | _joined(rows["hashes"], np.uint32).astype(np.uint64) << np.uint64(32 - bits)
        order = np.argsort(owner, kind="stable")
        known = pa.concat_arrays([c.flatten() for c in rows["about"].chunks])
        return work(known, hashes[order], _joined(rows["weights"], np.float16)[order], np.searchsorted(owner[order], np.arange(len(known) + 1)))

    columns = f"run long, bucket long, about {about}, steps binary, hashes binary"
    sent = docs.select("doc_id", "text").mapInArrow(pack, f"{columns}, times binary")
    return sent.groupBy("bucket").applyInArrow(weigh, f"{columns}, weights binary").groupBy("run").applyInArrow(gather, schema)
