"""Packing of documents into training sequences of a fixed length, in their order."""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.llm.tables import table
from cellframe.llm.text_arrays import byte_slices
from cellframe.llm.tokens import TokenizerFile, encoder, tokenizer_path

WINDOW = 4096
BLOCK_TOKENS = 1 << 20
LONG_SENTENCE = 256
# Price of a cut in tokens of padding: a document's end, a sentence's end, inside a long sentence.
AT_DOCUMENT, AT_SENTENCE, INSIDE = 0, 16, 64

SENTENCE_END = re.compile(r"[.!?…](</w>)?$")


def choose_cuts(places: np.ndarray, prices: np.ndarray, window: int = WINDOW) -> list[int]:
    """Ends of the windows that cover ``[0, places[-1])`` at the lowest total price.

    A window ends at one of the ascending ``places``; its price is its padding
    plus the price of that place.  No two neighbouring places lie further
    apart than ``window``.  The best window before each place comes from a
    monotone queue, so the time is linear.
    """
    queue = deque([(0, 0, -1)])  # start of the next window, lowest price so far plus that start, index of the place
    back = []
    for i, (place, price) in enumerate(zip(places.tolist(), prices.tolist(), strict=True)):
        while queue[0][0] < place - window:
            queue.popleft()
        _, best, before = queue[0]
        back.append(before)
        best += price + window  # less this place for the padding, plus this place for the queue
        while queue and queue[-1][1] >= best:
            queue.pop()
        queue.append((place, best, i))
    ends, i = [], len(back) - 1
    while i >= 0:
        ends.append(int(places[i]))
        i = back[i]
    return ends[::-1]


def cut_places(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end, and the price of each place."""
    places = np.union1d(np.flatnonzero(ends_sentence[ids]) + 1, document_ends)
    gaps = np.diff(places, prepend=0)
    extra = (gaps - 1) // LONG_SENTENCE
    before = np.repeat(places - gaps, extra)
    step = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    inside = before + step * LONG_SENTENCE
    every = np.concatenate([places, inside])
    prices = np.concatenate([np.where(np.isin(places, document_ends), AT_DOCUMENT, AT_SENTENCE), np.full(len(inside), INSIDE)])
    order = np.argsort(every, kind="stable")
    return every[order], prices[order]


class Waiting:
    """Documents of a task that aren't packed yet; the first may have lost its beginning."""

    def __init__(self, window: int, ends_sentence: np.ndarray, first_sequence: int):
        self.window, self.ends_sentence, self.sequence = window, ends_sentence, first_sequence
        self.ids, self.names, self.sizes, self.gone = np.zeros(0, np.uint32), [], np.zeros(0, np.int64), 0

    def add(self, names: list, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.names += names
        self.sizes = np.concatenate([self.sizes, sizes])

    def pack(self, last: bool) -> dict[str, object]:
        """Pieces of the documents in finished sequences; the last sequence waits unless ``last``."""
        ends = np.cumsum(self.sizes) - self.gone
        cuts = np.array(choose_cuts(*cut_places(self.ids, ends, self.ends_sentence), self.window))
        if not last:
            cuts = cuts[:-1]
        stop = int(cuts[-1]) if len(cuts) else 0
        bounds = np.union1d(cuts, ends[ends < stop]).astype(np.int64)
        starts = np.concatenate([[0], bounds[:-1]]).astype(np.int64)[: len(bounds)]
        document = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        window_start = np.concatenate([[0], cuts]).astype(np.int64)[window]
        out = {
            "doc_id": [self.names[i] for i in document],
            "start": starts - (ends - self.sizes)[document],
            "length": bounds - starts,
            "ids_crc32": [zlib.crc32(self.ids[a:b]) for a, b in zip(starts.tolist(), bounds.tolist(), strict=True)],
            "doc_tokens": self.sizes[document],
            "sequence_id": self.sequence + window,
            "offset": starts - window_start,
        }
        self.sequence += len(cuts)
        done = int(np.searchsorted(ends, stop, side="right"))
        self.gone = stop - (int(ends[done - 1]) if done else -self.gone)
        self.ids, self.names, self.sizes = self.ids[stop:], self.names[done:], self.sizes[done:]
        return out


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens.

    Every document is its token ids and ``end_id``; a null text has only that.
    One row per piece: ``doc_id, start`` (its document's ids before it),
    ``length, ids_crc32, doc_tokens, sequence_id, offset`` (in the sequence).

    Each task packs its own documents in their order, a block at a time, so
    nothing is shuffled and memory stays bounded; its last sequence may be
    short.  The ``window`` is at least LONG_SENTENCE.
    """
    if window < LONG_SENTENCE:
        raise ValueError(f"window must be at least {LONG_SENTENCE}")
    file = TokenizerFile.read(tokenizer)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(file)
        ends_sentence = np.array([bool(SENTENCE_END.search(p)) for p in encode.pieces])
        waiting = Waiting(window, ends_sentence, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                ids, first = encode.encode(part.column(1))
                waiting.add(part.column(0).to_pylist(), np.insert(ids, first[1:], np.uint32(end_id)), np.diff(first) + 1)
                if len(waiting.ids) >= BLOCK_TOKENS:
                    yield pieces(waiting.pack(last=False))
        if len(waiting.ids):
            yield pieces(waiting.pack(last=True))

    kind = rows.schema[0].dataType.simpleString()
    types = pa.schema([("doc_id", rows.limit(0).toArrow().schema[0].type), *((c, pa.int64()) for c in COUNTS)])

    def pieces(columns: dict[str, object]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(columns[f.name], f.type) for f in types], schema=types)

    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


COUNTS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
