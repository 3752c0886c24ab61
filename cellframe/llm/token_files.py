"""Token ids in compressed files from which single documents can be read.

A file is a row of independent zstandard frames, each with the ids of some
whole documents, then a seek table.  The table is a skippable frame, so any
zstandard reader can also read the file as one stream of ids:

    frame ... frame | magic, size | frames | documents | footer

The table has place, sizes and CRC-32 of every frame, and frame, place and
number of ids of every document.  A reader fetches the table and the frames
that hold what it wants, and checks each before use.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.llm.tables import table
from cellframe.llm.text_arrays import byte_slices
from cellframe.llm.tokens import TokenizerFile, encoder, tokenizer_path
from cellframe.session import run_folder

FRAME_IDS = 1 << 16
SKIPPABLE = 0x184D2A5E
FORMAT = 0x31444954
FRAME = np.dtype([("place", "<u8"), ("size", "<u4"), ("raw_size", "<u4"), ("crc32", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("place", "<u4"), ("count", "<u8")])
FOOTER = np.dtype([("frames", "<u4"), ("documents", "<u4"), ("width", "<u4"), ("crc32", "<u4"), ("format", "<u4")])


def store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes documents, each an array of ids, in the order they are given."""

    def __init__(self, stream, width: int):
        self._stream, self._kind = stream, np.dtype(f"<u{width}")
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._frames: list[tuple] = []
        self._documents: list[np.ndarray] = []
        self._place = 0

    def write(self, doc_ids: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Write documents whose ids stand one after the other in ``ids``."""
        ends = np.cumsum(sizes)
        begin, used = 0, 0
        while begin < len(sizes):  # whole documents up to FRAME_IDS, or one that is longer
            stop = max(begin + 1, int(np.searchsorted(ends, used + FRAME_IDS, side="right")))
            rows = np.zeros(stop - begin, DOCUMENT)
            rows["doc_id"], rows["count"], rows["frame"] = doc_ids[begin:stop], sizes[begin:stop], len(self._frames)
            rows["place"] = ends[begin:stop] - sizes[begin:stop] - used
            self._documents.append(rows)
            raw = ids[used : ends[stop - 1]].astype(self._kind).tobytes()
            frame = self._compress(raw)
            self._frames.append((self._place, len(frame), len(raw), zlib.crc32(frame)))
            self._stream.write(frame)
            self._place += len(frame)
            begin, used = stop, int(ends[stop - 1])

    def finish(self) -> None:
        documents = np.concatenate([np.zeros(0, DOCUMENT), *self._documents])
        rows = np.array(self._frames, FRAME).tobytes() + documents.tobytes()
        footer = np.array([(len(self._frames), len(documents), self._kind.itemsize, zlib.crc32(rows), FORMAT)], FOOTER)
        self._stream.write(np.array([SKIPPABLE, len(rows) + FOOTER.itemsize], "<u4").tobytes() + rows + footer.tobytes())


class TokenFileReader:
    """Reads documents from a file; ``source`` has ``size``, ``seek`` and ``read``."""

    def __init__(self, source):
        self._source = source
        footer = np.frombuffer(self._read(source.size() - FOOTER.itemsize, FOOTER.itemsize), FOOTER)[0]
        if footer["format"] != FORMAT:
            raise ValueError("this isn't a token file")
        size = int(footer["frames"]) * FRAME.itemsize + int(footer["documents"]) * DOCUMENT.itemsize
        rows = self._read(source.size() - FOOTER.itemsize - size, size)
        if zlib.crc32(rows) != footer["crc32"]:
            raise ValueError("the seek table is damaged")
        self.frames = np.frombuffer(rows, FRAME, int(footer["frames"]))
        self.documents = np.frombuffer(rows, DOCUMENT, offset=self.frames.nbytes)
        self._kind = np.dtype(f"<u{footer['width']}")

    def _read(self, place: int, size: int) -> bytes:
        self._source.seek(place)
        return self._source.read(size)

    def frame(self, number: int) -> np.ndarray:
        """Ids of one frame."""
        place, size, raw_size, crc32 = self.frames[number].tolist()
        data = self._read(place, size)
        if zlib.crc32(data) != crc32:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(data, max_output_size=raw_size), self._kind).astype("<u4")

    def read(self, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Position in the file and ids of all documents, or of those at the ``wanted`` positions."""
        at = np.arange(len(self.documents)) if wanted is None else wanted
        now, ids = -1, None
        for i in at.tolist():
            _, frame, place, count = self.documents[i].tolist()
            if frame != now:
                now, ids = frame, self.frame(frame)
            yield i, ids[place : place + count]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents, ascending by id, to files in ``folder``.

    Each document is its ids and ``end_id``; a null text has only that.  A row
    without an id is an error, as its ids could not be asked for.  The order of
    rows that share an id isn't defined.  Returns the table of files, which is
    also written to ``folder/files``: ``part`` (their order), ``path, first_id,
    last_id, n_docs, n_tokens, start`` (ids in the files before).

    Every attempt of a task writes a file of its own, and the table names the
    files of the attempts that counted, so lost executors do no harm.
    ``folder`` is a path that all executors reach and pyarrow can write.
    """
    spark = docs.sparkSession
    file = TokenizerFile.read(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, ids = encoder(file), None, None
        first = last = None
        n_docs = n_tokens = 0
        part = TaskContext.get().partitionId()
        system, base = store(folder)
        path = f"part-{part:06}-{uuid.uuid4().hex}.ids.zst"
        stream = None
        for batch in batches:
            for rows in byte_slices(batch, "text"):
                if stream is None:
                    system.create_dir(f"{base}/ids", recursive=True)
                    stream = system.open_output_stream(f"{base}/ids/{path}", compression=None)
                    writer = TokenFileWriter(stream, 2 if max(len(encode.pieces), end_id + 1) <= 1 << 16 else 4)
                if rows.column(0).null_count:
                    raise ValueError("a document has no id")
                names = rows.column(0).to_numpy()
                ids, ends = encode.encode(rows.column(1))
                sizes = np.diff(ends) + 1
                writer.write(names, np.insert(ids, ends[1:], np.uint32(end_id)), sizes)
                first, last = names[0] if first is None else first, names[-1]
                n_docs, n_tokens = n_docs + len(names), n_tokens + int(sizes.sum())
        if stream is not None:
            writer.finish()
            stream.close()
            columns = {"part": [part], "path": [f"{folder}/ids/{path}"], "first_id": [int(first)], "last_id": [int(last)], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, "part long, path string, first_id long, last_id long, n_docs long, n_tokens long")
    files.write.parquet(f"{folder}/files")
    return token_files(spark, folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The table of files of a folder, one row per file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    schema = "part long, path string, first_id long, last_id long, n_docs long, n_tokens long"
    return spark.read.schema(schema).parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, wanted: Iterable[int] | None = None) -> DataFrame:
    """Documents of the files: ``doc_id, start`` (ids of all documents before it), ``ids``.

    With ``wanted`` ids, only the files and frames that hold them are read.
    """
    return _read(files, wanted, "ids array<long>", pa.list_(pa.int64()), lambda ids: ids.astype(np.int64))


def token_file_digests(files: DataFrame) -> DataFrame:
    """Documents of the files with number and CRC-32 of their ids, little-endian unsigned 32-bit."""
    digests = _read(files, None, "digest array<long>", pa.list_(pa.int64()), lambda ids: [len(ids), zlib.crc32(ids)])
    return digests.select("doc_id", "start", F.col("digest")[0].alias("n_tokens"), F.col("digest")[1].alias("ids_crc32"))


def _read(files: DataFrame, wanted: Iterable[int] | None, column: str, kind: pa.DataType, value) -> DataFrame:
    ids = None if wanted is None else np.array(sorted(wanted), np.int64)
    if ids is not None:
        within = [F.col("first_id") <= (int(ids[-1]) if len(ids) else -1), F.col("last_id") >= (int(ids[0]) if len(ids) else 0)]
        files = files.filter(within[0] & within[1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                system, local = store(path)
                with system.open_input_file(local) as source:
                    reader = TokenFileReader(source)
                    names, counts = reader.documents["doc_id"], reader.documents["count"].astype(np.int64)
                    starts = start + np.cumsum(counts) - counts
                    at = None if ids is None else np.flatnonzero(np.isin(names, ids))
                    places, values, held = [], [], 0
                    for i, found in reader.read(at):
                        places.append(i)
                        values.append(value(found))
                        held += len(values[-1])
                        if held > FRAME_IDS:
                            yield rows(names[places], starts[places], values)
                            places, values, held = [], [], 0
                    if places:
                        yield rows(names[places], starts[places], values)

    def rows(names: np.ndarray, starts: np.ndarray, values: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(names), pa.array(starts), pa.array(values, kind)], names=["doc_id", "start", column.split()[0]])

    paths = files.select("path", "start")
    return paths.repartition(F.col("path")).mapInArrow(read, f"doc_id long, start long, {column}")


def write_and_check_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and return what the files hold."""
    docs = table(spark, data_dir, "documents")
    return token_file_digests(write_token_files(docs, tokenizer_path("word_bpe_49k.json"), run_folder(spark, "token_files")))
