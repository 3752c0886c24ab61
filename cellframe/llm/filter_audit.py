"""How filters of a text corpus overlap, whatever order they run in.

Five filters are audited together: too few words (A), too little variety (B),
too many capitals (C), odd symbols (D), and texts that an earlier document
already has (E).  The first four depend on one text alone.  For the fifth, the
documents arrive in micro-batches of files, and a stream keeps the smallest id
of every text in its state.  A document that is the first of its text so far passes
E; when a smaller id arrives later, that is retracted from the counters of its
part and counted again as a failure.

The counters say how many documents of a part fail each combination of
filters, so every order of the filters can be read off them without touching
the documents again.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cellframe.llm.components import saved
from cellframe.llm.tables import table
from cellframe.session import run_folder
from cellframe.streaming.inputs import parquet_stream

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
FILES_PER_CORE = 4
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTER = "part string, failed int, good boolean, toxic boolean"
ROW = ("text_key", "doc_id", "part", "failed", "good", "toxic", "settled", "n")
TEXTS_PER_STATE = 16


def failed_alone(text: Column) -> Column:
    """The filters A to D that a text fails, as bits; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\t-\r ]+"), "")
    n = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    fails = [n < 100, F.size(F.array_distinct(words)) * 100 < n * 80, capitals * 100 > F.length(text) * 10, text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0)).cast("int")


def _settle_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide within each batch what needs no state, so that a very common text costs one row a batch.

    A document with a smaller one of the same text beside it fails E, and one
    without an id can't be compared.  Both are ``settled``, and only counted.
    """
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        first = rows.group_by("text_key").aggregate([("doc_id", "min")])
        rows = rows.join(first, "text_key")
        own, least = rows["doc_id"].combine_chunks(), rows["doc_id_min"].combine_chunks()
        later = pc.fill_null(pc.greater(own, least), False)
        settled = pc.or_(later, pc.is_null(own))
        failed = pc.if_else(later, pc.bit_wise_or(rows["failed"], pa.scalar(REPEATED, pa.int32())), rows["failed"])
        rows = rows.drop_columns(["doc_id_min", "failed"]).append_column("failed", failed).append_column("settled", settled)
        open_rows = rows.filter(pc.invert(settled)).group_by(list(ROW[:-1])).aggregate([([], "count_all")])
        done = rows.filter(settled)
        if done.num_rows:
            counted = done.group_by(["part", "failed", "good", "toxic"]).aggregate([([], "count_all"), ("text_key", "min")])
            counted = counted.rename_columns({"text_key_min": "text_key"})
            no_id = pa.scalar(0).cast(rows.schema.field("doc_id").type)  # not null, which would turn the others into floats
            counted = counted.append_column("doc_id", pa.repeat(no_id, len(counted))).append_column("settled", pa.repeat(True, len(counted)))
            open_rows = pa.concat_tables([open_rows, counted.select(open_rows.column_names)])
        yield from open_rows.rename_columns({"count_all": "n"}).select(list(ROW)).combine_chunks().to_batches()


def _first_of_texts(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters when more documents of a few texts arrive.

    The state has, for each text, the smallest id so far with what its rows count under.
    """
    out: list[tuple] = []
    texts = json.loads(state.get[0]) if state.exists else {}
    for frame in frames:
        for text, doc_id, part, failed, good, toxic, settled, n in zip(*(frame[c].tolist() for c in ROW), strict=True):
            if settled:
                out.append((part, failed, good, toxic, n))
                continue
            first, held = texts.get(text, (doc_id, []))
            if doc_id > first:
                out.append((part, failed | REPEATED, good, toxic, n))
                continue
            if doc_id < first:  # what was first until now is a repeat
                for *rest, times in held:
                    out += [(*rest, -times), (rest[0], rest[1] | REPEATED, *rest[2:], times)]
                held = []
            texts[text] = (doc_id, [*held, (part, failed, good, toxic, n)])
            out.append((part, failed, good, toxic, n))
    state.update((json.dumps(texts, separators=(",", ":")),))
    yield pd.DataFrame(out, columns=["part", "failed", "good", "toxic", "change"])


def count_failures(docs: DataFrame, labels: DataFrame, folder: str, expected: int) -> DataFrame:
    """Documents of a stream by ``part, failed, good, toxic``, with their number ``n``.

    ``docs`` streams ``doc_id, text, lang``; ``labels`` has ``doc_id, quality,
    toxic``.  Every batch adds its changes to a table in ``folder``, and a batch
    that is repeated after a stop replaces its own.

    Texts share their state with a few others, TEXTS_PER_STATE if ``expected``
    documents come, as a state of its own would cost more than the work on it.
    """
    spark = docs.sparkSession
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    marks = saved(marks, f"{folder}/labels")  # one row an id, so that the join repeats no document
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_alone(F.col("text")).alias("failed"),
        F.left(F.sha2(F.coalesce("text", F.lit("")), 256), F.lit(32)).alias("text_key"))
    rows = rows.join(marks, "doc_id", "left").select(
        "text_key", "doc_id", "part", "failed", F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = rows.mapInArrow(_settle_batch, f"text_key string, doc_id {kind}, {COUNTER}, settled boolean, n long")
    shelf = F.pmod(F.xxhash64("text_key"), F.lit(expected // TEXTS_PER_STATE + 1))
    changes = rows.withColumn("shelf", shelf).groupBy("shelf").applyInPandasWithState(
        _first_of_texts, f"{COUNTER}, change long", "texts string", "update", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        summed = batch.groupBy("part", "failed", "good", "toxic").agg(F.sum("change").alias("change"))
        summed.coalesce(1).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    query = (changes.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).foreachBatch(add).start())
    query.awaitTermination()
    spark.createDataFrame([], f"{COUNTER}, change long").write.mode("append").parquet(f"{folder}/changes/batch=-1")
    written = spark.read.schema(f"{COUNTER}, change long, batch int").parquet(f"{folder}/changes")
    return written.groupBy("part", "failed", "good", "toxic").agg(F.sum("change").alias("n")).filter("n <> 0")


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes in every order, from the documents by ``part, failed, good, toxic``.

    One row per part, order and step: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing it, but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``, the filter's removals summed over all
    orders: a document that fails k filters falls to each in one k-th of them.
    """
    orders = ["".join(p) for p in itertools.permutations(FILTERS)]
    steps = [(o, k + 1, 1 << FILTERS.index(o[k]), sum(1 << FILTERS.index(f) for f in o[:k])) for o in orders for k in range(len(o))]
    every = F.from_json(F.lit(json.dumps([dict(zip(("filter_order", "step", "own", "before"), s, strict=True)) for s in steps])), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    removed = fails & ~gone
    share = F.lit(len(orders)) / F.greatest(F.bit_count("failed"), F.lit(1))

    def total(which: Column, weight: Column = F.lit(1)) -> Column:
        return F.sum(F.when(which, F.col("n") * weight).otherwise(0)).cast("long")

    return counts.select("*", F.inline(every)).groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"), total(fails, share.cast("long")).alias("shapley"))


def audit_document_filters(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The audit of all documents by language; those without one form the part with the empty name.

    A batch takes a few files for every core by default.  Rows that share an id
    and a text are no repeats of each other, and an empty table has no parts.
    """
    stored = table(spark, data_dir, "documents")
    docs = parquet_stream(spark, stored.schema, f"{data_dir}/documents.parquet", files_per_batch or FILES_PER_CORE * spark.sparkContext.defaultParallelism)
    return audit_orders(count_failures(docs, table(spark, data_dir, "labels"), run_folder(spark, "filter_audit"), stored.count()))
