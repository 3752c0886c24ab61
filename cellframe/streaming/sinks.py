"""Starting streaming queries and keeping their results readable.

Running aggregates are written by ``foreachBatch`` as snapshots: each
micro-batch appends the complete current result to one Parquet table,
partitioned by ``batch_id``.  An append is committed as a whole, and a
batch replayed after a restart appends the same rows again under the same
``batch_id``, so readers take the highest ``batch_id`` and drop repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def drain(writers: Sequence, continuous: bool = False) -> list:
    """Start every stream writer.

    By default each runs with an ``availableNow`` trigger (all input present
    when it starts, in as many micro-batches as the source limits allow)
    and this call waits for all of them.  With ``continuous=True`` they keep
    running and the started queries are returned.
    """
    started = []
    try:
        for w in writers:
            started.append(w.start() if continuous else w.trigger(availableNow=True).start())
        if not continuous:
            for q in started:
                q.awaitTermination()
                if q.exception() is not None:
                    raise q.exception()
    except Exception:
        for q in started:
            if q.isActive:
                q.stop()
        raise
    return started


def snapshot_writer(path: str):
    """A ``foreachBatch`` function appending the batch's full result to
    ``path`` with its ``batch_id``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(path))
    return write


def latest_snapshot(spark: SparkSession, path: str, schema: str,
                    keys: Sequence[str] | None = None) -> DataFrame:
    """The most recent snapshot under ``path`` (empty with ``schema`` when
    nothing was written yet), repeats from replayed batches removed."""
    try:
        snaps = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    last = snaps.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    latest = snaps.filter(F.col("batch_id") == F.lit(last)).select(*cols)
    return latest.dropDuplicates(list(keys)) if keys else latest.dropDuplicates()
