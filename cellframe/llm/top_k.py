"""Exact top-k search by inner product, reading sorted lists only as far as needed.

Every component of the vectors has a list of its values in order.  A query
reads each list from the end that raises its score.  What it has read gives
every vector a lower and an upper bound; vectors whose upper bound stays below
the k-th best lower bound can't be among the best, and the rest get their
final scores.  Lists are read for many queries at once, so bounds are matrix
products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.llm.tables import table

DEPTHS = (0.1, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)  # read so far, as a share of each list
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
QUERIES_AT_ONCE = 256
EXACT_FLOAT = 1 << 52


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column; missing components at the end are 0."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def bounds(queries: np.ndarray, vectors: np.ndarray, lists: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of all scores after ``depth`` entries from either end of every list.

    A value that hasn't been read lies between the last one read and the far
    end of its list.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    high, low = lists[-depth], lists[depth - 1]
    upper = up @ np.maximum(vectors, high).T + down @ np.minimum(vectors, low).T
    lower = up @ np.where(vectors >= high, vectors, lists[0]).T + down @ np.where(vectors <= low, vectors, lists[-1]).T
    return lower, upper


def able_vectors(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Places of the vectors that can be among each query's ``k`` best.

    The lists are read on for a query until few are left; once they are read
    to the end, only the best and their equals are.
    """
    chosen: list[np.ndarray] = [np.arange(len(ids))] * len(queries)
    if len(ids) <= k + 1:
        return chosen
    lists = np.sort(vectors, axis=0)
    waiting = np.arange(len(queries))
    for share in DEPTHS:
        if not len(waiting):
            break
        lower, upper = bounds(queries[waiting], vectors, lists, max(1, int(len(ids) * share)))
        lower[query_ids[waiting, None] == ids] = -np.inf
        least = np.partition(lower, -k, axis=1)[:, -k]
        able = upper >= least[:, None]
        few = (able.sum(axis=1) <= max(4 * k, len(ids) // 20)) | (share == DEPTHS[-1])
        for row in np.flatnonzero(few).tolist():
            chosen[waiting[row]] = np.flatnonzero(able[row])
        waiting = waiting[~few]
    return chosen


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids and scores of each query's ``k`` best vectors other than itself; of equal ones, the smaller ids.

    ``ids`` ascend.
    """
    found, scores = [], []
    for row, at in enumerate(able_vectors(query_ids, queries, ids, vectors, k)):
        score = vectors[at] @ queries[row]
        other = ids[at] != query_ids[row]
        at, score = at[other], score[other]
        if len(at) > k:
            edge = np.partition(score, -k)[-k]
            above = np.flatnonzero(score > edge)
            keep = np.concatenate([above, np.flatnonzero(score == edge)[: k - len(above)]])
            at, score = at[keep], score[keep]
        found.append(ids[at])
        scores.append(score)
    return found, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    Both frames have whole-numbered vectors.  Rows: ``query_id, rank`` (from
    1), ``vec_id, score``; a vector with the query's own id is left out, and
    of equal scores the smaller id comes first.  Rows with a null id, vector or
    component take no part, and a shorter vector counts as if 0s followed.
    Products that doubles can't hold exactly are an error.

    Queries meet vectors in blocks of BLOCK_QUERIES and BLOCK_VECTORS, each
    pair of blocks in one task, which returns at most ``k`` rows a query.
    """
    whole = lambda rows: rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    vectors, queries = whole(vectors), whole(queries)
    rows, columns = queries.count() // BLOCK_QUERIES + 1, vectors.count() // BLOCK_VECTORS + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "vector", block(rows).alias("row"), every(columns).alias("column"))
    right = vectors.select("id", "vector", block(columns).alias("column"), every(rows).alias("row"))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        there = there.sort_by("id")
        q, v = matrix(asked["vector"]), matrix(there["vector"])
        width = max(q.shape[1], v.shape[1])
        q, v = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, v))
        largest = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * max(width, 1)
        if largest > EXACT_FLOAT:
            raise ValueError("the vectors' components are too large for exact scores")
        if largest < 1 << 23:
            q, v = q.astype(np.float32), v.astype(np.float32)
        names, ids = asked["id"].to_numpy(), there["id"].to_numpy()
        query, found, scores = [names[:0]], [ids[:0]], [np.zeros(0)]
        for at in range(0, len(names), QUERIES_AT_ONCE if len(ids) else len(names) + 1):
            part = slice(at, at + QUERIES_AT_ONCE)
            best, values = best_of_block(names[part], q[part], ids, v, k)
            query.append(np.repeat(names[part], [len(b) for b in best]))
            found += best
            scores += values
        return pa.table({"query_id": np.concatenate(query), "vec_id": np.concatenate(found), "score": np.concatenate(scores).astype(np.int64)})

    kind = vectors.schema["id"].dataType.simpleString()
    found = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(search, f"query_id {kind}, vec_id {kind}, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """Components as floor(scale * x); null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest scores of every twentieth embedding against all others."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2]))::BIGINT AS score
  FROM v AS q JOIN v AS c ON c.vec_id <> q.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM s QUALIFY rank <= 20"""
