"""Connected components of a graph whose edges don't fit in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.session import run_folder


def saved(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder, packed tightly, and return them as read back, so that lost executors don't cost them."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``id, component`` for every node of the edges ``a, b``; a component is named by its smallest id.

    Each round moves every node to the first of its neighbours and itself, and
    keeps the edges between different nodes.  "First" is by id in the first
    round, which settles stars around the smallest id, and by a new hash in
    each later one, which shortens long chains by a fixed share.
    """
    folder = run_folder(edges.sparkSession, "components")
    edges = saved(edges.select("a", "b").filter("a <> b").distinct(), f"{folder}/edges-0")
    moves: DataFrame | None = None
    number = 0
    while moves is None or not edges.isEmpty():
        order = (lambda c: F.col(c)) if number == 0 else (lambda c, k=number: F.xxhash64(c, F.lit(k)))
        both = edges.union(edges.select("b", "a")).select(F.col("a").alias("id"), F.struct(order("b").alias("order"), F.col("b").alias("id")).alias("next"))
        first = both.groupBy("id").agg(F.min("next").alias("next"))
        own = F.struct(order("id").alias("order"), F.col("id").alias("id"))
        moved = saved(first.select("id", F.least("next", own)["id"].alias("to")), f"{folder}/moves-{number}")
        a, b = (moved.select(F.col("id").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        after = edges.join(a, "a").join(b, "b").filter("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        number += 1
        edges = saved(after.distinct(), f"{folder}/edges-{number}")
        if moves is None:
            moves = moved
        else:
            later = moved.select(F.col("id").alias("to"), F.col("to").alias("then"))
            moves = moves.join(later, "to", "left").select("id", F.coalesce("then", "to").alias("to"))
    moves = saved(moves, f"{folder}/roots")
    names = moves.groupBy("to").agg(F.min(F.least("id", "to")).alias("component"))
    return moves.join(names, "to").select("id", "component")
