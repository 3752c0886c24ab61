"""Validation of stored rows against the matrix rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.checks import violations
from cellframe.schema import width_of


def with_reasons(m: DataFrame, n_features: int | None = None) -> DataFrame:
    """Adds ``reasons``: the ascending distinct rules the row breaks."""
    n = width_of(m, n_features)
    return m.withColumn("reasons", violations(n))


def violation_rows(m: DataFrame, n_features: int | None = None) -> DataFrame:
    """``(id, violation)``, one row per broken rule of each input row."""
    n = width_of(m, n_features)
    return m.select("id", F.explode(violations(n)).alias("violation"))


def repeated_ids(m: DataFrame) -> DataFrame:
    """Ids stored in two or more rows, with the number of distinct contents.

    Contents compare element by element with nulls equal to nulls and NaN
    equal to NaN.  Ids are counted first, so only the rows of repeated ones
    take part in the comparison.  Its distinct count is planned as two
    aggregations, keyed by (id, content) and then by id, so one very frequent
    id is spread over many tasks and identical copies collapse map-side.
    """
    counts = m.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
    same = F.col("m.id").eqNullSafe(F.col("c.id"))
    rows = m.alias("m").join(counts.alias("c"), same).select("m.id", "m.idx", "m.quant", "c.n_rows")
    return rows.groupBy("id").agg(F.first("n_rows").alias("n_rows"), F.countDistinct(F.struct("idx", "quant")).alias("n_versions"))
