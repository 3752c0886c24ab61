"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that classifiers never learn from: a third, by CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def sample_by_label(rows: DataFrame, id_col: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows of every label, or all if there are fewer; the same rows each time.

    Only counts and the chosen rows leave the tasks, so a very common label
    costs no more than a rare one.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, size / n))])
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(place < share[F.col(label)])


def texts_by_label(rows: DataFrame, id_col: str, label: str, text: str, characters: int) -> dict[object, list[str]]:
    """The sampled texts of each label, in a fixed order; of each text at most ``characters``."""
    table: pa.Table = rows.select(F.xxhash64(F.col(id_col)).alias("place"), F.col(label).alias("label"), F.left(F.col(text), F.lit(characters)).alias("text")).toArrow()
    out: dict[object, list[str]] = {}
    for row in table.sort_by([("place", "ascending"), ("text", "ascending")]).to_pylist():
        out.setdefault(row["label"], []).append(row["text"])
    return out
