"""Table shapes of the matrix model and the width metadata carried on ``idx``.

The width (number of features) is not derivable from the data: the largest
stored index would miss trailing features that were never measured.  It is
kept as column metadata on ``idx`` (key ``n_features``), which Spark stores in
the Parquet footer, so it survives a write and a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

WIDTH_KEY = "n_features"

MATRIX_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("idx", T.ArrayType(T.IntegerType(), True), True),
        T.StructField("quant", T.ArrayType(T.DoubleType(), True), True),
    ]
)

SOURCE_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("library", T.IntegerType(), True),
        T.StructField("col", T.LongType(), True),
        T.StructField("barcode", T.StringType(), True),
        T.StructField("start", T.LongType(), True),
        T.StructField("stop", T.LongType(), True),
    ]
)

SOURCE_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("library", T.IntegerType(), True),
        T.StructField("pos", T.LongType(), True),
        T.StructField("feature", T.IntegerType(), True),
        T.StructField("value", T.IntegerType(), True),
    ]
)

MAPS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("counts", T.MapType(T.IntegerType(), T.DoubleType(), True), True),
    ]
)


def with_width(df: DataFrame, n_features: int, column: str = "idx") -> DataFrame:
    """Attach the matrix width to the ``idx`` column's metadata."""
    if n_features is None or int(n_features) < 0:
        raise ValueError("n_features must be a non-negative integer")
    meta = dict(df.schema[column].metadata)
    meta[WIDTH_KEY] = int(n_features)
    return df.withMetadata(column, meta)


def width_of(df: DataFrame, n_features: int | None = None, column: str = "idx") -> int:
    """Width of a matrix: the explicit argument, else the ``idx`` metadata.

    Raises when neither is available, rather than guessing from the data.
    """
    if n_features is not None:
        return int(n_features)
    meta = df.schema[column].metadata if column in df.columns else {}
    if WIDTH_KEY in meta:
        return int(meta[WIDTH_KEY])
    raise ValueError(
        "matrix width unknown: pass n_features or read a matrix written with its width"
    )


def check_matrix_columns(df: DataFrame) -> None:
    """Fail unless ``id``, ``idx`` and ``quant`` exist with the matrix types."""
    want = {f.name: f.dataType for f in MATRIX_SCHEMA.fields}
    have = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in want.items():
        if name not in have:
            raise ValueError(f"matrix column {name!r} is missing")
        got = have[name]
        if isinstance(dtype, T.ArrayType):
            ok = isinstance(got, T.ArrayType) and got.elementType == dtype.elementType
        else:
            ok = got == dtype
        if not ok:
            raise TypeError(f"matrix column {name!r} has type {got.simpleString()}, "
                            f"expected {dtype.simpleString()}")
