"""Per-row expressions on ``idx`` / ``quant`` arrays.

All are built-in Spark expressions (no Python evaluation), so they run in the
executors' JVM next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def measurement_count(idx: Column | str = "idx") -> Column:
    """Stored entries of a row; a stored zero counts as a measurement."""
    return F.size(_c(idx))


def true_zero_count(quant: Column | str = "quant") -> Column:
    """Stored values equal to 0 (``-0.0`` counts, NaN does not)."""
    return F.size(F.filter(_c(quant), lambda x: x == F.lit(0.0)))


def total_value(quant: Column | str = "quant") -> Column:
    """Sum of the stored values; 0.0 for an empty row, NaN if any is NaN."""
    return F.aggregate(_c(quant), F.lit(0.0), lambda acc, x: acc + x)


def max_value(quant: Column | str = "quant") -> Column:
    """Largest stored value; null for an empty row, NaN if any value is NaN."""
    q = _c(quant)
    return F.when(has_nan(q), F.lit(float("nan"))).otherwise(F.array_max(q))


def has_nan(quant: Column | str = "quant") -> Column:
    """True when any stored value is NaN."""
    return F.exists(_c(quant), lambda x: F.isnan(x))


def feature_value(feature: int, idx: Column | str = "idx",
                  quant: Column | str = "quant") -> Column:
    """Value stored for ``feature``, or 0.0 when it is absent."""
    i, q = _c(idx), _c(quant)
    pos = F.array_position(i, F.lit(int(feature))).cast("int")
    return F.coalesce(F.get(q, pos - 1), F.lit(0.0))


def strictly_ascending(idx: Column | str = "idx") -> Column:
    """Every element greater than the one before it (nulls give null)."""
    i = _c(idx)
    steps = F.transform(i, lambda x, k: (k == 0) | (x > F.get(i, k - 1)))
    return F.forall(steps, lambda ok: ok)


def valid_row(n_features: int, idx: Column | str = "idx",
              quant: Column | str = "quant") -> Column:
    """The matrix rules: both arrays non-null, null-free and equally long,
    ``idx`` strictly ascending and inside ``[0, n_features)``.

    Strict ascent means the range test needs only the first and last index.
    """
    i, q = _c(idx), _c(quant)
    n = int(n_features)
    last = F.get(i, F.size(i) - 1)
    return F.coalesce(
        i.isNotNull()
        & q.isNotNull()
        & (F.size(i) == F.size(q))
        & F.forall(i, lambda x: x.isNotNull())
        & F.forall(q, lambda x: x.isNotNull())
        & strictly_ascending(i)
        & ((F.size(i) == 0) | ((F.get(i, 0) >= 0) & (last < n))),
        F.lit(False),
    )


def normalize_barcode(barcode: Column | str = "barcode") -> Column:
    """Stored cell id of a raw barcode: every hyphen removed, nothing else."""
    return F.translate(_c(barcode), "-", "")


def library_of_id(id_col: Column | str = "id") -> Column:
    """Library number: the trailing ASCII digits of the id without hyphens.

    Null when the id ends in no digit.
    """
    digits = F.regexp_extract(normalize_barcode(_c(id_col)), r"([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def in_sample(fraction: float, seed: int = 0, id_col: Column | str = "id") -> Column:
    """Repeatable sample by id.

    A row is kept when the first 8 hex digits of MD5('<seed>:<id>') (UTF-8),
    read as an unsigned 32-bit number, are below ``fraction * 2**32``.  All
    rows sharing an id are kept or dropped together, independent of order and
    partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), _c(id_col)))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return head < F.lit(float(fraction) * 4294967296.0)


def map_is_valid(n_features: int, counts: Column | str = "counts") -> Column:
    """A delivered map is usable: non-null, no null value, keys in range."""
    m = _c(counts)
    return F.coalesce(
        m.isNotNull()
        & F.forall(F.map_values(m), lambda v: v.isNotNull())
        & F.forall(F.map_keys(m), lambda k: (k >= 0) & (k < int(n_features))),
        F.lit(False),
    )
