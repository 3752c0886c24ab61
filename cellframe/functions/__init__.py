"""Column expressions over the matrix columns; all run inside the JVM."""

from cellframe.functions.cells import (
    feature_value,
    has_nan,
    library_of_id,
    map_is_valid,
    max_value,
    measurement_count,
    normalize_barcode,
    in_sample,
    strictly_ascending,
    total_value,
    true_zero_count,
    valid_row,
)

__all__ = [
    "feature_value",
    "has_nan",
    "in_sample",
    "library_of_id",
    "map_is_valid",
    "max_value",
    "measurement_count",
    "normalize_barcode",
    "strictly_ascending",
    "total_value",
    "true_zero_count",
    "valid_row",
]
