"""Readers and writers: Parquet matrices, the feature dictionary, delivered
maps, column-compressed source arrays and array containers."""

from cellframe.sources.matrix_io import (
    read_features,
    read_matrix,
    write_features,
    write_matrix,
)

__all__ = ["read_features", "read_matrix", "write_features", "write_matrix"]
