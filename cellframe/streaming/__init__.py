"""Structured Streaming jobs: the stored matrix kept current as cells arrive.

Every job reads its input table as a file stream, keeps its progress in a
checkpoint folder and writes through a sink that survives a stop and
restart: appended rows go to Parquet file sinks (exactly once through the
sink's own log), and running aggregates are stateful streaming
aggregations whose full result is written after every micro-batch, once
per batch id.  Each job drains what is available (``availableNow``) and
returns the result read back; ``continuous=True`` leaves the query running
instead and returns it.
"""

from cellframe.streaming.jobs import (
    stream_feature_means,
    stream_ingest_source,
    stream_maps_to_matrix,
    stream_matrix_profile,
    stream_validate_cells,
)
from cellframe.streaming.running_svd import stream_svd

__all__ = [
    "stream_feature_means",
    "stream_ingest_source",
    "stream_maps_to_matrix",
    "stream_matrix_profile",
    "stream_svd",
    "stream_validate_cells",
]
