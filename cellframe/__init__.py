"""cellframe: Spark jobs for large sparse sample x feature matrices.

A matrix is stored one row per sample (for example a sequenced cell) with
three columns: ``id string``, ``idx array<int>`` (feature indices, ascending)
and ``quant array<double>`` (values parallel to ``idx``).  A stored ``0.0`` is
a measurement; an index that is absent was not measured.  Every operator
keeps that distinction.

The package is organised as

* ``cellframe.functions`` - Column expressions (counts, lookups, checks);
* ``cellframe.sources``   - readers and writers (Parquet matrices, maps,
  column-compressed source arrays, array containers);
* ``cellframe.operators`` - DataFrame -> DataFrame operators (subsets,
  profiles, conversions, validation, sketches, linear algebra, interpretation);
* ``cellframe.plans``     - named end-to-end jobs over a folder of tables;
* ``cellframe.streaming`` - Structured Streaming versions of the ingest and
  profile jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

from cellframe.schema import MATRIX_SCHEMA, WIDTH_KEY, width_of, with_width

# Python kernels that run inside Spark tasks (mapInArrow) are shipped by
# value, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["MATRIX_SCHEMA", "WIDTH_KEY", "width_of", "with_width"]
