"""Named end-to-end jobs over a folder of tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds ``cells.parquet``,
``genes.parquet`` and the other input tables.  Jobs that write results take
an optional ``out_dir``; by default they write to a new folder under the
session's ``spark.checkpoint.dir``.
"""
