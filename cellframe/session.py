"""Session-level helpers: the shared folder a job writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder is created
    and registered as the checkpoint folder; on a cluster an unset value is
    an error, since a machine-local folder is not visible to executors.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        sc = spark.sparkContext
        base = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the whole cluster"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellframe-"))
        base = spark.sparkContext.getCheckpointDir()
    return base


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of job ``name``, as a URI if the shared one is."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"
