"""Session helpers: where jobs write their tables.

Jobs that write (cleaned CSV, loaded tables, stream sinks, the shop catalog)
write under the session's checkpoint directory, the shared folder a cluster
names in ``spark.checkpoint.dir``. It is read from the session; only a local
session without one gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Uses the SparkContext checkpoint directory, set from ``spark.checkpoint.dir``.
    A local-mode session without one gets a new private folder; a cluster
    session without one is an error, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retail-spark-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so written tables survive executor loss"
        )
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, eager: bool = True):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a plan reads the same nondeterministic intermediate twice
    (range-partition ids, positions) so both reads see identical rows, and so
    a lost executor does not force recomputation from the source.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=eager)
