"""Session settings and shared output folders.

Every job in this package is written to give the same answer whatever the
session time zone is, so nothing here is needed for correctness.  The helpers
pick the shared folder that stored tables, streaming checkpoints and lineage
cuts go to: the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job on large inputs benefits from; callers pass them to the
# session builder.  AQE coalesces small shuffle partitions and splits skewed
# ones at runtime; the RocksDB provider keeps large streaming state off-heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` or from an earlier
    ``SparkContext.setCheckpointDir``.  When neither is set and Spark runs in
    local mode, a fresh temporary folder is created and registered, which is
    safe because local mode has a single machine.  On a cluster an unset
    folder is an error: a machine-local folder would be lost with its
    executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="auditflow-checkpoint-"))
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every "
        "executor can reach (HDFS, S3, ABFS, ...)")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, not yet existing folder under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/auditflow/{name}-{uuid.uuid4().hex}"
