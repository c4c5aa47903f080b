"""Session settings and work folders.

Jobs that must write intermediate or result tables put them under the folder
the cluster names in ``spark.checkpoint.dir``: a shared, fault-tolerant
location that every executor can reach. A local session without one gets a
fresh folder of its own; a cluster session without one is refused, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for; a cluster sizes shuffle partitions and
# file splits for its own data volume on top of these.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-checkpoint-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and return a DataFrame reading it.

    For small aggregated tables that several branches of a plan reuse: each
    branch then reads the written table instead of recomputing it from the
    raw input, and the lineage is cut, so a lost executor does not send the
    recovery back to the input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder; call it before your own ``config`` calls so those win."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
