"""Where jobs that write put their output.

Jobs that write tables, exports or streaming state need a folder that every
executor and the driver can reach. That folder is the cluster's
``spark.checkpoint.dir`` (or the checkpoint directory set on the
SparkContext); each run takes a new, uniquely named folder under it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    In local mode, where driver and executors share one machine, a session
    without the setting gets a fresh temporary folder; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaffer-local-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can write"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path for one run of one job, under the shared folder."""
    return f"{shared_root(spark)}/gaffer/{purpose}/{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    All later uses see the same rows in the same places, whatever plan reads
    them, and the copy outlives any executor.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small, reused intermediate once and cut its lineage.

    With a shared folder configured this is a reliable checkpoint there, which
    survives the loss of executors; without one the DataFrame is returned as
    it is and recomputed where it is used.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        sc.setCheckpointDir(configured)
    # Persist while checkpointing so the plan runs once, not once more for the checkpoint files.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
