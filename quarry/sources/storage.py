"""Shared work folders for checkpoints, streaming state and saved models.

On a cluster, intermediate state must live on storage every executor and a
restarted driver can reach.  The session's ``spark.checkpoint.dir`` names that
folder; jobs put their state and tables in new folders under it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    # The configured root is stable across applications; the context's own
    # checkpoint folder carries a per-application suffix, so it comes second.
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for job state"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder under the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/quarry/outputs/{job}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Later steps that use the table several times read the stored copy: the
    plan is computed a single time, its lineage is cut (a lost executor costs
    a re-read, not a recomputation), and the copy is columnar, so readers
    prune columns.  Each call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/quarry/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
