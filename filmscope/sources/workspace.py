"""Where jobs write their tables, models and streaming checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that everything a job persists survives the loss of any executor (a
machine-local temporary folder would not).  The setting is read from the
session; callers that run without one (tests, notebooks) set it themselves.
"""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession


_LOCAL_WORKSPACE_KEY = "filmscope.local.workspace"


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session (one machine,
    so its disk is shared by every executor) without it gets a fresh private
    folder for the session, also used as its checkpoint folder.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get(_LOCAL_WORKSPACE_KEY, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder to write to")
        path = tempfile.mkdtemp(prefix="filmscope-")
        spark.conf.set(_LOCAL_WORKSPACE_KEY, path)
    if path.startswith("file:"):
        path = path[len("file:") :]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(workspace_dir(spark), "filmscope", *parts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing a previous run's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and read it back.

    Each run writes a folder of its own, named by its time, so results of earlier
    runs stay readable and a crash leaves the last version as it was.  The newest
    version is the last by name.  This also cuts the lineage at a durable table.
    """
    path = os.path.join(path, f"version={time.time_ns()}")
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate table read by several branches of one plan.

    The table is written once to the session's checkpoint folder (shared and
    durable, unlike executor memory), so its upstream scan runs once.
    """
    workspace_dir(df.sparkSession)
    return df.checkpoint(eager=True)
