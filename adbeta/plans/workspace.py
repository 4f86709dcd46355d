"""Where jobs write the tables they maintain.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local-mode session without that setting gets a fresh temporary
folder of its own, since there the driver's disk is the only disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions if unset)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="adbeta-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_folder(spark), "adbeta", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolving the relation checks that the path exists
        return df
    except AnalysisException:
        return None


def stage(df: DataFrame, job: str, *partitions: str) -> DataFrame:
    """``df`` written as a Parquet table of its own in the shared folder, and read from there.

    Unlike :func:`cut_lineage` it keeps columns apart, so later steps read only
    those that they use, and only the ``partitions`` that they filter on.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.partitionBy(*partitions).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
