"""Folders and materialized results under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path named after ``name`` inside ``spark.checkpoint.dir``.

    The checkpoint folder is shared by every executor, so whatever a job writes
    there survives the loss of any one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for outputs")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the result, not its plan.

    The result is checkpointed to the session's shared checkpoint folder
    (``spark.checkpoint.dir``), so later reads, and retries after a lost
    executor, start from those files. A session that names the folder only in
    its settings has it handed to the Spark context here. Without any shared
    folder the result is cached (memory, then disk) instead; a lost executor's
    part is then recomputed from the plan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint()
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached
