"""Storing results as Parquet tables and reading them back.

A stored table is replaced as a whole: Spark's static overwrite removes the
earlier files of the destination before the new ones are committed, so no
row of an earlier version survives.  The write is not atomic; a job stopped
half-way is made whole by running it again, which is why every job that
stores tables is written to be rerun from the start.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to ``path``, fully replacing any earlier table there."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a stored table back, in the column order of ``like`` when given.

    Partition columns come back last from a partitioned read, so the
    original order is restored by an explicit selection.
    """
    if like is None:
        return spark.read.parquet(path)
    df = spark.read.schema(like.schema).parquet(path)
    return df.select(*like.columns)


def _local_folder(spark: SparkSession) -> str:
    """A temporary folder of this machine, which only a local session can use."""
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise ValueError(f"set spark.checkpoint.dir to shared storage: {master} can't reach a local folder")
    return tempfile.mkdtemp(prefix="affordability-")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from ``spark.checkpoint.dir``.

    Only when neither is set (a local session) is a local temporary folder
    created and used.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = _local_folder(spark)
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession, *parts: str) -> str:
    """A folder for stored tables under the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` names shared storage every
    executor can reach.  Only when it is unset (a local session) is a local
    temporary folder created instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = _local_folder(spark)
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, *parts)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`scratch_root`."""
    import uuid

    return scratch_root(spark, "affordability", job, uuid.uuid4().hex)
