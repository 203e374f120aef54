"""Reading source tables and storing intermediate results."""

from __future__ import annotations

import os
import shutil
import tempfile

import affordability
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affordability.sources.sinks import ensure_checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def with_package(df: DataFrame) -> DataFrame:
    """``df``, after making sure that Python workers can import this package.

    Once per application the package is sent to all executors as a zip file,
    so nothing needs to be installed on them.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        top = os.path.dirname(os.path.abspath(affordability.__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="affordability-"), "affordability")
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(top), os.path.basename(top)))
        _SHIPPED.add(context.applicationId)
    return df


def sample_per_label(df: DataFrame, label: str, key: str, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` rows of each label, chosen by a hash of ``key``.

    The same rows are chosen on every run, whatever the partitioning.  Labels
    with fewer rows are taken whole.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    spot = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    share = F.lit(0)
    for value, n in sorted(counts.items()):
        share = F.when(F.col(label) == value, F.lit(min(1_000_000, rows * 1_000_000 // n + 1))).otherwise(share)
    return df.where(spot < share)
