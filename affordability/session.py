"""A Spark session configured for the analysis."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "affordability", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on.

    Adaptive query execution turns sort-merge joins into broadcast joins once
    the true size of a side is known, coalesces the small shuffles the annual
    aggregates produce, and splits skewed partitions.  Checkpoint files of
    the annual series are removed by Spark once no DataFrame refers to them.
    The web UI stays off.  ``conf`` keys use ``__`` for dots.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
