"""Incremental refresh of the stored panel as new fact rows land.

A :class:`PanelStore` keeps three tables under one folder:

``partials/``
    The batch's partial sums per year and code (sum in cents, non-NULL
    count, row count), partitioned by batch id.  A batch is written by
    overwriting its own partition only, so writing a batch again is
    idempotent.  These tables are small: batches x years x codes.
``panel/``
    The panel, partitioned by year.  A batch replaces exactly the year
    partitions it touches (dynamic partition overwrite); other years are
    left alone.
``ledger/``
    One row per applied batch, appended after the panel is updated.  It is
    the commit point: a batch found in the ledger is skipped, and a batch
    stopped before its ledger row is simply applied again from the start.

Fact rows of a batch are aggregated before anything else, so a batch costs
one scan and a shuffle of partial sums, never a join of fact rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affordability.operators import series as S
from affordability.plans.panels import PANEL_COLUMNS, AnnualSeries, wage_price_panel
from affordability.sources.sinks import read_stored

_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("value_cents", T.DecimalType(38, 0)),
        T.StructField("value_count", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)
_LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


class PanelStore:
    """A stored panel kept current batch by batch."""

    def __init__(self, spark: SparkSession, root: str, branches: DataFrame, categories: DataFrame):
        self.spark = spark
        self.root = root
        self.branches = branches
        self.categories = categories
        self.partials_path = os.path.join(root, "partials")
        self.panel_path = os.path.join(root, "panel")
        self.ledger_path = os.path.join(root, "ledger")

    # ---------------------------------------------------------------- state

    def _ledger(self) -> DataFrame:
        """Ids of the batches already applied."""
        if not _exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.ledger_path)

    def is_applied(self, batch_id: str) -> bool:
        """Whether the batch was applied and committed before."""
        return not self._ledger().filter(F.col("batch_id") == F.lit(str(batch_id))).isEmpty()

    def panel(self) -> DataFrame:
        """The stored panel, in the panel's column order."""
        like = self.spark.createDataFrame([], _panel_schema())
        if not _exists(self.spark, self.panel_path):
            return like
        return read_stored(self.spark, self.panel_path, like=like)

    def _partials(self) -> DataFrame:
        return self.spark.read.schema(_PARTIAL_SCHEMA).parquet(self.partials_path)

    # ---------------------------------------------------------------- apply

    def apply(self, batch_id: str, payroll: DataFrame | None = None, prices: DataFrame | None = None) -> bool:
        """Apply one batch of new payroll and/or price rows.

        Returns False (and changes nothing) when the batch was applied before.
        """
        batch_id = str(batch_id)
        if self.is_applied(batch_id):
            return False
        if self._write_partials(batch_id, payroll, prices):
            self._refresh_years(batch_id)
        self._commit(batch_id)
        return True

    def _write_partials(self, batch_id: str, payroll: DataFrame | None, prices: DataFrame | None) -> bool:
        """Store the batch's partial sums in its own partition; False if empty."""
        parts = []
        if payroll is not None:
            parts.append(
                S.wage_partials(payroll).select(
                    F.lit("wage").alias("kind"), "year", F.col("industry_branch_code").alias("code"),
                    *S.PARTIAL_MEASURES,
                )
            )
        if prices is not None:
            parts.append(
                S.price_partials(prices).select(
                    F.lit("price").alias("kind"), "year", F.col("category_code").cast("string").alias("code"),
                    *S.PARTIAL_MEASURES,
                )
            )
        if not parts:
            return False
        batch = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        batch = batch.withColumn("batch_id", F.lit(batch_id)).select(*_PARTIAL_SCHEMA.names)
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self.partials_path
        )
        return True

    def _commit(self, batch_id: str) -> None:
        """Record the batch as applied: the last step of :meth:`apply`."""
        self.spark.createDataFrame([(batch_id,)], _LEDGER_SCHEMA).write.mode("append").parquet(self.ledger_path)

    def _refresh_years(self, batch_id: str) -> None:
        """Recompute and replace the panel rows of the years this batch touches.

        Only committed batches and this one count: a batch that stopped after
        storing its sums must be applied again before it does.
        """
        done = self._ledger().distinct().unionByName(self.spark.createDataFrame([(batch_id,)], _LEDGER_SCHEMA)).distinct()
        stored = self._partials()
        touched = stored.filter(F.col("batch_id") == F.lit(batch_id)).select("year").distinct()
        partials = stored.join(done, "batch_id", "left_semi")
        merged = S.merge_partials(
            partials.join(touched, "year", "left_semi").drop("batch_id"), ("kind", "year", "code")
        )
        wage_part = merged.filter(F.col("kind") == "wage").select(
            "year", F.col("code").alias("industry_branch_code"), *S.PARTIAL_MEASURES
        )
        price_part = merged.filter(F.col("kind") == "price").select(
            "year", F.col("code").cast("int").alias("category_code"), *S.PARTIAL_MEASURES
        )
        series = AnnualSeries(
            wages=S.finish_annual_wages(wage_part, self.branches),
            prices=S.finish_annual_prices(price_part, self.categories),
        )
        rows = wage_price_panel(series)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(
            self.panel_path
        )


def _panel_schema() -> T.StructType:
    types = {
        "year": T.IntegerType(),
        "industry_branch_code": T.StringType(),
        "industry_branch_name": T.StringType(),
        "avg_wages": T.DecimalType(18, 2),
        "food_category_code": T.IntegerType(),
        "food_category_name": T.StringType(),
        "food_price_value": T.DoubleType(),
        "food_price_unit": T.StringType(),
        "avg_price": T.DecimalType(18, 2),
    }
    return T.StructType([T.StructField(c, types[c]) for c in PANEL_COLUMNS])
