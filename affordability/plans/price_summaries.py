"""Small stored summaries of food prices that give quartiles for any span of years."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affordability.functions.numeric import MONEY, cents_sql
from affordability.sources.tables import Sources

#: Accuracy of a sketch: about 0.3 % in rank, within a few thousand stored values.
SKETCH_SIZE = 1000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def price_summaries(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """A mergeable KLL sketch of the national prices (in cents) per year and category."""
    facts = prices.filter(F.col("region_code").isNull() & F.col("value").isNotNull())
    cents = F.expr(f"CAST({cents_sql('value')} AS BIGINT)")
    found = facts.groupBy(F.year("date_from").alias("year"), "category_code").agg(
        F.count("value").alias("observations"), F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch")
    )
    return found.join(categories.select(F.col("code").alias("category_code")).distinct(), "category_code", "left_semi").select("category_code", "observations", "sketch", "year")


def store_price_summaries(src: Sources, dest: str, years: Collection[int] | None = None) -> None:
    """Store the summaries under ``dest``, one folder per year.

    With ``years`` only the prices of these years are read, and only their
    summaries are added or replaced; without it all are.
    """
    prices, mode = src.prices, "static"
    if years is not None:
        wanted = [(F.col("date_from") >= F.lit(f"{y}-01-01").cast("timestamp_ntz")) & (F.col("date_from") < F.lit(f"{y + 1}-01-01").cast("timestamp_ntz")) for y in sorted(years)]
        condition = F.lit(False)
        for part in wanted:
            condition = condition | part
        prices, mode = prices.filter(condition), "dynamic"
    summaries = price_summaries(prices, src.categories).repartition("year")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("year").parquet(dest)


def price_quantiles(summaries: DataFrame) -> DataFrame:
    """Quartiles per category for every span of years, from the summaries alone.

    Each summary goes to all spans that take in its year; there are only as
    many as years and categories.
    """
    years = summaries.select(F.col("year").cast("int").alias("year")).distinct()
    first, last = years.toDF("first_year"), years.toDF("last_year")
    spans = first.join(last, F.col("first_year") <= F.col("last_year"))
    merged = summaries.join(F.broadcast(spans), F.col("year").between(F.col("first_year"), F.col("last_year"))).groupBy("first_year", "last_year", "category_code")
    merged = merged.agg(F.sum("observations").alias("observations"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    values = [(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY).alias(name) for name, q in QUARTILES.items()]
    return merged.select("first_year", "last_year", "category_code", "observations", *values)


def stored_price_quantiles(spark: SparkSession, src: Sources, dest: str) -> DataFrame:
    """Store all summaries at ``dest`` and answer every span from them."""
    store_price_summaries(src, dest)
    return price_quantiles(read_price_summaries(spark, dest))


def read_price_summaries(spark: SparkSession, dest: str) -> DataFrame:
    """The stored summaries; none yet gives an empty table."""
    return spark.read.schema("category_code int, observations bigint, sketch binary, year int").parquet(dest)
