"""Regional food prices with all their totals in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affordability.functions.numeric import cents_sql, money_mean_of

DIMENSIONS = ("region_code", "category_code", "year")


def price_cube(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Means and extremes per region, food and year, and for every total over them.

    NULL in a dimension means all its values.  National rows are left out, as
    they are averages already.  The facts are first added up per region, food
    and year; only these few rows go into the eight groupings.
    """
    rows = prices.filter(F.col("region_code").isNotNull()).select("region_code", "category_code", F.year("date_from").alias("year"), "value")
    cells = rows.groupBy(*DIMENSIONS).agg(
        F.expr(f"sum({cents_sql('value')})").alias("cents"), F.count("value").alias("seen"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    cells = cells.join(categories.select(F.col("code").alias("category_code")).distinct(), "category_code", "left_semi")
    totals = cells.cube(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("seen").alias("observations"), F.sum("cents").alias("cents"), F.min("low").alias("min_price"), F.max("high").alias("max_price")
    )
    return totals.filter("cells > 0").select(*DIMENSIONS, "observations", money_mean_of("cents", "observations").alias("avg_price"), "min_price", "max_price")


# ------------------------------------------------------------ reference SQL

PRICE_CUBE_SQL = """
SELECT region_code, category_code, CAST(year AS INTEGER) AS year, n AS observations,
       CASE WHEN n > 0 THEN CAST((2 * total + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 END::DECIMAL(18,2) AS avg_price, min_price, max_price
FROM (
    SELECT region_code, category_code, year, count(value) AS n, CAST(sum(CAST(value * 100 AS HUGEINT)) AS HUGEINT) AS total, min(value) AS min_price, max(value) AS max_price
    FROM (SELECT *, year(date_from) AS year FROM czechia_price WHERE region_code IS NOT NULL AND category_code IN (SELECT code FROM czechia_price_category))
    GROUP BY CUBE (region_code, category_code, year)
)
"""
