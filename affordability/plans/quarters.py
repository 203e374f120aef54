"""The wage-price panel by quarter.

A price holds for the days of its week, and a week can lie in two quarters, so
prices are shared out over quarters by days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affordability.functions.labels import FULL_TIME_EQUIVALENT, GROSS_WAGE
from affordability.operators.series import PARTIAL_MEASURES, finish_annual_prices, finish_annual_wages, merge_partials, partial_measures
from affordability.plans.panels import PANEL_COLUMNS, AnnualSeries, wage_price_panel
from affordability.sources.sinks import read_stored, replace_table
from affordability.sources.tables import Sources


def quarterly_wage_partials(payroll: DataFrame, value_type: int = GROSS_WAGE, calculation: int = FULL_TIME_EQUIVALENT) -> DataFrame:
    """Per quarter and industry code: sum in cents, non-NULL count, row count."""
    facts = payroll.filter(
        (F.col("value_type_code") == value_type) & (F.col("calculation_code") == calculation) & F.col("industry_branch_code").isNotNull()
    )
    return facts.groupBy(F.col("payroll_year").alias("year"), F.col("payroll_quarter").alias("quarter"), "industry_branch_code").agg(*partial_measures("value"))


def quarterly_price_partials(prices: DataFrame) -> DataFrame:
    """Per quarter and category code, the same sums with every price counted once per day.

    A price holds from ``date_from`` to ``date_to``; without a usable end it
    holds for seven days.  Prices of the same days are added up before their
    days are shared out, so only one row per category and span of days is split.
    """
    first, last = F.to_date("date_from"), F.to_date("date_to")
    spans = prices.filter(F.col("region_code").isNull()).groupBy(
        "category_code", first.alias("first"), F.when(last >= first, last).otherwise(F.date_add(first, 6)).alias("last")
    )
    spans = spans.agg(*partial_measures("value"))
    starts = F.sequence(F.trunc("first", "quarter"), F.col("last"), F.expr("INTERVAL 3 MONTHS"))
    parts = spans.withColumn("start", F.explode(starts))
    end = F.date_sub(F.add_months("start", 3), 1)
    days = F.datediff(F.least("last", end), F.greatest("first", "start")) + 1
    parts = parts.select(
        F.year("start").alias("year"), F.quarter("start").alias("quarter"), "category_code", *[(F.col(m) * days).alias(m) for m in PARTIAL_MEASURES]
    )
    return merge_partials(parts, ("year", "quarter", "category_code"))


def quarterly_panel(src: Sources, value_type: int = GROSS_WAGE, calculation: int = FULL_TIME_EQUIVALENT) -> DataFrame:
    """Every industry's mean wage beside every category's mean price in quarters that have both."""
    # A quarter stands in for the year while the two sides are named and joined.
    one_key = lambda partials: partials.withColumn("year", F.col("year") * 10 + F.col("quarter")).drop("quarter")
    series = AnnualSeries(
        wages=finish_annual_wages(one_key(quarterly_wage_partials(src.payroll, value_type, calculation)), src.branches),
        prices=finish_annual_prices(one_key(quarterly_price_partials(src.prices)), src.categories),
    )
    panel = wage_price_panel(series)
    return panel.select((F.col("year") / 10).cast("int").alias("year"), (F.col("year") % 10).cast("int").alias("quarter"), *PANEL_COLUMNS[1:])


def build_quarterly_panel(spark: SparkSession, src: Sources, dest: str) -> DataFrame:
    """Compute the quarterly panel, replace the table at ``dest`` and return it read back."""
    panel = quarterly_panel(src)
    replace_table(panel, dest)
    return read_stored(spark, dest, like=panel)


# ------------------------------------------------------------ reference SQL

QUARTERLY_PANEL_SQL = """
WITH wages AS (
    SELECT p.payroll_year AS year, p.payroll_quarter AS quarter, b.code, b.name,
           CAST(sum(CAST(p.value * 100 AS HUGEINT)) AS HUGEINT) AS total, count(p.value) AS n
    FROM czechia_payroll p JOIN czechia_payroll_industry_branch b ON p.industry_branch_code = b.code
    WHERE p.value_type_code = 1 AND p.calculation_code = 100
    GROUP BY ALL
), days AS (
    SELECT id, category_code, value,
           unnest(generate_series(CAST(date_from AS DATE), CASE WHEN date_to >= date_from THEN CAST(date_to AS DATE) ELSE CAST(date_from AS DATE) + 6 END, INTERVAL 1 DAY)) AS day
    FROM czechia_price WHERE region_code IS NULL
), prices AS (
    SELECT year(day) AS year, quarter(day) AS quarter, c.code, c.name, c.price_value, c.price_unit,
           CAST(sum(CAST(value * 100 AS HUGEINT)) AS HUGEINT) AS total, count(value) AS n
    FROM days JOIN czechia_price_category c ON days.category_code = c.code
    GROUP BY ALL
)
SELECT CAST(w.year AS INTEGER) AS year, CAST(w.quarter AS INTEGER) AS quarter, w.code AS industry_branch_code, w.name AS industry_branch_name,
       CASE WHEN w.n > 0 THEN CAST((2 * w.total + w.n) // (2 * w.n) AS DECIMAL(18,0)) * 0.01 END::DECIMAL(18,2) AS avg_wages,
       p.code AS food_category_code, p.name AS food_category_name, p.price_value AS food_price_value, p.price_unit AS food_price_unit,
       CASE WHEN p.n > 0 THEN CAST((2 * p.total + p.n) // (2 * p.n) AS DECIMAL(18,0)) * 0.01 END::DECIMAL(18,2) AS avg_price
FROM wages w JOIN prices p ON w.year = p.year AND w.quarter = p.quarter
"""
