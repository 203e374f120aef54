"""Reports that separate real changes from changes in what is averaged: baskets, seasons and industries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affordability.functions.labels import FULL_TIME_EQUIVALENT, GROSS_WAGE
from affordability.functions.numeric import cents_sql, growth_pct, money, money_mean_of, rounded_quotient
from affordability.operators import series as S
from affordability.plans import series_sql as sql
from affordability.plans.extras import wages_and_headcounts
from affordability.plans.panels import AnnualSeries
from affordability.plans.questions import national_wage
from affordability.plans.series_sql import with_series
from affordability.sources.sinks import ensure_checkpoint_dir
from affordability.sources.tables import Sources


def _year_pairs(rows: DataFrame) -> DataFrame:
    """Each year of ``rows`` beside the nearest earlier one; one small row per year."""
    return S.with_previous(rows.select("year").distinct(), "year", "prev_year")


def same_basket_inflation(prices: DataFrame) -> DataFrame:
    """Yearly inflation and a chained index over the foods priced in both years.

    ``prices`` are annual mean prices.  A food that joins or leaves the list
    changes neither figure.  From the first year without a usable ratio on, the
    index is NULL.
    """
    ensure_checkpoint_dir(prices.sparkSession)
    known = prices.filter(F.col("avg_price").isNotNull()).select("year", "category_code", "avg_price").checkpoint()
    before = known.select(F.col("year").alias("prev_year"), "category_code", F.col("avg_price").alias("prev_price"))
    pairs = _year_pairs(known)
    sums = known.join(pairs, "year").join(before, ["prev_year", "category_code"]).groupBy("year").agg(
        F.count(F.lit(1)).alias("shared"),
        F.expr(f"sum({cents_sql('avg_price')})").alias("now"),
        F.expr(f"sum({cents_sql('prev_price')})").alias("then"),
    )
    step = F.when(F.col("prev_year").isNull(), 1.0).when(F.col("then") != 0, F.col("now").cast("double") / F.col("then").cast("double"))
    # A struct keeps years without a ratio in the list; the list has one entry per year.
    steps = F.collect_list(F.struct(step.alias("step"))).over(Window.orderBy("year"))
    return pairs.join(sums, "year", "left").select(
        F.col("year").cast("int").alias("year"),
        F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared_categories"),
        money(rounded_quotient("(now - then) * 100", "then")).alias("inflation_pct"),
        F.aggregate(steps, F.lit(100.0), lambda index, s: index * s["step"]).alias("price_index"),
    ).orderBy("year")


def food_price_seasonality(src: Sources) -> DataFrame:
    """How dear each food usually is in each month, against the level of the 13 months around it.

    The level is a centred mean over twelve months with half weights at both
    ends, which takes out the long-term rise; it needs all 13 months.
    """
    facts = src.prices.filter(F.col("region_code").isNull() & F.col("value").isNotNull())
    at = F.year("date_from") * 12 + F.month("date_from") - 1
    sums = facts.groupBy("category_code", at.alias("at")).agg(*S.partial_measures("value"))
    months = sums.select("category_code", "at", (F.col("value_cents").cast("double") / F.col("value_count")).alias("m"))
    order = Window.partitionBy("category_code").orderBy("at")
    near = order.rangeBetween(-6, 6)
    level = (F.sum("m").over(order.rangeBetween(-5, 5)) + (F.first("m").over(near) + F.last("m").over(near)) / 2) / 12
    levels = months.withColumn("level", F.when(F.count("m").over(near) == 13, level)).filter(F.col("level") != 0)
    seasons = levels.groupBy("category_code", (F.pmod("at", F.lit(12)) + 1).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("years"), (F.avg(F.col("m") / F.col("level")) * 100).alias("seasonal_index")
    )
    names = src.categories.select(F.col("code").alias("category_code"), F.col("name").alias("food_category_name"))
    return seasons.join(names, "category_code").select(
        "category_code", "food_category_name", "month", "years", "seasonal_index"
    ).orderBy("category_code", "month")


def wage_growth_decomposition(src: Sources, calculation: int = FULL_TIME_EQUIVALENT) -> DataFrame:
    """Yearly change of the headcount-weighted mean wage, split into pay and mix.

    ``pay_effect`` is what the change would be with headcount shares held at
    the mean of both years, ``mix_effect`` with wages held so.  Only industries
    known in both years count.
    """
    rows = wages_and_headcounts(src, calculation).select("year", "industry_branch_code", F.expr(cents_sql("avg_wages")).alias("w"), "h").checkpoint()
    before = rows.select(F.col("year").alias("prev_year"), "industry_branch_code", F.col("w").alias("w0"), F.col("h").alias("h0"))
    pairs = _year_pairs(rows).filter(F.col("prev_year").isNotNull())
    total = lambda x, name: F.sum(F.expr(x)).cast("double").alias(name)
    sums = rows.join(pairs, "year").join(before, ["prev_year", "industry_branch_code"]).groupBy("year").agg(
        F.count(F.lit(1)).alias("industries"), total("h0", "heads0"), total("h", "heads1"),
        total("w0 * h0", "w0h0"), total("w0 * h", "w0h1"), total("w * h0", "w1h0"), total("w * h", "w1h1"),
    )
    # Mean wage by the wages of one year and the headcounts of one, in CZK.
    mean = {f"{w}{h}": F.when((F.col("heads0") != 0) & (F.col("heads1") != 0), F.col(f"w{w}h{h}") / F.col(f"heads{h}") / 100) for w in (0, 1) for h in (0, 1)}
    return pairs.join(sums, "year", "left").select(
        F.col("year").cast("int").alias("year"),
        F.col("prev_year").cast("int").alias("prev_year"),
        F.coalesce("industries", F.lit(0)).cast("bigint").alias("industries"),
        F.round(mean["11"] - mean["00"], 6).alias("wage_change"),
        F.round((mean["10"] - mean["00"] + mean["11"] - mean["01"]) / 2, 6).alias("pay_effect"),
        F.round((mean["01"] - mean["00"] + mean["11"] - mean["10"]) / 2, 6).alias("mix_effect"),
    ).orderBy("year")


def published_wage_check(src: Sources, value_type: int = GROSS_WAGE, calculation: int = FULL_TIME_EQUIVALENT) -> DataFrame:
    """The plain mean over industries beside the published all-industry wage, per panel year.

    Rows without an industry code hold the published figure; industries and
    that figure come from one scan of the payroll table.
    """
    ensure_checkpoint_dir(src.payroll.sparkSession)
    facts = src.payroll.filter((F.col("value_type_code") == F.lit(value_type)) & (F.col("calculation_code") == F.lit(calculation)))
    sums = facts.groupBy(F.col("payroll_year").alias("year"), "industry_branch_code").agg(*S.partial_measures("value")).checkpoint()
    series = AnnualSeries(S.finish_annual_wages(sums, src.branches), S.annual_prices(src.prices, src.categories)).checkpointed()
    published = sums.filter(F.col("industry_branch_code").isNull()).select("year", money_mean_of("value_cents", "value_count").alias("all_industry_wage"))
    return national_wage(series).join(published, "year", "left").select(
        F.col("year").cast("int").alias("year"),
        F.col("avg_national_wage").alias("industry_mean_wage"),
        "all_industry_wage",
        growth_pct("avg_national_wage", "all_industry_wage").alias("difference_pct"),
    ).orderBy("year")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the functions above return, used by the tests.

SAME_BASKET_INFLATION_SQL = with_series(
    f"""SELECT CAST(year AS INTEGER) AS year, shared AS shared_categories,
       {sql.as_money(sql.rounded('(s - p) * 100', 'p'))} AS inflation_pct,
       CASE WHEN NOT bool_or(prev_year IS NOT NULL AND coalesce(p, 0) = 0) OVER (ORDER BY year)
            THEN 100 * product(CASE WHEN prev_year IS NULL THEN 1 WHEN p <> 0 THEN CAST(s AS DOUBLE) / CAST(p AS DOUBLE) END) OVER (ORDER BY year) END AS price_index
FROM baskets""",
    f"""priced AS (SELECT year, category_code, avg_price FROM annual_prices WHERE avg_price IS NOT NULL),
price_years AS (SELECT year, lag(year) OVER (ORDER BY year) AS prev_year FROM (SELECT DISTINCT year FROM priced)),
baskets AS (
    SELECT y.year, y.prev_year, count(b.category_code) AS shared,
           sum(CASE WHEN b.category_code IS NOT NULL THEN {sql.cents('a.avg_price')} END) AS s, sum({sql.cents('b.avg_price')}) AS p
    FROM price_years y JOIN priced a ON a.year = y.year
    LEFT JOIN priced b ON b.year = y.prev_year AND b.category_code = a.category_code
    GROUP BY y.year, y.prev_year
)""",
)

FOOD_PRICE_SEASONALITY_SQL = """
WITH m AS (
    SELECT category_code, year(date_from) * 12 + month(date_from) - 1 AS month_no, sum(value) / count(value) AS m
    FROM czechia_price WHERE region_code IS NULL AND value IS NOT NULL GROUP BY 1, 2
),
t AS (
    SELECT a.category_code, a.month_no, any_value(a.m) AS m,
           sum(b.m * CASE WHEN abs(a.month_no - b.month_no) = 6 THEN 0.5 ELSE 1 END) / 12 AS t
    FROM m a JOIN m b ON a.category_code = b.category_code AND b.month_no BETWEEN a.month_no - 6 AND a.month_no + 6
    GROUP BY 1, 2 HAVING count(*) = 13
)
SELECT t.category_code, c.name AS food_category_name, CAST(month_no % 12 + 1 AS INTEGER) AS month,
       count(*) AS years, avg(m / t) * 100 AS seasonal_index
FROM t JOIN czechia_price_category c ON c.code = t.category_code WHERE t <> 0 GROUP BY 1, 2, 3
"""

PUBLISHED_WAGE_CHECK_SQL = with_series(
    f"""SELECT CAST(n.year AS INTEGER) AS year, n.wage AS industry_mean_wage, p.wage AS all_industry_wage,
       {sql.growth('n.wage', 'p.wage')} AS difference_pct
FROM plain n LEFT JOIN published p USING (year)""",
    f"""plain AS (SELECT year, {sql.mean('avg_wages')} AS wage FROM annual_wages WHERE year IN (SELECT year FROM panel_years) GROUP BY year),
published AS (
    SELECT payroll_year AS year, {sql.mean('value')} AS wage FROM czechia_payroll
    WHERE industry_branch_code IS NULL AND value_type_code = {GROSS_WAGE} AND calculation_code = {FULL_TIME_EQUIVALENT}
    GROUP BY payroll_year
)""",
)
