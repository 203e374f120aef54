"""The five research questions and the intermediate series they share.

All functions take :class:`AnnualSeries` (and the macro panel where GDP is
involved) and return lazy DataFrames.  Everything here runs on data already
reduced to one row per year and industry or category, so windows and joins
work on a few thousand rows at most, whatever the size of the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affordability.functions.labels import (
    DECLINE,
    DEFAULT_COUNTRY,
    DEFAULT_THRESHOLD,
    GAP_NO,
    GAP_YES,
    INCREASE,
    NO_CHANGE,
    STAPLE_PATTERNS,
    contains_any,
    gap_label,
    trend_label,
)
from affordability.functions.numeric import (
    growth_gap_pct,
    growth_pct,
    mean_money,
    units_affordable,
)
from affordability.operators.series import with_previous
from affordability.plans import series_sql as sql
from affordability.plans.panels import AnnualSeries
from affordability.plans.series_sql import with_series

# ---------------------------------------------------------------- changes


def wage_changes(series: AnnualSeries) -> DataFrame:
    """Previous wage of the same industry (gaps bridged) and the rounded change."""
    ws = with_previous(series.wage_series(), "avg_wages", "prev_avg_wages", ("industry_branch_code",))
    return ws.select(
        "year",
        "industry_branch_code",
        "industry_branch_name",
        "avg_wages",
        "prev_avg_wages",
        growth_pct("avg_wages", "prev_avg_wages").alias("yoy_change_pct"),
    )


def price_changes(series: AnnualSeries) -> DataFrame:
    """Previous price of the same category (gaps bridged) and the rounded change."""
    ps = with_previous(series.price_series(), "avg_price", "prev_avg_price", ("food_category_code",))
    return ps.select(
        "year",
        "food_category_code",
        "food_category_name",
        "avg_price",
        "prev_avg_price",
        growth_pct("avg_price", "prev_avg_price").alias("yoy_change_pct"),
    )


# ------------------------------------------------------------- question 1


def wage_trend(series: AnnualSeries) -> DataFrame:
    """Year-over-year wage change per industry with a trend label.

    Rows without a previous wage are dropped; the label reads the rounded
    percentage, and a NULL percentage is labelled an increase.
    """
    changes = wage_changes(series).filter(F.col("prev_avg_wages").isNotNull())
    return changes.select(
        "year",
        "industry_branch_name",
        "avg_wages",
        "prev_avg_wages",
        "yoy_change_pct",
        trend_label(F.col("yoy_change_pct")).alias("trend"),
        "industry_branch_code",
    ).orderBy("industry_branch_name", "year", "industry_branch_code").drop("industry_branch_code")


# ------------------------------------------------------------- question 2


def year_bounds(series: AnnualSeries) -> DataFrame:
    """First and last panel year; NULLs when there is none."""
    return series.panel_years().agg(
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year")
    )


def national_wage(series: AnnualSeries) -> DataFrame:
    """Unweighted mean of the industry means per panel year."""
    return (
        series.wage_series()
        .groupBy("year")
        .agg(mean_money("avg_wages").alias("avg_national_wage"))
    )


def national_price(series: AnnualSeries) -> DataFrame:
    """Unweighted mean of the category means per panel year."""
    return (
        series.price_series()
        .groupBy("year")
        .agg(mean_money("avg_price").alias("avg_national_price"))
    )


def panel_mean_wage(series: AnnualSeries) -> DataFrame:
    """Mean wage per panel year as the fanned-out panel gives it.

    Each industry of a year repeats once per category of that year, so the
    mean over panel rows equals the unweighted mean over industries; it is
    computed that way, without the fan-out.
    """
    return national_wage(series).select("year", F.col("avg_national_wage").alias("national_avg_wage"))


def panel_mean_wage_from_panel(panel: DataFrame) -> DataFrame:
    """The same mean taken over the stored panel's rows directly."""
    return panel.groupBy("year").agg(mean_money("avg_wages").alias("national_avg_wage"))


def staple_price_rows(series: AnnualSeries, patterns=STAPLE_PATTERNS, ignore_case: bool = False) -> DataFrame:
    """Annual price rows of panel years whose category name matches a pattern."""
    return series.prices.join(series.panel_years(), "year", "left_semi").filter(
        contains_any(F.col("food_category_name"), patterns, ignore_case)
    )


def staple_prices(series: AnnualSeries, patterns=STAPLE_PATTERNS, ignore_case: bool = False) -> DataFrame:
    """Distinct year, name, unit and price of the matching categories."""
    return (
        staple_price_rows(series, patterns, ignore_case)
        .select("year", "food_category_name", "food_price_unit", "avg_price")
        .distinct()
    )


def _affordability(wages: DataFrame, staples: DataFrame) -> DataFrame:
    joined = staples.join(wages, "year", "inner")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        F.col("national_avg_wage").alias("avg_monthly_wage_czk"),
        "food_category_name",
        F.col("avg_price").alias("price_per_unit"),
        "food_price_unit",
        units_affordable("national_avg_wage", "avg_price").alias("quantity_affordable"),
    )


def staple_affordability(
    series: AnnualSeries, patterns=STAPLE_PATTERNS, ignore_case: bool = False, every_year: bool = False
) -> DataFrame:
    """How many packs of each staple the national mean wage buys.

    By default only the first and last panel year are reported (each row
    once when they coincide); ``every_year`` reports all panel years.  The
    pack size is ignored, as in the original question.
    """
    staples = staple_prices(series, patterns, ignore_case)
    if not every_year:
        staples = staples.filter(
            (F.col("year") == series.first_year()) | (F.col("year") == series.last_year())
        )
    return _affordability(panel_mean_wage(series), staples).orderBy(
        "year", "food_category_name", "food_price_unit", "price_per_unit"
    )


# ------------------------------------------------------------- question 3


def category_growth(series: AnnualSeries) -> DataFrame:
    """Mean of the rounded yearly changes per category (code, name, mean)."""
    return (
        price_changes(series)
        .filter(F.col("yoy_change_pct").isNotNull())
        .groupBy("food_category_code", "food_category_name")
        .agg(mean_money("yoy_change_pct").alias("avg_annual_growth_pct"))
    )


def price_growth_ranking(series: AnnualSeries) -> DataFrame:
    """Categories by mean yearly price growth, slowest first."""
    return (
        category_growth(series)
        .orderBy("avg_annual_growth_pct", "food_category_name", "food_category_code")
        .select("food_category_name", "avg_annual_growth_pct")
    )


# ------------------------------------------------------------- question 4


def aligned_levels(series: AnnualSeries) -> DataFrame:
    """National wage and price per panel year with the previous year's levels."""
    levels = national_wage(series).join(national_price(series), "year", "inner")
    levels = with_previous(levels, "avg_national_wage", "prev_wage")
    levels = with_previous(levels, "avg_national_price", "prev_price")
    return levels.select(
        F.col("year").cast("int").alias("year"),
        "avg_national_wage",
        "prev_wage",
        "avg_national_price",
        "prev_price",
    )


def price_wage_gap(series: AnnualSeries, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Price growth minus wage growth per year, flagged above ``threshold``.

    The difference is taken between the *unrounded* growths and rounded once.
    """
    levels = aligned_levels(series).filter(
        F.col("prev_wage").isNotNull() & F.col("prev_price").isNotNull()
    )
    diff = growth_gap_pct("avg_national_price", "prev_price", "avg_national_wage", "prev_wage")
    return levels.select(
        "year",
        growth_pct("avg_national_wage", "prev_wage").alias("wage_growth_pct"),
        growth_pct("avg_national_price", "prev_price").alias("price_growth_pct"),
        diff.alias("difference_pct"),
    ).withColumn("significant_gap", gap_label(F.col("difference_pct"), threshold)).orderBy("year")


# ------------------------------------------------------------- question 5


def _double_growth(cur: str, prev: str):
    return F.round(F.try_divide(F.col(cur) - F.col(prev), F.col(prev)) * F.lit(100.0), 2)


def gdp_growth(macro: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's GDP, previous GDP (nearest earlier row) and growth."""
    rows = macro.filter(F.col("country") == F.lit(country)).select("country", "year", "GDP")
    rows = with_previous(rows, "GDP", "prev_GDP", ("country",))
    return rows.select(
        F.col("year").cast("int").alias("year"),
        "GDP",
        "prev_GDP",
        F.when(F.col("prev_GDP") != 0, _double_growth("GDP", "prev_GDP")).alias("gdp_growth_pct"),
    )


def _gdp_levels(series: AnnualSeries, macro: DataFrame, country: str) -> DataFrame:
    return (
        gdp_growth(macro, country)
        .join(national_wage(series), "year", "inner")
        .join(national_price(series), "year", "inner")
    )


def _with_level_growth(df: DataFrame) -> DataFrame:
    df = with_previous(df, "avg_national_wage", "_prev_wage")
    df = with_previous(df, "avg_national_price", "_prev_price")
    return df.withColumns(
        {
            "wage_growth_pct": growth_pct("avg_national_wage", "_prev_wage"),
            "price_growth_pct": growth_pct("avg_national_price", "_prev_price"),
        }
    )


GDP_COMPARISON_COLUMNS = (
    "year",
    "GDP",
    "gdp_growth_pct",
    "avg_national_wage",
    "wage_growth_pct",
    "avg_national_price",
    "price_growth_pct",
)


def gdp_comparison(
    series: AnnualSeries, macro: DataFrame, country: str = DEFAULT_COUNTRY, fill_first_year: bool = False
) -> DataFrame:
    """GDP growth beside national wage and price growth, year by year.

    The base year (no previous GDP) is dropped *before* wage and price growth
    are taken, so the first row has NULL growth; ``fill_first_year`` takes
    the growth first and drops the base year afterwards.
    """
    df = _gdp_levels(series, macro, country)
    if fill_first_year:
        df = _with_level_growth(df).filter(F.col("prev_GDP").isNotNull())
    else:
        df = _with_level_growth(df.filter(F.col("prev_GDP").isNotNull()))
    return df.select(*GDP_COMPARISON_COLUMNS).orderBy("year")

__all__ = [
    "aligned_levels",
    "category_growth",
    "gdp_comparison",
    "gdp_growth",
    "national_price",
    "national_wage",
    "panel_mean_wage",
    "panel_mean_wage_from_panel",
    "price_changes",
    "price_growth_ranking",
    "price_wage_gap",
    "staple_affordability",
    "staple_price_rows",
    "staple_prices",
    "wage_changes",
    "wage_trend",
    "year_bounds",
]


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the functions above return, used by the tests.

ANNUAL_WAGES_SQL = with_series(
    "SELECT year, industry_branch_code, industry_branch_name, avg_wages FROM annual_wages"
)
ANNUAL_PRICES_SQL = with_series(
    "SELECT year, category_code, food_category_name, food_price_value, food_price_unit, avg_price"
    " FROM annual_prices"
)
WAGE_SERIES_SQL = with_series("SELECT * FROM wage_series")
PRICE_SERIES_SQL = with_series("SELECT * FROM price_series")
WAGE_CHANGES_SQL = with_series("SELECT * FROM wage_changes")
PRICE_CHANGES_SQL = with_series("SELECT * FROM price_changes")
YEAR_BOUNDS_SQL = with_series(
    "SELECT CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year FROM panel_years"
)
# Taken over the fanned-out panel rows, as the question defines it.
PANEL_MEAN_WAGE_SQL = with_series(
    f"SELECT year, {sql.mean('avg_wages')} AS national_avg_wage"
    " FROM wage_series JOIN price_series USING (year) GROUP BY year"
)
STAPLE_PRICES_SQL = with_series("SELECT * FROM staple_prices")
NATIONAL_WAGE_SQL = with_series("SELECT * FROM national_wage")
NATIONAL_PRICE_SQL = with_series("SELECT * FROM national_price")
ALIGNED_LEVELS_SQL = with_series(
    "SELECT CAST(year AS INTEGER) AS year, avg_national_wage, prev_wage, avg_national_price, prev_price"
    " FROM aligned_levels"
)
GDP_GROWTH_SQL = with_series("SELECT year, GDP, prev_GDP, gdp_growth_pct FROM gdp_growth")

WAGE_TREND_CTE = f"""wage_trend AS (
    SELECT year, industry_branch_name, avg_wages, prev_avg_wages, yoy_change_pct,
           CASE WHEN yoy_change_pct < 0 THEN '{DECLINE}'
                WHEN yoy_change_pct = 0 THEN '{NO_CHANGE}'
                ELSE '{INCREASE}' END AS trend
    FROM wage_changes WHERE prev_avg_wages IS NOT NULL
)"""
WAGE_TREND_SQL = with_series("SELECT * FROM wage_trend", WAGE_TREND_CTE)


def staple_affordability_sql(match: str, every_year: bool = False) -> str:
    """Reference SQL of the affordability reports for a category-name predicate."""
    years = (
        ""
        if every_year
        else "WHERE s.year = (SELECT min(year) FROM panel_years) OR s.year = (SELECT max(year) FROM panel_years)"
    )
    return with_series(
        f"""SELECT s.year, w.national_avg_wage AS avg_monthly_wage_czk, s.food_category_name,
       s.avg_price AS price_per_unit, s.food_price_unit,
       {sql.whole_units('w.national_avg_wage', 's.avg_price')} AS quantity_affordable
FROM staples s JOIN panel_mean_wage w USING (year)
{years}""",
        f"""staples AS (
    SELECT DISTINCT year, food_category_name, food_price_unit, avg_price FROM annual_prices
    WHERE year IN (SELECT year FROM panel_years) AND ({match})
)""",
    )


STAPLE_MATCH_SQL = " OR ".join(f"food_category_name LIKE '%{p}%'" for p in STAPLE_PATTERNS)
STAPLE_AFFORDABILITY_SQL = staple_affordability_sql(STAPLE_MATCH_SQL)

CATEGORY_GROWTH_CTE = f"""category_growth AS (
    SELECT food_category_code, food_category_name, {sql.mean('yoy_change_pct')} AS avg_annual_growth_pct
    FROM price_changes WHERE yoy_change_pct IS NOT NULL
    GROUP BY food_category_code, food_category_name
)"""
PRICE_GROWTH_RANKING_SQL = with_series(
    "SELECT food_category_name, avg_annual_growth_pct FROM category_growth", CATEGORY_GROWTH_CTE
)

PRICE_WAGE_GAP_SQL = with_series(
    f"""SELECT CAST(year AS INTEGER) AS year, wage_growth_pct, price_growth_pct, difference_pct,
       CASE WHEN difference_pct > {DEFAULT_THRESHOLD} THEN '{GAP_YES}' ELSE '{GAP_NO}' END AS significant_gap
FROM price_wage_gap"""
)

GDP_COMPARISON_SQL = with_series(
    f"""SELECT year, GDP, gdp_growth_pct, avg_national_wage,
       {sql.growth('avg_national_wage', 'pw')} AS wage_growth_pct,
       avg_national_price,
       {sql.growth('avg_national_price', 'pp')} AS price_growth_pct
FROM (SELECT *, lag(avg_national_wage) OVER (ORDER BY year) AS pw,
                lag(avg_national_price) OVER (ORDER BY year) AS pp
      FROM gdp_levels WHERE prev_GDP IS NOT NULL)"""
)
GDP_COMPARISON_FILLED_SQL = with_series("SELECT * FROM gdp_comparison_filled")
