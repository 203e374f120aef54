"""Finer-grained reports: regions, quarters and industries.

The five questions use national prices and annual wages only.  These
reports look at the rows they leave aside: regional prices (most of the
price table), the quarter of each wage statistic, and each industry's own
wage growth.  They rank, compare and correlate regions and industries:
price spreads, growth, affordability and the price-wage gap per region,
quarterly deviations, real wage growth and GDP correlation per industry.
Like the annual series, they reduce the fact rows to partial sums per key
first, so a scan is followed by a shuffle of a few thousand rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from affordability.functions.labels import (
    DEFAULT_COUNTRY,
    DEFAULT_THRESHOLD,
    FULL_TIME_EQUIVALENT,
    GAP_NO,
    GAP_YES,
    GROSS_WAGE,
    STAPLE_PATTERNS,
    contains_any,
    gap_label,
)
from affordability.functions.numeric import (
    growth_gap_pct,
    growth_pct,
    index_pct,
    mean_money,
    money_mean_of,
    ratio,
    real_growth_pct,
    units_affordable,
)
from affordability.operators import series as S
from affordability.plans import questions as Q
from affordability.plans import series_sql as sql
from affordability.plans.panels import AnnualSeries
from affordability.plans.series_sql import with_series
from affordability.sources.sinks import ensure_checkpoint_dir
from affordability.sources.tables import Sources


def regional_means(src: Sources) -> DataFrame:
    """Mean price per calendar year, category and region, rounded to cents.

    The regional rows are reduced to partial sums per key before the
    shuffle; keys whose prices are all NULL are dropped.
    """
    facts = src.prices.filter(F.col("region_code").isNotNull()).select(
        F.year("date_from").alias("year"), "category_code", "region_code", "value"
    )
    regional = facts.groupBy("year", "category_code", "region_code").agg(*S.partial_measures("value"))
    return regional.select(
        F.col("year").cast("int").alias("year"),
        "category_code",
        "region_code",
        money_mean_of("value_cents", "value_count").alias("regional_price"),
    ).filter(F.col("regional_price").isNotNull())


def regional_price_spread(src: Sources, series: AnnualSeries | None = None) -> DataFrame:
    """Per year and category: the cheapest and dearest regional mean price.

    Regional means are exact means of a region's weekly prices in the
    calendar year, rounded to cents.  ``spread_pct`` is how much dearer the
    dearest region is than the cheapest, in percent; the national mean of
    the same year is shown beside them when there is one.
    """
    series = series or AnnualSeries.from_sources(src)
    means = regional_means(src)
    spread = means.groupBy("year", "category_code").agg(
        F.count(F.lit(1)).alias("regions"),
        F.min("regional_price").alias("min_regional_price"),
        F.max("regional_price").alias("max_regional_price"),
    )
    names = src.categories.select(F.col("code").alias("category_code"), F.col("name").alias("food_category_name"))
    national = series.prices.select("year", "category_code", F.col("avg_price").alias("national_avg_price"))
    return (
        spread.join(names, "category_code", "inner")
        .join(national, ["year", "category_code"], "left")
        .select(
            F.col("year").cast("int").alias("year"),
            "category_code",
            "food_category_name",
            "regions",
            "min_regional_price",
            "max_regional_price",
            growth_pct("max_regional_price", "min_regional_price").alias("spread_pct"),
            "national_avg_price",
        )
        .orderBy("year", "category_code")
    )


def quarterly_wages(
    src: Sources,
    series: AnnualSeries | None = None,
    value_type: int = GROSS_WAGE,
    calculation: int = FULL_TIME_EQUIVALENT,
) -> DataFrame:
    """Mean wage per year, quarter and industry, and its deviation from the annual mean.

    Without ``series`` the annual means are added up from the quarterly sums.
    """
    facts = src.payroll.filter(
        (F.col("value_type_code") == F.lit(value_type))
        & (F.col("calculation_code") == F.lit(calculation))
        & F.col("industry_branch_code").isNotNull()
    ).select(F.col("payroll_year").alias("year"), "payroll_quarter", "industry_branch_code", "value")
    partials = facts.groupBy("year", "payroll_quarter", "industry_branch_code").agg(*S.partial_measures("value"))
    if series:
        wages = series.wages
    else:
        ensure_checkpoint_dir(partials.sparkSession)
        partials = partials.checkpoint()
        wages = S.finish_annual_wages(S.merge_partials(partials, ("year", "industry_branch_code")), src.branches)
    annual = wages.select(
        "year", "industry_branch_code", "industry_branch_name", F.col("avg_wages").alias("annual_avg_wages")
    )
    joined = partials.join(annual, ["year", "industry_branch_code"], "inner").withColumn(
        "avg_wages", money_mean_of("value_cents", "value_count")
    )
    return joined.select(
        F.col("year").cast("int").alias("year"),
        F.col("payroll_quarter").cast("int").alias("payroll_quarter"),
        "industry_branch_code",
        "industry_branch_name",
        "avg_wages",
        "annual_avg_wages",
        growth_pct("avg_wages", "annual_avg_wages").alias("deviation_pct"),
    ).orderBy("year", "payroll_quarter", "industry_branch_code")


def industry_quarter_seasonality(
    src: Sources,
    series: AnnualSeries | None = None,
    value_type: int = GROSS_WAGE,
    calculation: int = FULL_TIME_EQUIVALENT,
) -> DataFrame:
    """Per industry and quarter: the mean deviation of the quarter's wage from the annual mean.

    Averages the rounded deviations of :func:`quarterly_wages` over the
    years (a deviation that is NULL, from a zero annual mean, is skipped and
    not counted in ``years``), to show which industries pay seasonally.
    """
    quarters = quarterly_wages(src, series, value_type, calculation)
    return (
        quarters.groupBy("industry_branch_code", "industry_branch_name", "payroll_quarter")
        .agg(
            F.count("deviation_pct").alias("years"),
            mean_money("deviation_pct").alias("avg_deviation_pct"),
        )
        .orderBy("industry_branch_code", "payroll_quarter")
    )


def industry_real_wage_ranking(series: AnnualSeries) -> DataFrame:
    """Industries by compound real wage growth between their first and last panel year.

    For each industry the wage of its first and last panel year with a
    wage is compared with the national price level of the same two years:
    ``real_growth_pct = 100 * ((w1 / w0) / (p1 / p0) - 1)``, exact on whole
    cents and rounded once.  Industries with a single year are left out.
    Ordered by real growth, highest first.
    """
    ends = (
        series.wage_series()
        .filter(F.col("avg_wages").isNotNull())
        .groupBy("industry_branch_code", "industry_branch_name")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("avg_wages", "year").alias("first_wage"),
            F.max_by("avg_wages", "year").alias("last_wage"),
        )
        .filter(F.col("last_year") > F.col("first_year"))
    )
    price = Q.national_price(series)
    p0 = price.select(F.col("year").alias("first_year"), F.col("avg_national_price").alias("first_price"))
    p1 = price.select(F.col("year").alias("last_year"), F.col("avg_national_price").alias("last_price"))
    joined = ends.join(p0, "first_year", "inner").join(p1, "last_year", "inner")
    return joined.select(
        "industry_branch_code",
        "industry_branch_name",
        "first_year",
        "last_year",
        growth_pct("last_wage", "first_wage").alias("wage_growth_pct"),
        growth_pct("last_price", "first_price").alias("price_growth_pct"),
        real_growth_pct("last_wage", "first_wage", "last_price", "first_price").alias("real_growth_pct"),
    ).orderBy(F.col("real_growth_pct").desc_nulls_last(), "industry_branch_code")


def real_wage_growth(series: AnnualSeries) -> DataFrame:
    """Per industry and year: wage growth minus national food price growth."""
    prices = Q.price_wage_gap(series).filter(F.col("price_growth_pct").isNotNull()).select("year", "price_growth_pct")
    wages = Q.wage_changes(series).filter(F.col("yoy_change_pct").isNotNull())
    joined = wages.join(prices, "year", "inner")
    return joined.select(
        "year",
        "industry_branch_code",
        "industry_branch_name",
        F.col("yoy_change_pct").alias("wage_growth_pct"),
        "price_growth_pct",
        (F.col("yoy_change_pct") - F.col("price_growth_pct")).cast("decimal(18,2)").alias("real_growth_pct"),
    ).orderBy("year", "industry_branch_code")


def regional_price_growth(src: Sources) -> DataFrame:
    """Per region and category: the mean of the rounded yearly changes of its price.

    The regional counterpart of question 3.  Each region's annual mean is
    compared with its previous year of data (gaps bridged; a year whose
    prices are all NULL has no mean and is bridged too), every year with
    regional prices counts, and a region-category with a single year has
    no change and no row.  The window runs per region and category on the
    reduced means, one row per year.
    """
    means = regional_means(src)
    changes = S.with_previous(means, "regional_price", "prev_price", ("region_code", "category_code")).select(
        "region_code", "category_code", growth_pct("regional_price", "prev_price").alias("yoy_change_pct")
    )
    growth = (
        changes.filter(F.col("yoy_change_pct").isNotNull())
        .groupBy("region_code", "category_code")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            mean_money("yoy_change_pct").alias("avg_annual_growth_pct"),
        )
    )
    names = src.categories.select(F.col("code").alias("category_code"), F.col("name").alias("food_category_name"))
    return (
        growth.join(names, "category_code", "inner")
        .select("region_code", "category_code", "food_category_name", "changes", "avg_annual_growth_pct")
        .orderBy("region_code", "avg_annual_growth_pct", "category_code")
    )


def regional_levels(src: Sources, series: AnnualSeries) -> DataFrame:
    """Per region and panel year: the unweighted mean of its category means.

    Only categories in the code list count, as for the national level.
    """
    codes = src.categories.select(F.col("code").alias("category_code"))
    means = regional_means(src).join(series.panel_years(), "year", "left_semi").join(codes, "category_code", "inner")
    return means.groupBy("region_code", "year").agg(mean_money("regional_price").alias("regional_price_level"))


def regional_real_wage_index(src: Sources, series: AnnualSeries | None = None) -> DataFrame:
    """Per region and panel year: the national wage over the region's price level, indexed.

    ``wage_to_price`` is the national mean wage divided by the region's
    price level (see :func:`regional_levels`); ``index`` divides it by the
    same ratio in the region's first panel year with prices, times 100,
    computed on whole cents and rounded once.  It shows how purchasing
    power at each region's prices moved from its own base year.
    """
    series = series or AnnualSeries.from_sources(src)
    wage = Q.national_wage(series)
    joined = regional_levels(src, series).join(wage, "year", "inner")
    region_frame = (
        Window.partitionBy("region_code")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    based = joined.withColumns(
        {
            "_w0": F.first("avg_national_wage").over(region_frame),
            "_p0": F.first("regional_price_level").over(region_frame),
        }
    )
    return based.select(
        "region_code",
        "year",
        "avg_national_wage",
        "regional_price_level",
        ratio("avg_national_wage", "regional_price_level").alias("wage_to_price"),
        index_pct("avg_national_wage", "regional_price_level", "_w0", "_p0").alias("index"),
    ).orderBy("region_code", "year")


def regional_wage_price_gap(
    src: Sources, series: AnnualSeries | None = None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Question 4 region by region: regional food price growth against wage growth.

    A region's price level in a panel year is the unweighted mean of its
    category means (categories in the code list), rounded to cents, like
    the national level.  Each level is compared with the region's previous
    panel year with prices (gaps bridged), and the national mean wage is
    compared over the same two years, so both growths cover the same span.
    The difference is taken between the unrounded growths and rounded once;
    it is flagged when strictly above ``threshold``.
    """
    series = series or AnnualSeries.from_sources(src)
    levels = regional_levels(src, series)
    levels = S.with_previous(levels, "regional_price_level", "prev_price_level", ("region_code",))
    levels = S.with_previous(levels, "year", "prev_year", ("region_code",)).filter(F.col("prev_year").isNotNull())
    wage = Q.national_wage(series).select("year", F.col("avg_national_wage").alias("wage"))
    prev_wage = wage.select(F.col("year").alias("prev_year"), F.col("wage").alias("prev_wage"))
    joined = levels.join(wage, "year", "inner").join(prev_wage, "prev_year", "inner")
    diff = growth_gap_pct("regional_price_level", "prev_price_level", "wage", "prev_wage")
    return joined.select(
        "region_code",
        "year",
        F.col("prev_year").cast("int").alias("prev_year"),
        "regional_price_level",
        growth_pct("wage", "prev_wage").alias("wage_growth_pct"),
        growth_pct("regional_price_level", "prev_price_level").alias("price_growth_pct"),
        diff.alias("difference_pct"),
    ).withColumn("significant_gap", gap_label(F.col("difference_pct"), threshold)).orderBy("region_code", "year")


def regional_staple_price_ranking(src: Sources, patterns=STAPLE_PATTERNS, ignore_case: bool = False) -> DataFrame:
    """Per staple and year: every region ranked from cheapest to dearest.

    The price is the region's annual mean; equal prices share a rank (and
    the next rank is skipped).  All regions are kept, so the report also
    shows how many regions priced each staple.  The window is partitioned
    by category and year over the reduced means, a few rows per partition.
    """
    staples = src.categories.filter(contains_any(F.col("name"), patterns, ignore_case)).select(
        F.col("code").alias("category_code"),
        F.col("name").alias("food_category_name"),
        F.col("price_unit").alias("food_price_unit"),
    )
    means = regional_means(src).join(staples, "category_code", "inner")
    by_price = Window.partitionBy("category_code", "year").orderBy("regional_price")
    return means.select(
        "year",
        "category_code",
        "food_category_name",
        "food_price_unit",
        "region_code",
        "regional_price",
        F.rank().over(by_price).cast("int").alias("price_rank"),
    ).orderBy("year", "category_code", "price_rank", "region_code")


def regional_affordability(
    src: Sources, series: AnnualSeries | None = None, patterns=STAPLE_PATTERNS, ignore_case: bool = False
) -> DataFrame:
    """How many packs of each staple the national mean wage buys at each region's prices.

    Every panel year is reported; the wage is the same national mean as in
    the staple question (it exists for panel years only, so the inner join
    on it keeps exactly those), the price is the region's own annual mean.
    The staple categories are picked from the small category list and
    joined to the already reduced regional means, so no fact row is
    shuffled by category.
    """
    series = series or AnnualSeries.from_sources(src)
    staples = src.categories.filter(contains_any(F.col("name"), patterns, ignore_case)).select(
        F.col("code").alias("category_code"),
        F.col("name").alias("food_category_name"),
        F.col("price_unit").alias("food_price_unit"),
    )
    means = regional_means(src).join(staples, "category_code", "inner")
    joined = means.join(Q.panel_mean_wage(series), "year", "inner")
    return joined.select(
        "year",
        "region_code",
        "category_code",
        "food_category_name",
        "food_price_unit",
        F.col("regional_price").alias("price_per_unit"),
        F.col("national_avg_wage").alias("avg_monthly_wage_czk"),
        units_affordable("national_avg_wage", "regional_price").alias("quantity_affordable"),
    ).orderBy("year", "region_code", "category_code")


def wage_growth_vs_gdp_by_industry(
    series: AnnualSeries, macro: DataFrame, country: str = DEFAULT_COUNTRY, lags=(0, 1)
) -> DataFrame:
    """Per industry and lag: correlation of its yearly wage growth with GDP growth.

    GDP growth of year ``t`` is paired with the industry's wage growth of
    year ``t + lag`` (a calendar offset; the wage growth bridges gaps as in
    the wage trend).  The sample Pearson correlation is rounded to four
    places and NULL with fewer than two pairs or a constant side.  Every
    industry gets a row per lag, with 0 pairs where none exist.

    Each wage change is repeated once per lag and left-joined to the GDP
    growth of its partner year (one row per year), so one aggregation over
    years x industries x lags gives every row, paired or not.
    """
    gdp = (
        Q.gdp_growth(macro, country)
        .filter(F.col("gdp_growth_pct").isNotNull())
        .select(F.col("year").alias("gdp_year"), F.col("gdp_growth_pct").cast("double").alias("gdp_growth"))
    )
    wages = Q.wage_changes(series).select(
        "year",
        "industry_branch_code",
        "industry_branch_name",
        F.col("yoy_change_pct").cast("double").alias("wage_growth"),
        F.explode(F.array(*[F.lit(int(lag)) for lag in lags])).alias("lag_years"),
    ).withColumn("gdp_year", F.col("year") - F.col("lag_years"))
    paired = F.col("wage_growth").isNotNull() & F.col("gdp_growth").isNotNull()
    x, y = F.when(paired, F.col("gdp_growth")), F.when(paired, F.col("wage_growth"))
    stats = (
        wages.join(gdp, "gdp_year", "left")
        .groupBy("industry_branch_code", "industry_branch_name", "lag_years")
        .agg(
            F.count(x).alias("pairs"),
            F.covar_samp(x, y).alias("cov"),
            F.stddev_samp(x).alias("sx"),
            F.stddev_samp(y).alias("sy"),
        )
    )
    corr = F.when(
        (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.round(F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")), 4),
    )
    return stats.select(
        "industry_branch_code",
        "industry_branch_name",
        F.col("lag_years").cast("int").alias("lag_years"),
        F.col("pairs").cast("bigint").alias("pairs"),
        corr.alias("correlation"),
    ).orderBy("industry_branch_code", "lag_years")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the functions above return, used by the tests.

REGIONAL_CTE = f"""regional AS (
    SELECT CAST(year(date_from) AS INTEGER) AS year, category_code, region_code,
           {sql.mean('value')} AS regional_price
    FROM czechia_price WHERE region_code IS NOT NULL
    GROUP BY 1, category_code, region_code
)"""

REGIONAL_LEVELS_CTE = (
    REGIONAL_CTE
    + f""",
regional_levels AS (
    SELECT r.region_code, r.year, {sql.mean('r.regional_price')} AS regional_price_level
    FROM regional r JOIN czechia_price_category c ON r.category_code = c.code
    WHERE r.regional_price IS NOT NULL AND r.year IN (SELECT year FROM panel_years)
    GROUP BY r.region_code, r.year
)"""
)

REGIONAL_PRICE_SPREAD_SQL = with_series(
    f"""SELECT CAST(s.year AS INTEGER) AS year, s.category_code, c.name AS food_category_name, s.regions,
       s.min_regional_price, s.max_regional_price,
       {sql.growth('s.max_regional_price', 's.min_regional_price')} AS spread_pct,
       a.avg_price AS national_avg_price
FROM (SELECT year, category_code, CAST(count(*) AS BIGINT) AS regions,
             min(regional_price) AS min_regional_price, max(regional_price) AS max_regional_price
      FROM regional WHERE regional_price IS NOT NULL GROUP BY year, category_code) s
JOIN czechia_price_category c ON s.category_code = c.code
LEFT JOIN annual_prices a ON a.year = s.year AND a.category_code = s.category_code""",
    REGIONAL_CTE,
)

QUARTERS_CTE = f"""quarters AS (
    SELECT payroll_year AS year, payroll_quarter, industry_branch_code, {sql.mean('value')} AS avg_wages
    FROM czechia_payroll
    WHERE value_type_code = {GROSS_WAGE} AND calculation_code = {FULL_TIME_EQUIVALENT}
      AND industry_branch_code IS NOT NULL
    GROUP BY payroll_year, payroll_quarter, industry_branch_code
)"""

QUARTERLY_WAGES_BODY = f"""SELECT CAST(q.year AS INTEGER) AS year, CAST(q.payroll_quarter AS INTEGER) AS payroll_quarter,
       q.industry_branch_code, a.industry_branch_name, q.avg_wages, a.avg_wages AS annual_avg_wages,
       {sql.growth('q.avg_wages', 'a.avg_wages')} AS deviation_pct
FROM quarters q JOIN annual_wages a ON a.year = q.year AND a.industry_branch_code = q.industry_branch_code"""

QUARTERLY_WAGES_SQL = with_series(QUARTERLY_WAGES_BODY, QUARTERS_CTE)

INDUSTRY_QUARTER_SEASONALITY_SQL = with_series(
    f"""SELECT industry_branch_code, industry_branch_name, payroll_quarter,
       CAST(count(deviation_pct) AS BIGINT) AS years, {sql.mean('deviation_pct')} AS avg_deviation_pct
FROM quarterly_wages GROUP BY industry_branch_code, industry_branch_name, payroll_quarter""",
    QUARTERS_CTE + f""",
quarterly_wages AS (
{QUARTERLY_WAGES_BODY}
)""",
)

REAL_WAGE_GROWTH_SQL = with_series(
    """SELECT CAST(w.year AS INTEGER) AS year, w.industry_branch_code, w.industry_branch_name,
       w.yoy_change_pct AS wage_growth_pct, g.price_growth_pct,
       CAST(w.yoy_change_pct - g.price_growth_pct AS DECIMAL(18,2)) AS real_growth_pct
FROM wage_changes w JOIN price_wage_gap g USING (year)
WHERE w.yoy_change_pct IS NOT NULL AND g.price_growth_pct IS NOT NULL"""
)

REGIONAL_AFFORDABILITY_SQL = with_series(
    f"""SELECT r.year, r.region_code, r.category_code, c.name AS food_category_name,
       c.price_unit AS food_price_unit, r.regional_price AS price_per_unit,
       w.national_avg_wage AS avg_monthly_wage_czk,
       {sql.whole_units('w.national_avg_wage', 'r.regional_price')} AS quantity_affordable
FROM regional r
JOIN czechia_price_category c ON r.category_code = c.code
JOIN panel_mean_wage w ON w.year = r.year
WHERE r.regional_price IS NOT NULL AND ({Q.STAPLE_MATCH_SQL.replace('food_category_name', 'c.name')})""",
    REGIONAL_CTE,
)

WAGE_GROWTH_VS_GDP_BY_INDUSTRY_SQL = with_series(
    f"""SELECT i.industry_branch_code, i.industry_branch_name, CAST(l.lag_years AS INTEGER) AS lag_years,
       CAST(coalesce(s.pairs, 0) AS BIGINT) AS pairs,
       CASE WHEN s.pairs >= 2 AND s.sx > 0 AND s.sy > 0 THEN {sql.round_double('s.cov / (s.sx * s.sy)', 4)} END
           AS correlation
FROM (SELECT DISTINCT industry_branch_code, industry_branch_name FROM wage_changes) i
CROSS JOIN (VALUES (0), (1)) AS l(lag_years)
LEFT JOIN (
    SELECT w.industry_branch_code, l.lag_years, count(*) AS pairs,
           covar_samp(CAST(g.gdp_growth_pct AS DOUBLE), CAST(w.yoy_change_pct AS DOUBLE)) AS cov,
           stddev_samp(CAST(g.gdp_growth_pct AS DOUBLE)) AS sx,
           stddev_samp(CAST(w.yoy_change_pct AS DOUBLE)) AS sy
    FROM gdp_growth g CROSS JOIN (VALUES (0), (1)) AS l(lag_years)
    JOIN wage_changes w ON w.year = g.year + l.lag_years
    WHERE g.gdp_growth_pct IS NOT NULL AND w.yoy_change_pct IS NOT NULL
    GROUP BY w.industry_branch_code, l.lag_years
) s ON s.industry_branch_code = i.industry_branch_code AND s.lag_years = l.lag_years"""
)

REGIONAL_PRICE_GROWTH_SQL = with_series(
    f"""SELECT g.region_code, g.category_code, c.name AS food_category_name, g.changes, g.avg_annual_growth_pct
FROM (SELECT region_code, category_code, CAST(count(*) AS BIGINT) AS changes,
             {sql.mean('yoy_change_pct')} AS avg_annual_growth_pct
      FROM (SELECT region_code, category_code,
                   {sql.growth('regional_price', 'prev_price')} AS yoy_change_pct
            FROM (SELECT *, lag(regional_price) OVER (PARTITION BY region_code, category_code ORDER BY year)
                            AS prev_price
                  FROM regional WHERE regional_price IS NOT NULL))
      WHERE yoy_change_pct IS NOT NULL
      GROUP BY region_code, category_code) g
JOIN czechia_price_category c ON g.category_code = c.code""",
    REGIONAL_CTE,
)

REGIONAL_WAGE_PRICE_GAP_SQL = with_series(
    f"""SELECT region_code, year, prev_year, regional_price_level, wage_growth_pct, price_growth_pct,
       difference_pct,
       CASE WHEN difference_pct > {DEFAULT_THRESHOLD} THEN '{GAP_YES}' ELSE '{GAP_NO}' END AS significant_gap
FROM (
    SELECT l.region_code, l.year, CAST(l.prev_year AS INTEGER) AS prev_year, l.regional_price_level,
           {sql.growth('w.avg_national_wage', 'pw.avg_national_wage')} AS wage_growth_pct,
           {sql.growth('l.regional_price_level', 'l.prev_price_level')} AS price_growth_pct,
           {sql.as_money(sql.rounded(
               f"100 * ({sql.cents('l.regional_price_level')} * {sql.cents('pw.avg_national_wage')}"
               f" - {sql.cents('w.avg_national_wage')} * {sql.cents('l.prev_price_level')})",
               f"{sql.cents('l.prev_price_level')} * {sql.cents('pw.avg_national_wage')}",
           ))} AS difference_pct
    FROM (SELECT region_code, year, regional_price_level,
                 lag(regional_price_level) OVER (PARTITION BY region_code ORDER BY year) AS prev_price_level,
                 lag(year) OVER (PARTITION BY region_code ORDER BY year) AS prev_year
          FROM regional_levels) l
    JOIN national_wage w ON w.year = l.year
    JOIN national_wage pw ON pw.year = l.prev_year
    WHERE l.prev_year IS NOT NULL
)""",
    REGIONAL_LEVELS_CTE,
)

REGIONAL_STAPLE_PRICE_RANKING_SQL = with_series(
    f"""SELECT r.year, r.category_code, c.name AS food_category_name, c.price_unit AS food_price_unit,
       r.region_code, r.regional_price,
       CAST(rank() OVER (PARTITION BY r.category_code, r.year ORDER BY r.regional_price) AS INTEGER) AS price_rank
FROM regional r JOIN czechia_price_category c ON r.category_code = c.code
WHERE r.regional_price IS NOT NULL AND ({Q.STAPLE_MATCH_SQL.replace('food_category_name', 'c.name')})""",
    REGIONAL_CTE,
)

REGIONAL_REAL_WAGE_INDEX_SQL = with_series(
    f"""SELECT region_code, year, avg_national_wage, regional_price_level,
       {sql.ratio('avg_national_wage', 'regional_price_level')} AS wage_to_price,
       {sql.as_money(sql.rounded(
           f"100 * {sql.cents('avg_national_wage')} * {sql.cents('p0')}",
           f"{sql.cents('regional_price_level')} * {sql.cents('w0')} * CASE WHEN p0 <> 0 THEN 1 ELSE 0 END",
       ))} AS "index"
FROM (SELECT l.region_code, l.year, w.avg_national_wage, l.regional_price_level,
             first_value(w.avg_national_wage) OVER (PARTITION BY l.region_code ORDER BY l.year) AS w0,
             first_value(l.regional_price_level) OVER (PARTITION BY l.region_code ORDER BY l.year) AS p0
      FROM regional_levels l JOIN national_wage w USING (year))""",
    REGIONAL_LEVELS_CTE,
)

INDUSTRY_REAL_WAGE_RANKING_SQL = with_series(
    f"""SELECT e.industry_branch_code, e.industry_branch_name, e.first_year, e.last_year,
       {sql.growth('e.last_wage', 'e.first_wage')} AS wage_growth_pct,
       {sql.growth('p1.avg_national_price', 'p0.avg_national_price')} AS price_growth_pct,
       {sql.as_money(sql.rounded(
           f"100 * ({sql.cents('e.last_wage')} * {sql.cents('p0.avg_national_price')}"
           f" - {sql.cents('e.first_wage')} * {sql.cents('p1.avg_national_price')})",
           f"{sql.cents('e.first_wage')} * {sql.cents('p1.avg_national_price')} * CASE WHEN p0.avg_national_price <> 0 THEN 1 ELSE 0 END",
       ))} AS real_growth_pct
FROM ends e
JOIN national_price p0 ON p0.year = e.first_year
JOIN national_price p1 ON p1.year = e.last_year""",
    """ends AS (
    SELECT industry_branch_code, industry_branch_name, min(year) AS first_year, max(year) AS last_year,
           arg_min(avg_wages, year) AS first_wage, arg_max(avg_wages, year) AS last_wage
    FROM wage_series WHERE avg_wages IS NOT NULL
    GROUP BY industry_branch_code, industry_branch_name
    HAVING max(year) > min(year)
)""",
)
