"""Further reports in the same domain: totals, spreads, trends, quantiles.

All but the quantile and headcount reports run on the annual series.  The
quantiles read the fact rows themselves; ``percentile_approx`` keeps a
bounded sketch per group that Spark merges map-side, so a group holding a
third of all rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from affordability.functions.labels import (
    DECLINE,
    DEFAULT_COUNTRY,
    DEFAULT_THRESHOLD,
    FULL_TIME_EQUIVALENT,
    GROSS_WAGE,
    HEADCOUNT,
    NO_CHANGE,
    STAPLE_PATTERNS,
    STAPLE_WORDS,
)
from affordability.functions.numeric import (
    cents_sql,
    growth_pct,
    index_pct,
    mean_money,
    money,
    pack_units,
    ratio,
    real_growth_pct,
    rounded_quotient,
    units_affordable,
    whole_sql,
)
from affordability.operators import series as S
from affordability.plans import questions as Q
from affordability.plans import series_sql as sql
from affordability.plans.panels import AnnualSeries
from affordability.plans.series_sql import with_series
from affordability.sources.sinks import ensure_checkpoint_dir
from affordability.sources.tables import Sources

#: Relative rank accuracy of the approximate quantiles (1 / accuracy of n).
QUANTILE_ACCURACY = 10000

# ------------------------------------------------------------ totals


def _first_last(df: DataFrame, key: tuple[str, ...], value: str, first: str, last: str) -> DataFrame:
    rows = df.filter(F.col(value).isNotNull())
    agg = rows.groupBy(*key).agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.min_by(value, "year").alias(first),
        F.max_by(value, "year").alias(last),
    )
    return agg.withColumn("total_change_pct", growth_pct(last, first))


def industry_wage_growth_total(series: AnnualSeries) -> DataFrame:
    """Wage change per industry from its first to its last comparable year."""
    return _first_last(
        series.wage_series(),
        ("industry_branch_code", "industry_branch_name"),
        "avg_wages",
        "first_wage",
        "last_wage",
    ).orderBy("industry_branch_code")


def category_price_growth_total(series: AnnualSeries) -> DataFrame:
    """Price change per category from its first to its last comparable year."""
    return _first_last(
        series.price_series(),
        ("food_category_code", "food_category_name"),
        "avg_price",
        "first_price",
        "last_price",
    ).orderBy("food_category_code")


# ------------------------------------------------------------ rankings


def wage_growth_ranking(series: AnnualSeries) -> DataFrame:
    """Industries by mean yearly wage growth, slowest first, with decline counts."""
    changes = Q.wage_changes(series).filter(F.col("yoy_change_pct").isNotNull())
    return (
        changes.groupBy("industry_branch_code", "industry_branch_name")
        .agg(
            mean_money("yoy_change_pct").alias("avg_annual_growth_pct"),
            F.count_if(F.col("yoy_change_pct") < 0).cast("bigint").alias("declines"),
        )
        .orderBy("avg_annual_growth_pct", "industry_branch_code")
    )


def price_volatility_ranking(series: AnnualSeries) -> DataFrame:
    """Categories by the sample standard deviation of their yearly changes."""
    changes = Q.price_changes(series).filter(F.col("yoy_change_pct").isNotNull())
    stats = changes.groupBy("food_category_code", "food_category_name").agg(
        F.count(F.lit(1)).alias("changes"),
        mean_money("yoy_change_pct").alias("avg_change_pct"),
        F.round(F.stddev_samp(F.col("yoy_change_pct").cast("double")), 2).alias("stddev_change_pct"),
    )
    return stats.filter(F.col("changes") >= 2).orderBy("stddev_change_pct", "food_category_code")


def industry_wage_spread(series: AnnualSeries) -> DataFrame:
    """Best and worst paid industry per year and the ratio of their wages.

    Ties go to the smallest code: the arg-min runs over (wage, code) structs.
    """
    ws = series.wage_series().filter(F.col("avg_wages").isNotNull())
    agg = ws.groupBy("year").agg(
        F.min_by("industry_branch_code", F.struct(-F.col("avg_wages"), F.col("industry_branch_code"))).alias(
            "top_industry_code"
        ),
        F.max("avg_wages").alias("top_wage"),
        F.min_by("industry_branch_code", F.struct(F.col("avg_wages"), F.col("industry_branch_code"))).alias(
            "bottom_industry_code"
        ),
        F.min("avg_wages").alias("bottom_wage"),
    )
    return agg.select(
        F.col("year").cast("int").alias("year"),
        "top_industry_code",
        "top_wage",
        "bottom_industry_code",
        "bottom_wage",
        ratio("top_wage", "bottom_wage").alias("spread_ratio"),
    ).orderBy("year")


def years_all_industries_grew(series: AnnualSeries) -> DataFrame:
    """Per year, how many industries fell or stood still, and whether none did."""
    trend = Q.wage_trend(series)
    agg = trend.groupBy("year").agg(
        F.count(F.lit(1)).alias("industries"),
        F.count_if(F.col("trend") == F.lit(DECLINE)).cast("bigint").alias("declines"),
        F.count_if(F.col("trend") == F.lit(NO_CHANGE)).cast("bigint").alias("unchanged"),
    )
    return agg.withColumn(
        "all_grew", (F.col("declines") == 0) & (F.col("unchanged") == 0)
    ).orderBy("year")


# ------------------------------------------------------------ affordability


def affordability_by_year(series: AnnualSeries, patterns=STAPLE_PATTERNS) -> DataFrame:
    """Packs of each staple the national mean wage buys, every panel year."""
    return Q.staple_affordability(series, patterns, every_year=True)


def _edge_years(series: AnnualSeries, df: DataFrame) -> DataFrame:
    return df.filter((F.col("year") == series.first_year()) | (F.col("year") == series.last_year()))


def staple_affordability_pack_adjusted(series: AnnualSeries, patterns=STAPLE_PATTERNS) -> DataFrame:
    """Kilograms or litres of each staple the wage buys, using the pack size."""
    staples = _edge_years(series, Q.staple_price_rows(series, patterns))
    joined = staples.join(Q.panel_mean_wage(series), "year", "inner")
    units = pack_units("national_avg_wage", "avg_price", "food_price_value")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        F.col("national_avg_wage").alias("avg_monthly_wage_czk"),
        F.col("category_code").alias("food_category_code"),
        "food_category_name",
        F.col("avg_price").alias("price_per_pack"),
        "food_price_value",
        "food_price_unit",
        units.alias("units_affordable"),
    ).orderBy("year", "food_category_code")


def industry_affordability(series: AnnualSeries, patterns=STAPLE_PATTERNS) -> DataFrame:
    """Packs of each staple each industry's mean wage buys, first and last year."""
    staples = _edge_years(series, Q.staple_price_rows(series, patterns)).select(
        "year", F.col("category_code").alias("food_category_code"), "food_category_name", "avg_price"
    )
    wages = _edge_years(series, series.wage_series())
    joined = wages.join(staples, "year", "inner")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        "industry_branch_code",
        "industry_branch_name",
        "avg_wages",
        "food_category_code",
        "food_category_name",
        "avg_price",
        units_affordable("avg_wages", "avg_price").alias("quantity_affordable"),
    ).orderBy("year", "industry_branch_code", "food_category_code")


def real_wage_index(series: AnnualSeries) -> DataFrame:
    """National wage over national price level, indexed to the first panel year.

    The index divides this year's unrounded ratio by the base year's, in
    whole cents: ``100 * (w * p0) / (p * w0)``, rounded once.
    """
    levels = Q.aligned_levels(series)
    whole_frame = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = levels.withColumn("_w0", F.first("avg_national_wage").over(whole_frame)).withColumn(
        "_p0", F.first("avg_national_price").over(whole_frame)
    )
    return levels.select(
        "year",
        "avg_national_wage",
        "avg_national_price",
        ratio("avg_national_wage", "avg_national_price").alias("wage_to_price"),
        index_pct("avg_national_wage", "avg_national_price", "_w0", "_p0").alias("index"),
    ).orderBy("year")


def gini_vs_real_wage(series: AnnualSeries, macro: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """A country's Gini coefficient beside the real wage index, each with its yearly change.

    One row per panel year; the Gini is NULL where the macro panel has none.
    Changes compare with the nearest earlier panel year: in points for the
    Gini, in percent (taken on whole cents, rounded once) for the real wage.
    """
    gini = macro.filter(F.col("country") == F.lit(country)).groupBy("year").agg(F.max("gini").alias("gini"))
    rows = real_wage_index(series).join(gini, "year", "left")
    before = Window.orderBy("year")
    rows = rows.withColumns(
        {
            "_gini": F.lag("gini").over(before),
            "_wage": F.lag("avg_national_wage").over(before),
            "_price": F.lag("avg_national_price").over(before),
        }
    )
    return rows.select(
        F.col("year").cast("int").alias("year"),
        "gini",
        (F.col("gini") - F.col("_gini")).alias("gini_change"),
        F.col("index").alias("real_wage_index"),
        real_growth_pct("avg_national_wage", "_wage", "avg_national_price", "_price").alias("real_wage_change_pct"),
    ).orderBy("year")


def category_wage_gap(series: AnnualSeries, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each category's price growth against national wage growth, per year."""
    wage = Q.price_wage_gap(series, threshold).filter(F.col("wage_growth_pct").isNotNull())
    changes = Q.price_changes(series).join(wage.select("year", "wage_growth_pct"), "year", "inner")
    diff = money(F.col("yoy_change_pct") - F.col("wage_growth_pct"))
    return changes.select(
        "year",
        "food_category_code",
        "food_category_name",
        F.col("yoy_change_pct").alias("price_growth_pct"),
        "wage_growth_pct",
        diff.alias("difference_pct"),
    ).withColumn("flagged", F.col("difference_pct") > F.lit(threshold)).orderBy(
        "year", "food_category_code"
    )


# ------------------------------------------------------------ trend lines


def _trend(df: DataFrame, key: str, value: str, series: AnnualSeries, out: str) -> DataFrame:
    pts = df.filter(F.col(value).isNotNull()).select(
        key, F.col("year").cast("double").alias("x"), F.col(value).cast("double").alias("y")
    )
    fit = pts.groupBy(key).agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("x").alias("_years"),
        F.regr_slope("y", "x").alias("slope_per_year"),
        F.regr_intercept("y", "x").alias("_intercept"),
    )
    forecast_year = (series.last_year() + F.lit(1)).cast("int")
    return (
        fit.filter(F.col("_years") >= 2)
        .withColumn("forecast_year", forecast_year)
        .withColumn(out, F.col("_intercept") + F.col("slope_per_year") * F.col("forecast_year"))
        .select(key, "points", "slope_per_year", "forecast_year", out)
        .orderBy(key)
    )


def wage_trend_forecast(series: AnnualSeries) -> DataFrame:
    """Least-squares wage trend per industry, extended to the next year."""
    return _trend(series.wage_series(), "industry_branch_code", "avg_wages", series, "forecast_wage")


def price_trend_forecast(series: AnnualSeries) -> DataFrame:
    """Least-squares price trend per category, extended to the next year."""
    return _trend(series.price_series(), "food_category_code", "avg_price", series, "forecast_price")


# ------------------------------------------------------------ macro


def europe_gdp_growth(macro: DataFrame) -> DataFrame:
    """GDP growth of every country of the macro table, year by year."""
    rows = macro.select("country", "year", "GDP").distinct()
    rows = S.with_previous(rows, "GDP", "prev_GDP", ("country",))
    growth = F.when(
        F.col("prev_GDP") != 0,
        F.round(F.try_divide(F.col("GDP") - F.col("prev_GDP"), F.col("prev_GDP")) * F.lit(100.0), 2),
    )
    return rows.select(
        "country", F.col("year").cast("int").alias("year"), "GDP", "prev_GDP", growth.alias("gdp_growth_pct")
    ).orderBy("country", "year")


def gdp_per_capita_ranking(macro: DataFrame) -> DataFrame:
    """Countries ranked by GDP per inhabitant within each year (ties share)."""
    rows = macro.select("country", "year", "GDP", "population").distinct().filter(F.col("population") > 0)
    rows = rows.withColumn("gdp_per_capita", F.col("GDP") / F.col("population").cast("double"))
    w = Window.partitionBy("year").orderBy(F.col("gdp_per_capita").desc())
    return rows.select(
        F.col("year").cast("int").alias("year"),
        "country",
        "gdp_per_capita",
        F.rank().over(w).cast("int").alias("rank"),
    ).orderBy("year", "rank", "country")


# ------------------------------------------------------------ fact-level


def approx_median_wage(
    src: Sources,
    value_type: int = GROSS_WAGE,
    calculation: int = FULL_TIME_EQUIVALENT,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate median wage per year and listed industry, with the exact count."""
    facts = S.wage_facts(src.payroll, value_type, calculation).filter(F.col("value").isNotNull())
    agg = facts.groupBy("year", "industry_branch_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_wage"),
    )
    known = src.branches.select(F.col("code").alias("industry_branch_code"))
    return (
        agg.join(known, "industry_branch_code", "left_semi")
        .select(
            F.col("year").cast("int").alias("year"),
            "industry_branch_code",
            "observations",
            F.col("median_wage").cast("decimal(18,2)").alias("median_wage"),
        )
        .orderBy("year", "industry_branch_code")
    )


def approx_price_quartiles(src: Sources, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of national prices per year and listed category."""
    facts = S.price_facts(src.prices).filter(F.col("value").isNotNull())
    agg = facts.groupBy("year", "category_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    known = src.categories.select(F.col("code").alias("category_code"))
    return (
        agg.join(known, "category_code", "left_semi")
        .select(
            F.col("year").cast("int").alias("year"),
            "category_code",
            "observations",
            *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75"))],
        )
        .orderBy("year", "category_code")
    )


def wages_and_headcounts(src: Sources, calculation: int = FULL_TIME_EQUIVALENT) -> DataFrame:
    """Annual wages beside ``h``, the mean headcount, for industries and years that have both.

    Wages are the rounded annual means; headcounts are exact annual means of
    the headcount statistic, held as whole numbers of 10**-14.
    """
    facts = src.payroll.filter(
        F.col("value_type_code").isin(GROSS_WAGE, HEADCOUNT)
        & (F.col("calculation_code") == F.lit(calculation))
        & F.col("industry_branch_code").isNotNull()
    ).select(F.col("payroll_year").alias("year"), "industry_branch_code", "value_type_code", "value")
    ensure_checkpoint_dir(facts.sparkSession)
    partials = facts.groupBy("year", "industry_branch_code", "value_type_code").agg(*S.partial_measures("value")).checkpoint()
    wages = S.finish_annual_wages(partials.filter(F.col("value_type_code") == F.lit(GROSS_WAGE)), src.branches).filter(
        F.col("avg_wages").isNotNull()
    )
    mean_heads = rounded_quotient(f"value_cents * {10**12}", whole_sql("value_count"), 0)
    heads = partials.filter((F.col("value_type_code") == F.lit(HEADCOUNT)) & (F.col("value_count") > 0)).select(
        "year", "industry_branch_code", mean_heads.alias("h")
    )
    return wages.join(heads, ["year", "industry_branch_code"], "inner")


def headcount_weighted_wage(src: Sources, calculation: int = FULL_TIME_EQUIVALENT) -> DataFrame:
    """National wage per payroll year, unweighted and weighted by headcount.

    The weighted mean is taken on whole numbers and rounded once.
    """
    both = wages_and_headcounts(src, calculation)
    agg = both.groupBy("year").agg(
        F.count(F.lit(1)).alias("industries"),
        mean_money("avg_wages").alias("unweighted_wage"),
        F.expr(f"sum({cents_sql('avg_wages')} * h)").alias("_wh"),
        F.sum("h").alias("_h"),
    )
    weighted = rounded_quotient("_wh", "_h * 100")
    return agg.select(
        F.col("year").cast("int").alias("year"),
        "industries",
        "unweighted_wage",
        weighted.cast("decimal(18,2)").alias("weighted_wage"),
    ).orderBy("year")



# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the functions above return, used by the tests.

STAPLE_AFFORDABILITY_ANY_CASE_SQL = Q.staple_affordability_sql(
    " OR ".join(f"lower(food_category_name) LIKE '%{w}%'" for w in STAPLE_WORDS)
)
AFFORDABILITY_BY_YEAR_SQL = Q.staple_affordability_sql(Q.STAPLE_MATCH_SQL, every_year=True)

_EDGE_YEARS = "(year = (SELECT min(year) FROM panel_years) OR year = (SELECT max(year) FROM panel_years))"

STAPLE_AFFORDABILITY_PACK_ADJUSTED_SQL = with_series(
    f"""SELECT a.year, w.national_avg_wage AS avg_monthly_wage_czk, a.category_code AS food_category_code,
       a.food_category_name, a.avg_price AS price_per_pack, a.food_price_value, a.food_price_unit,
       CAST(CAST({sql.rounded(
           f"{sql.cents('w.national_avg_wage')} * CAST(CAST(a.food_price_value AS DECIMAL(24,6)) * 1000000 AS HUGEINT)",
           f"{sql.cents('a.avg_price')} * 1000000",
       )} AS DECIMAL(18,0)) * 0.01 AS DOUBLE) AS units_affordable
FROM annual_prices a JOIN panel_mean_wage w USING (year)
WHERE {_EDGE_YEARS.replace('year =', 'a.year =')} AND ({Q.STAPLE_MATCH_SQL.replace('food_category_name', 'a.food_category_name')})"""
)

INDUSTRY_AFFORDABILITY_SQL = with_series(
    f"""SELECT w.year, w.industry_branch_code, w.industry_branch_name, w.avg_wages,
       p.food_category_code, p.food_category_name, p.avg_price,
       {sql.whole_units('w.avg_wages', 'p.avg_price')} AS quantity_affordable
FROM wage_series w JOIN price_series p USING (year)
WHERE {_EDGE_YEARS.replace('year =', 'w.year =')} AND ({Q.STAPLE_MATCH_SQL.replace('food_category_name', 'p.food_category_name')})"""
)


def _first_last_sql(source: str, code: str, name: str, value: str, first: str, last: str) -> str:
    return with_series(
        f"""SELECT {code}, {name}, CAST(first_year AS INTEGER) AS first_year, CAST(last_year AS INTEGER) AS last_year,
       {first}, {last}, {sql.growth(last, first)} AS total_change_pct
FROM (SELECT {code}, {name}, min(year) AS first_year, max(year) AS last_year,
             arg_min({value}, year) AS {first}, arg_max({value}, year) AS {last}
      FROM {source} WHERE {value} IS NOT NULL GROUP BY {code}, {name})"""
    )


INDUSTRY_WAGE_GROWTH_TOTAL_SQL = _first_last_sql(
    "wage_series", "industry_branch_code", "industry_branch_name", "avg_wages", "first_wage", "last_wage"
)
CATEGORY_PRICE_GROWTH_TOTAL_SQL = _first_last_sql(
    "price_series", "food_category_code", "food_category_name", "avg_price", "first_price", "last_price"
)

WAGE_GROWTH_RANKING_SQL = with_series(
    f"""SELECT industry_branch_code, industry_branch_name, {sql.mean('yoy_change_pct')} AS avg_annual_growth_pct,
       CAST(count(*) FILTER (WHERE yoy_change_pct < 0) AS BIGINT) AS declines
FROM wage_changes WHERE yoy_change_pct IS NOT NULL
GROUP BY industry_branch_code, industry_branch_name"""
)

PRICE_VOLATILITY_RANKING_SQL = with_series(
    f"""SELECT food_category_code, food_category_name, changes, avg_change_pct,
       {sql.round_double('sd')} AS stddev_change_pct
FROM (SELECT food_category_code, food_category_name, CAST(count(*) AS BIGINT) AS changes,
             {sql.mean('yoy_change_pct')} AS avg_change_pct,
             stddev_samp(CAST(yoy_change_pct AS DOUBLE)) AS sd
      FROM price_changes WHERE yoy_change_pct IS NOT NULL
      GROUP BY food_category_code, food_category_name)
WHERE changes >= 2"""
)

INDUSTRY_WAGE_SPREAD_SQL = with_series(
    f"""SELECT CAST(t.year AS INTEGER) AS year, t.industry_branch_code AS top_industry_code, t.avg_wages AS top_wage,
       b.industry_branch_code AS bottom_industry_code, b.avg_wages AS bottom_wage,
       {sql.ratio('t.avg_wages', 'b.avg_wages')} AS spread_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_wages DESC, industry_branch_code) AS r
      FROM wage_series WHERE avg_wages IS NOT NULL) t
JOIN (SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_wages, industry_branch_code) AS r
      FROM wage_series WHERE avg_wages IS NOT NULL) b
  ON t.year = b.year AND t.r = 1 AND b.r = 1"""
)

YEARS_ALL_INDUSTRIES_GREW_SQL = with_series(
    f"""SELECT year, CAST(count(*) AS BIGINT) AS industries,
       CAST(count(*) FILTER (WHERE trend = '{DECLINE}') AS BIGINT) AS declines,
       CAST(count(*) FILTER (WHERE trend = '{NO_CHANGE}') AS BIGINT) AS unchanged,
       count(*) FILTER (WHERE trend = '{DECLINE}') = 0 AND count(*) FILTER (WHERE trend = '{NO_CHANGE}') = 0
           AS all_grew
FROM wage_trend GROUP BY year""",
    Q.WAGE_TREND_CTE,
)

_BASE_WAGE = "(SELECT avg_national_wage FROM aligned_levels ORDER BY year LIMIT 1)"
_BASE_PRICE = "(SELECT avg_national_price FROM aligned_levels ORDER BY year LIMIT 1)"

REAL_WAGE_INDEX_SQL = with_series(
    f"""SELECT CAST(a.year AS INTEGER) AS year, a.avg_national_wage, a.avg_national_price,
       {sql.ratio('a.avg_national_wage', 'a.avg_national_price')} AS wage_to_price,
       {sql.as_money(sql.rounded(
           f"100 * {sql.cents('a.avg_national_wage')} * {sql.cents(_BASE_PRICE)}",
           f"{sql.cents('a.avg_national_price')} * {sql.cents(_BASE_WAGE)} * CASE WHEN {_BASE_PRICE} <> 0 THEN 1 ELSE 0 END",
       ))} AS "index"
FROM aligned_levels a"""
)

CATEGORY_WAGE_GAP_SQL = with_series(
    f"""SELECT CAST(c.year AS INTEGER) AS year, c.food_category_code, c.food_category_name,
       c.yoy_change_pct AS price_growth_pct, g.wage_growth_pct,
       CAST(c.yoy_change_pct - g.wage_growth_pct AS DECIMAL(18,2)) AS difference_pct,
       (c.yoy_change_pct - g.wage_growth_pct) > {DEFAULT_THRESHOLD} AS flagged
FROM price_changes c JOIN price_wage_gap g USING (year)
WHERE g.wage_growth_pct IS NOT NULL"""
)


def _trend_sql(source: str, key: str, value: str, out: str) -> str:
    return with_series(
        f"""SELECT {key}, points, slope_per_year, forecast_year, intercept + slope_per_year * forecast_year AS {out}
FROM (SELECT {key}, CAST(count(*) AS BIGINT) AS points, count(DISTINCT year) AS years,
             regr_slope(CAST({value} AS DOUBLE), CAST(year AS DOUBLE)) AS slope_per_year,
             regr_intercept(CAST({value} AS DOUBLE), CAST(year AS DOUBLE)) AS intercept,
             CAST((SELECT max(year) FROM panel_years) + 1 AS INTEGER) AS forecast_year
      FROM {source} WHERE {value} IS NOT NULL GROUP BY {key})
WHERE years >= 2"""
    )


WAGE_TREND_FORECAST_SQL = _trend_sql("wage_series", "industry_branch_code", "avg_wages", "forecast_wage")
PRICE_TREND_FORECAST_SQL = _trend_sql("price_series", "food_category_code", "avg_price", "forecast_price")

EUROPE_GDP_GROWTH_SQL = with_series(
    f"""SELECT country, CAST(year AS INTEGER) AS year, GDP, prev_GDP,
       CASE WHEN prev_GDP <> 0 THEN {sql.round_double('((GDP - prev_GDP) / prev_GDP) * 100.0')} END AS gdp_growth_pct
FROM (SELECT country, year, GDP, lag(GDP) OVER (PARTITION BY country ORDER BY year) AS prev_GDP
      FROM (SELECT DISTINCT country, year, GDP FROM macro))"""
)

GDP_PER_CAPITA_RANKING_SQL = with_series(
    """SELECT CAST(year AS INTEGER) AS year, country, gdp_per_capita,
       CAST(rank() OVER (PARTITION BY year ORDER BY gdp_per_capita DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT country, year, GDP / CAST(population AS DOUBLE) AS gdp_per_capita
      FROM (SELECT DISTINCT country, year, GDP, population FROM macro) WHERE population > 0)"""
)

HEADCOUNT_WEIGHTED_WAGE_SQL = with_series(
    f"""SELECT CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS industries,
       {sql.mean('w.avg_wages')} AS unweighted_wage,
       CASE WHEN sum(h) <> 0 THEN CAST({sql.as_money(sql.rounded(f"sum({sql.cents('w.avg_wages')} * h)", 'sum(h) * 100'))}
           AS DECIMAL(18,2)) END AS weighted_wage
FROM annual_wages w JOIN heads h USING (year, industry_branch_code)
WHERE w.avg_wages IS NOT NULL
GROUP BY year""",
    f"""heads AS (
    SELECT payroll_year AS year, industry_branch_code,
           CAST({sql.rounded(f"SUM({sql.cents('value')}) * {10**12}", 'count(value)', 0)} AS HUGEINT) AS h
    FROM czechia_payroll
    WHERE value_type_code = {HEADCOUNT} AND calculation_code = {FULL_TIME_EQUIVALENT}
      AND industry_branch_code IS NOT NULL
    GROUP BY payroll_year, industry_branch_code
    HAVING count(value) > 0
)""",
)
