"""Follow-up reports the analysis asks for: filters, top-k, lagged GDP effects.

These work on the outputs of :mod:`affordability.plans.questions`, which are
bounded by the number of years, industries and categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from affordability.functions.labels import (
    DECLINE,
    DEFAULT_COUNTRY,
    DEFAULT_THRESHOLD,
    GAP_YES,
)
from affordability.plans import questions as Q
from affordability.plans import series_sql as sql
from affordability.plans.panels import AnnualSeries
from affordability.plans.series_sql import with_series


def wage_declines(series: AnnualSeries) -> DataFrame:
    """Rows of the wage trend labelled as a decline."""
    return Q.wage_trend(series).filter(F.col("trend") == F.lit(DECLINE))


def slowest_category(series: AnnualSeries, k: int = 1) -> DataFrame:
    """The ``k`` categories with the lowest mean yearly price growth.

    Ties are broken by name and then by code, both in code-point order.
    """
    ranked = Q.category_growth(series)
    w = Window.orderBy("avg_annual_growth_pct", "food_category_name", "food_category_code")
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= F.lit(k))
        .select("rank", "food_category_name", "avg_annual_growth_pct")
        .orderBy("rank")
    )


def gap_years(series: AnnualSeries, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Years flagged by the price-versus-wage question (full label match)."""
    return Q.price_wage_gap(series, threshold).filter(F.col("significant_gap") == F.lit(GAP_YES))


def _lagged(filled: DataFrame, lags) -> DataFrame:
    """Pair each row of ``filled`` with the row exactly ``lag`` calendar years later.

    A range frame ``[lag, lag]`` over the year finds the partner row without a
    self-join; a year with no partner gets NULL.  One sort serves all lags.
    """
    by_year = Window.orderBy("year")
    partner_cols = {}
    structs = []
    for i, lag in enumerate(lags):
        frame = by_year.rangeBetween(int(lag), int(lag))
        partner_cols[f"_w{i}"] = F.first("wage_growth_pct").over(frame)
        partner_cols[f"_p{i}"] = F.first("price_growth_pct").over(frame)
        structs.append(
            F.struct(
                F.lit(int(lag)).alias("lag_years"),
                F.col(f"_w{i}").alias("wage_growth_pct"),
                F.col(f"_p{i}").alias("price_growth_pct"),
            )
        )
    with_partners = filled.select("year", "gdp_growth_pct", "wage_growth_pct", "price_growth_pct").withColumns(
        partner_cols
    )
    exploded = with_partners.select("year", "gdp_growth_pct", F.explode(F.array(*structs)).alias("p"))
    return exploded.select(
        F.col("year").cast("int").alias("year"),
        F.col("p.lag_years").cast("int").alias("lag_years"),
        "gdp_growth_pct",
        "p.wage_growth_pct",
        "p.price_growth_pct",
    )


def gdp_lagged_effect(
    series: AnnualSeries, macro: DataFrame, country: str = DEFAULT_COUNTRY, lag_years: int = 1
) -> DataFrame:
    """GDP growth in year ``t`` beside wage and price growth in ``t + lag_years``.

    Uses the comparison with the first year filled in; the partner year is a
    calendar offset, and rows without a partner keep NULL growth.
    """
    filled = Q.gdp_comparison(series, macro, country, fill_first_year=True)
    return _lagged(filled, (lag_years,)).orderBy("year")


def _lagged_pairs(series: AnnualSeries, macro: DataFrame, country: str, lags) -> DataFrame:
    """Long table of (lag_years, measure, x = GDP growth, y = measure growth)."""
    filled = Q.gdp_comparison(series, macro, country, fill_first_year=True)
    measures = F.array(
        F.struct(F.lit("wage").alias("measure"), F.col("wage_growth_pct").cast("double").alias("y")),
        F.struct(F.lit("price").alias("measure"), F.col("price_growth_pct").cast("double").alias("y")),
    )
    pairs = _lagged(filled, lags).select(
        "lag_years", F.col("gdp_growth_pct").cast("double").alias("x"), F.explode(measures).alias("m")
    ).select("lag_years", "m.measure", "x", "m.y")
    return pairs.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def _measure_order() -> F.Column:
    return F.when(F.col("measure") == "wage", 0).otherwise(1)


def gdp_correlation(
    series: AnnualSeries, macro: DataFrame, country: str = DEFAULT_COUNTRY, lags=(0, 1)
) -> DataFrame:
    """Sample Pearson correlation of GDP growth with wage and price growth.

    One row per lag and measure.  NULL when fewer than two pairs or either
    side is constant (the covariance is divided with ``try_divide``).
    """
    pairs = _lagged_pairs(series, macro, country, lags)
    stats = pairs.groupBy("lag_years", "measure").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    corr = F.when(
        (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.round(F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")), 4),
    )
    return _complete_grid(series, lags, stats.select("lag_years", "measure", "pairs", corr.alias("correlation")))


def _complete_grid(series: AnnualSeries, lags, stats: DataFrame) -> DataFrame:
    """One row per lag and measure, also where no pair exists (0 pairs)."""
    spark = stats.sparkSession
    grid = spark.createDataFrame(
        [(int(lag), m) for lag in lags for m in ("wage", "price")], "lag_years int, measure string"
    )
    out = grid.join(stats, ["lag_years", "measure"], "left").withColumn(
        "pairs", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint")
    )
    return out.orderBy("lag_years", _measure_order())


def gdp_wage_regression(
    series: AnnualSeries, macro: DataFrame, country: str = DEFAULT_COUNTRY, lags=(0, 1)
) -> DataFrame:
    """Least-squares line ``growth = intercept + slope * gdp_growth`` per lag and measure."""
    pairs = _lagged_pairs(series, macro, country, lags)
    stats = pairs.groupBy("lag_years", "measure").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("x", "y").alias("cov"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("vx") > 0)
    slope = F.try_divide(F.col("cov"), F.col("vx"))
    r2 = F.try_divide(F.col("cov") * F.col("cov"), F.col("vx") * F.col("vy"))
    out = stats.select(
        "lag_years",
        "measure",
        "pairs",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0), r2).alias("r_squared"),
    )
    return _complete_grid(series, lags, out)


def country_lookup(economies: DataFrame, pattern: str = "Czech") -> DataFrame:
    """Distinct spellings of country names containing ``pattern`` (case-sensitive)."""
    return (
        economies.filter(F.col("country").contains(pattern))
        .select("country")
        .distinct()
        .orderBy("country")
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the functions above return, used by the tests.

WAGE_DECLINES_SQL = with_series(f"SELECT * FROM wage_trend WHERE trend = '{DECLINE}'", Q.WAGE_TREND_CTE)

SLOWEST_CATEGORY_SQL = with_series(
    """SELECT CAST(rank AS INTEGER) AS rank, food_category_name, avg_annual_growth_pct
FROM (SELECT *, row_number() OVER (ORDER BY avg_annual_growth_pct, food_category_name, food_category_code)
                AS rank
      FROM category_growth)
WHERE rank <= 1""",
    Q.CATEGORY_GROWTH_CTE,
)

GAP_YEARS_SQL = f"SELECT * FROM ({Q.PRICE_WAGE_GAP_SQL}) WHERE significant_gap = '{GAP_YES}'"

LAGGED_EFFECT_CTE = (
    "lagged AS (\n"
    + "\n    UNION ALL\n".join(
        f"""    SELECT CAST(a.year AS INTEGER) AS year, CAST({lag} AS INTEGER) AS lag_years, a.gdp_growth_pct,
           b.wage_growth_pct, b.price_growth_pct
    FROM gdp_comparison_filled a LEFT JOIN gdp_comparison_filled b ON b.year = a.year + {lag}"""
        for lag in (0, 1)
    )
    + "\n),\n"
    + """
pairs AS (
    SELECT lag_years, 'wage' AS measure, CAST(gdp_growth_pct AS DOUBLE) AS x, CAST(wage_growth_pct AS DOUBLE) AS y
    FROM lagged WHERE gdp_growth_pct IS NOT NULL AND wage_growth_pct IS NOT NULL
    UNION ALL
    SELECT lag_years, 'price', CAST(gdp_growth_pct AS DOUBLE), CAST(price_growth_pct AS DOUBLE)
    FROM lagged WHERE gdp_growth_pct IS NOT NULL AND price_growth_pct IS NOT NULL
),
grid AS (
    SELECT * FROM (VALUES (0, 'wage'), (0, 'price'), (1, 'wage'), (1, 'price')) AS g(lag_years, measure)
)"""
)

GDP_LAGGED_EFFECT_SQL = with_series("SELECT * FROM lagged WHERE lag_years = 1", LAGGED_EFFECT_CTE)

GDP_CORRELATION_SQL = with_series(
    f"""SELECT CAST(g.lag_years AS INTEGER) AS lag_years, g.measure, CAST(coalesce(s.pairs, 0) AS BIGINT) AS pairs,
       CASE WHEN s.pairs >= 2 AND s.sx > 0 AND s.sy > 0 THEN {sql.round_double('s.cov / (s.sx * s.sy)', 4)} END
           AS correlation
FROM grid g LEFT JOIN (
    SELECT lag_years, measure, count(*) AS pairs, covar_samp(x, y) AS cov,
           stddev_samp(x) AS sx, stddev_samp(y) AS sy
    FROM pairs GROUP BY lag_years, measure
) s USING (lag_years, measure)""",
    LAGGED_EFFECT_CTE,
)

GDP_WAGE_REGRESSION_SQL = with_series(
    """SELECT CAST(g.lag_years AS INTEGER) AS lag_years, g.measure, CAST(coalesce(s.pairs, 0) AS BIGINT) AS pairs,
       CASE WHEN s.pairs >= 2 AND s.vx > 0 THEN s.cov / s.vx END AS slope,
       CASE WHEN s.pairs >= 2 AND s.vx > 0 THEN s.my - (s.cov / s.vx) * s.mx END AS intercept,
       CASE WHEN s.pairs >= 2 AND s.vx > 0 AND s.vy > 0 THEN (s.cov * s.cov) / (s.vx * s.vy) END AS r_squared
FROM grid g LEFT JOIN (
    SELECT lag_years, measure, count(*) AS pairs, covar_samp(x, y) AS cov,
           var_samp(x) AS vx, var_samp(y) AS vy, avg(x) AS mx, avg(y) AS my
    FROM pairs GROUP BY lag_years, measure
) s USING (lag_years, measure)""",
    LAGGED_EFFECT_CTE,
)

COUNTRY_LOOKUP_SQL = "SELECT DISTINCT country FROM economies WHERE strpos(country, 'Czech') > 0"
