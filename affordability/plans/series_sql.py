"""Reference SQL (DuckDB dialect) for the annual series and the shared stages.

The SQL states independently what the Spark jobs compute and is used by the
tests to check them.  Rounding is done on whole numbers (``HUGEINT``
hundredths) so the results are exact and agree digit for digit with the
Spark side, which rounds the same way.  The source tables are expected as
views under their own names.
"""

from __future__ import annotations


def cents(x: str) -> str:
    """Exact hundredths of a two-place decimal as HUGEINT."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def rounded(num: str, den: str, places: int = 2) -> str:
    """``num / den`` rounded half away from zero, in units of ``10**-places``."""
    n, d = f"({num})", f"({den})"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * abs({n}) * {10**places} + abs({d})) // (2 * abs({d}))) END)"
    )


def as_money(units: str) -> str:
    """Hundredths (HUGEINT) to ``DECIMAL(18,2)``."""
    return f"CAST(CAST({units} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))"


def mean(x: str) -> str:
    """Aggregate: exact mean of a two-place decimal, as ``DECIMAL(18,2)``."""
    return as_money(rounded(f"SUM({cents(x)})", f"COUNT({x}) * 100"))


def growth(cur: str, prev: str) -> str:
    """Rounded percentage change of two two-place decimals."""
    return as_money(rounded(f"100 * ({cents(cur)} - {cents(prev)})", cents(prev)))


def ratio(num: str, den: str) -> str:
    """Rounded quotient of two two-place decimals, as ``DECIMAL(18,2)``."""
    return as_money(rounded(cents(num), cents(den)))


def whole_units(num: str, den: str) -> str:
    """Quotient of two amounts rounded to a whole number, as BIGINT."""
    return f"CAST({rounded(cents(num), cents(den), 0)} AS BIGINT)"


def round_double(x: str, places: int = 2) -> str:
    """Round a double half away from zero at its decimal value."""
    return f"CAST(round(CAST(({x}) AS DECIMAL(38,12)), {places}) AS DOUBLE)"


MACRO_SQL_BODY = """
SELECT e.country, c.capital_city, c.currency_name, c.region_in_world,
       e.year, e.GDP, e.gini, e.population, e.taxes
FROM economies e JOIN countries c ON e.country = c.country
WHERE c.continent = 'Europe' AND e.GDP IS NOT NULL
  AND e.year BETWEEN (SELECT min(year) FROM panel_years) AND (SELECT max(year) FROM panel_years)
"""

#: Common table expressions every reference query starts from.
SERIES_CTES = f"""
wage_facts AS (
    SELECT payroll_year AS year, industry_branch_code, value
    FROM czechia_payroll
    WHERE value_type_code = 1 AND calculation_code = 100 AND industry_branch_code IS NOT NULL
),
annual_wages AS (
    SELECT f.year, f.industry_branch_code, b.name AS industry_branch_name,
           {mean("f.value")} AS avg_wages
    FROM wage_facts f JOIN czechia_payroll_industry_branch b ON f.industry_branch_code = b.code
    GROUP BY f.year, f.industry_branch_code, b.name
),
price_facts AS (
    SELECT CAST(year(date_from) AS INTEGER) AS year, category_code, value
    FROM czechia_price WHERE region_code IS NULL
),
annual_prices AS (
    SELECT f.year, f.category_code, c.name AS food_category_name,
           c.price_value AS food_price_value, c.price_unit AS food_price_unit,
           {mean("f.value")} AS avg_price
    FROM price_facts f JOIN czechia_price_category c ON f.category_code = c.code
    GROUP BY f.year, f.category_code, c.name, c.price_value, c.price_unit
),
panel_years AS (
    SELECT DISTINCT year FROM annual_wages WHERE year IN (SELECT year FROM annual_prices)
),
wage_series AS (
    SELECT year, industry_branch_code, industry_branch_name, avg_wages
    FROM annual_wages WHERE year IN (SELECT year FROM panel_years)
),
price_series AS (
    SELECT year, category_code AS food_category_code, food_category_name, avg_price
    FROM annual_prices WHERE year IN (SELECT year FROM panel_years)
),
wage_changes AS (
    SELECT year, industry_branch_code, industry_branch_name, avg_wages, prev_avg_wages,
           {growth("avg_wages", "prev_avg_wages")} AS yoy_change_pct
    FROM (SELECT *, lag(avg_wages) OVER (PARTITION BY industry_branch_code ORDER BY year) AS prev_avg_wages
          FROM wage_series)
),
price_changes AS (
    SELECT year, food_category_code, food_category_name, avg_price, prev_avg_price,
           {growth("avg_price", "prev_avg_price")} AS yoy_change_pct
    FROM (SELECT *, lag(avg_price) OVER (PARTITION BY food_category_code ORDER BY year) AS prev_avg_price
          FROM price_series)
),
national_wage AS (
    SELECT year, {mean("avg_wages")} AS avg_national_wage FROM wage_series GROUP BY year
),
national_price AS (
    SELECT year, {mean("avg_price")} AS avg_national_price FROM price_series GROUP BY year
),
aligned_levels AS (
    SELECT year, avg_national_wage,
           lag(avg_national_wage) OVER (ORDER BY year) AS prev_wage,
           avg_national_price,
           lag(avg_national_price) OVER (ORDER BY year) AS prev_price
    FROM national_wage JOIN national_price USING (year)
),
macro AS ({MACRO_SQL_BODY}),
gdp_growth AS (
    SELECT year, GDP, prev_GDP,
           CASE WHEN prev_GDP <> 0 THEN {round_double("((GDP - prev_GDP) / prev_GDP) * 100.0")} END
               AS gdp_growth_pct
    FROM (SELECT year, GDP, lag(GDP) OVER (ORDER BY year) AS prev_GDP
          FROM macro WHERE country = 'Czech Republic')
),
price_wage_gap AS (
    SELECT year,
           {as_money(rounded(f"100 * ({cents('avg_national_wage')} - {cents('prev_wage')})", cents("prev_wage")))}
               AS wage_growth_pct,
           {as_money(rounded(f"100 * ({cents('avg_national_price')} - {cents('prev_price')})", cents("prev_price")))}
               AS price_growth_pct,
           {as_money(rounded(
               f"100 * ({cents('avg_national_price')} * {cents('prev_wage')}"
               f" - {cents('avg_national_wage')} * {cents('prev_price')})",
               f"{cents('prev_price')} * {cents('prev_wage')}",
           ))} AS difference_pct
    FROM aligned_levels
    WHERE prev_wage IS NOT NULL AND prev_price IS NOT NULL
),
gdp_levels AS (
    SELECT g.year, g.GDP, g.prev_GDP, g.gdp_growth_pct, w.avg_national_wage, p.avg_national_price
    FROM gdp_growth g JOIN national_wage w USING (year) JOIN national_price p USING (year)
),
gdp_comparison_filled AS (
    SELECT year, GDP, gdp_growth_pct, avg_national_wage,
           {growth("avg_national_wage", "pw")} AS wage_growth_pct,
           avg_national_price,
           {growth("avg_national_price", "pp")} AS price_growth_pct
    FROM (SELECT *, lag(avg_national_wage) OVER (ORDER BY year) AS pw,
                    lag(avg_national_price) OVER (ORDER BY year) AS pp
          FROM gdp_levels)
    WHERE prev_GDP IS NOT NULL
),
panel_mean_wage AS (
    SELECT year, avg_national_wage AS national_avg_wage FROM national_wage
),
staple_prices AS (
    SELECT DISTINCT year, food_category_name, food_price_unit, avg_price
    FROM annual_prices
    WHERE year IN (SELECT year FROM panel_years)
      AND (food_category_name LIKE '%mléko%' OR food_category_name LIKE '%Chléb%'
           OR food_category_name LIKE '%chléb%')
)
"""


def with_series(body: str, extra_ctes: str = "") -> str:
    """A complete query: the shared CTEs, optional further CTEs, then ``body``."""
    extra = f",\n{extra_ctes}" if extra_ctes.strip() else ""
    return f"WITH {SERIES_CTES}{extra}\n{body}"
